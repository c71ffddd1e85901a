"""Run one corpus job on a folder of tables and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from tiffin.llm import jobs
from tiffin.session import build_session

JOBS = (
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.quality_scores,
    jobs.secret_spans,
    jobs.deduplicated_lines,
    jobs.near_duplicate_groups,
    jobs.repeated_passages,
    jobs.benchmark_contamination,
    jobs.packed_pieces,
    jobs.token_file_contents,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tiffin.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "folder",
            help="holds documents.parquet, and labels or benchmark if the job needs them",
        )
        subparser.add_argument("output", help="a new folder for the report")
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
