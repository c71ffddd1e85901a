"""Read a folder of CSV exports into one raw feed, resolving columns from each file's own header.

Spark's CSV reader binds columns by position, expects one layout per scan and silently repairs
broken quotes. The files are therefore read as text lines, which keeps them splittable, and parsed
with built-in functions.

The first non-empty line of a file is its header and every later non-empty line is a record. Fields
are comma-separated and may be double-quoted, with ``""`` escaping a quote. A line is *malformed*
if it has more fields than the header, a line break or a misplaced quote, or if the header is malformed.

A file too large for one task to write may be stored as consecutive part files in a folder named
``file_name=<name>.pieces``. The name is URL-encoded, with ``~`` replacing the percent sign.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit, min_by, row_number, shiftright

from tiffin.functions.fields import null_if_missing
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.numbering import number_rows
from tiffin.schema import FEED_COLUMNS
from tiffin.sources.files import FileSystem
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore

MALFORMED_LINES = "malformed_lines"

_CSV_FIELD_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|[^",\r]*+)'
_PART_FILE_PATTERN = r"/file_name=([^/]*)\.pieces/[^/]*\z"

# An input split is the byte range of one file that one task reads. It has fewer than 2^33 lines.
_SPLIT_KEY_COLUMNS = ["path", "start"]
_LINE_BITS = 33


@dataclass(frozen=True)
class CsvScan:
    """The parsed lines of a folder of CSV files, excluding headers and empty lines."""

    lines: DataFrame

    @property
    def feed(self) -> DataFrame:
        """The records as a raw feed. ``src_pos`` orders them by file name, then by line."""
        return self._records().selectExpr("src_pos", "file_name", *FEED_COLUMNS)

    @property
    def numbered_records(self) -> DataFrame:
        """The records with ``record_no``, their 1-based position within each file."""
        records_df = self._records().withColumn(
            "split_no", shiftright("src_pos", _LINE_BITS)
        )
        cumulative_count = F.sum("count").over(
            Window.partitionBy("file_name").orderBy("split_no")
        )
        offsets_df = (
            records_df.groupBy("file_name", "split_no")
            .count()
            .select("split_no", (cumulative_count - col("count")).alias("n_earlier"))
        )
        split_row_number = row_number().over(
            Window.partitionBy("split_no").orderBy("src_pos")
        )
        return (
            records_df.withColumn("in_split", split_row_number)
            .join(offsets_df, "split_no")
            .selectExpr("file_name", "n_earlier + in_split AS record_no", *FEED_COLUMNS)
        )

    @property
    def malformed(self) -> DataFrame:
        """The malformed lines, with their file name and position."""
        return self.lines.filter("line_text IS NOT NULL").select(
            "file_name", "src_pos", "line_text"
        )

    def set_malformed_aside(self, location: str) -> DataFrame:
        """Append the malformed lines to the quarantine table at ``location`` and return the written rows."""
        with TableStore(self.lines.sparkSession, location).draft() as txn:
            return txn.append(
                MALFORMED_LINES, self.malformed.withColumn("scan_no", lit(txn.version))
            )

    def _records(self) -> DataFrame:
        return self.lines.filter("line_text IS NULL")


def scan_csv_folder(spark: SparkSession, folder: str, scratch: Scratch) -> CsvScan:
    """Recursively parse all files in a folder in one scan. Raises ``FileNotFoundError`` if there are none."""
    with Scratch(spark) as staging:
        # Input splits depend on the available executors, so the files must be scanned only once.
        lines_df = staging.keep(_read_lines(spark, folder))
        return CsvScan(
            scratch.keep(
                _parse_lines(
                    lines_df, staging.keep(_get_split_layouts(lines_df, staging))
                )
            )
        )


def read_multi_line_csv(
    spark: SparkSession, folder: str, scratch: Scratch
) -> DataFrame:
    """Read files whose quoted fields may contain line breaks into a raw feed, using Spark's CSV reader.

    Multiline files are not splittable, so a large export should consist of many files. They must have
    the same header, and a record with a different number of fields fails the read.
    """
    _require_files(spark, folder)
    options = {
        "multiLine": True,
        "escape": '"',
        "enforceSchema": False,
        "mode": "FAILFAST",
    }
    raw_df = spark.read.csv(folder, header=True, recursiveFileLookup=True, **options)
    feed_exprs = [
        f"{null_if_missing(c) if c in raw_df.columns else 'string(NULL)'} AS {c}"
        for c in FEED_COLUMNS
    ]
    metadata_exprs = [
        "_metadata.file_path AS path",
        "monotonically_increasing_id() AS id",
    ]
    records_df = scratch.keep(raw_df.selectExpr(*metadata_exprs, *feed_exprs))
    first_ids_df = scratch.keep(
        records_df.groupBy("path").agg(F.min("id").alias("first_id"))
    )
    numbered_files_df = number_rows(
        first_ids_df, ["path"], "file_no", scratch, at_most=first_ids_df.count()
    )
    src_pos_sql = f"shiftleft(file_no, {_LINE_BITS}) + id - first_id AS src_pos"
    return records_df.join(broadcast_if_small(numbered_files_df), "path").selectExpr(
        src_pos_sql, *FEED_COLUMNS
    )


def _require_files(spark: SparkSession, folder: str) -> None:
    if not FileSystem(spark, folder).has_visible_file(folder):
        raise FileNotFoundError(f"there is no input file in {folder}")


def _parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse non-header lines into feed columns, preserving malformed lines in ``line_text``."""
    is_header_sql = "has_header AND line_id = first_id"
    ordered_fields_sql = (
        f"transform(positions, position -> {null_if_missing('get(fields, position)')})"
    )
    parsed_df = (
        lines_df.join(broadcast_if_small(layouts_df), _SPLIT_KEY_COLUMNS)
        .filter(f"NOT ({is_header_sql})")
        .selectExpr(
            "file_name",
            f"shiftleft(split_no, {_LINE_BITS}) + line_id - first_id AS src_pos",
            "line",
            "width",
            "positions",
            f"{_build_csv_fields_sql('line')} AS fields",
        )
        .selectExpr(
            "*",
            f"IF(array_size(fields) <= width, {ordered_fields_sql}, NULL) AS record",
        )
    )
    feed_exprs = [f"record[{i}] AS {column}" for i, column in enumerate(FEED_COLUMNS)]
    return parsed_df.selectExpr(
        "file_name",
        "src_pos",
        "IF(record IS NULL, line, NULL) AS line_text",
        *feed_exprs,
    )


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the non-empty lines with their input split and an id that increases within the split."""
    _require_files(spark, folder)
    text_df = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    return text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "monotonically_increasing_id() AS line_id",
        r"IF(endswith(value, '\r'), left(value, length(value) - 1), value) AS line",
    ).filter("line <> ''")


def _get_split_layouts(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each split's file name, global sequence number and feed column positions in the header."""
    original_name_sql = (
        f"url_decode(replace(regexp_extract(path, r'{_PART_FILE_PATTERN}'), '~', '%'))"
    )
    base_name_sql = "url_decode(replace(substring_index(path, '/', -1), '+', '%2B'))"
    splits_df = scratch.keep(
        lines_df.groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(
            F.min("line_id").alias("first_id"),
            min_by("line", "line_id").alias("first_line"),
        )
        .selectExpr(
            "*",
            f"IF(path RLIKE r'{_PART_FILE_PATTERN}', {original_name_sql}, {base_name_sql}) AS file_name",
        )
    )
    # Sort by path length before path, so that part file 100000 follows part file 99999.
    sort_columns = ["file_name", length("path"), *_SPLIT_KEY_COLUMNS]
    numbered_splits_df = number_rows(
        splits_df, sort_columns, "split_no", scratch, at_most=splits_df.count()
    )

    file_window = f"(PARTITION BY regexp_replace(path, r'{_PART_FILE_PATTERN}', '/file_name=$1') ORDER BY split_no)"
    positions_sql = ", ".join(
        f"int(array_position(names, '{column}')) - 1" for column in FEED_COLUMNS
    )
    return (
        numbered_splits_df.selectExpr(
            "*",
            f"first(first_line) OVER {file_window} AS header",
            f"row_number() OVER {file_window} = 1 AS has_header",
        )
        .selectExpr("*", f"{_build_csv_fields_sql('header')} AS names")
        .selectExpr(
            "*", "array_size(names) AS width", f"array({positions_sql}) AS positions"
        )
        .drop("first_line", "header", "names")
    )


def _build_csv_fields_sql(column: str) -> str:
    """Build SQL that parses a line into unquoted fields, or null if it has invalid quoting or line breaks."""
    raw_fields_sql = (
        f"""regexp_extract_all({column} || ',', r'({_CSV_FIELD_PATTERN}),')"""
    )
    unquote_sql = """f -> IF(startswith(f, '"'), replace(substr(f, 2, length(f) - 2), '""', '"'), f)"""
    return rf"""CASE WHEN NOT contains({column}, '"') AND NOT contains({column}, '\r')
        THEN split({column}, ',')
        WHEN {column} RLIKE r'\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z' THEN transform({raw_fields_sql}, {unquote_sql}) END"""
