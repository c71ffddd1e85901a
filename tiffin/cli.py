"""Load, maintain and query a meal courier's order warehouse."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics import (
    analysis,
    catalog,
    charts,
    delay,
    english,
    estimates,
    exploration,
    lasting_names,
    loyalty,
    procedures,
    profiling,
    reports,
    satisfaction,
    views,
)
from tiffin.errors import TiffinError
from tiffin.models import customers, effects, prediction
from tiffin.models.satisfaction import satisfaction_regression
from tiffin.plans import (
    cleaning,
    deleting,
    enforcing,
    feed_quality,
    history,
    key_audits,
    loading,
    maintenance,
    rekeying,
)
from tiffin.schema import DELIVERIES, ORDERS
from tiffin.session import build_session
from tiffin.sources.line_archive import restore_csv_files
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import open_tables, create_shallow_clone
from tiffin.streaming import feed_jobs, order_jobs
from tiffin.streaming.inputs import read_feed_stream, read_table_stream

Arguments = argparse.Namespace

# Everything that reads a warehouse and returns rows, by name.
QUERIES = {
    query.__name__: query
    for query in (
        *views.VIEWS.values(),
        *analysis.RESULT_QUERIES.values(),
        reports.restaurant_scorecards,
        reports.customer_profiles,
        exploration.city_monthly_trend,
        exploration.delay_by_traffic_weather,
        exploration.delay_cube,
        charts.method_delay_series,
        charts.loyalty_series,
        delay.delay_factor_ranking,
        delay.efficiency_tiers,
        delay.efficiency_delay_fit,
        satisfaction.satisfaction_factor_ranking,
        satisfaction.best_quality_combination,
        satisfaction.satisfaction_by_delay,
        loyalty.loyalty_roi,
        loyalty.loyalty_gap_intervals,
        loyalty.loyalty_reorder_gaps,
        loyalty.loyalty_cohort_retention,
        estimates.approx_delay_percentiles,
        estimates.approx_active_customers,
        estimates.approx_frequent_food_items,
        effects.adjusted_delay_effects,
        effects.adjusted_restaurant_ratings,
        prediction.delay_prediction,
        prediction.late_risk_prediction,
        satisfaction_regression,
        customers.loyalty_propensity,
        customers.customer_segments,
        key_audits.audit_foreign_keys,
        loading.describe_tables,
        profiling.profile_warehouse,
    )
}

# Reports on a raw feed, some of which compare it with the warehouse's tables.
_FEED_CHECKS = {
    "funnel": lambda feed, tables: cleaning.compute_cleaning_funnel(feed),
    "coercions": lambda feed, tables: feed_quality.count_coercions(feed),
    "gaps": lambda feed, tables: feed_quality.count_missing_required_values(feed),
    "oversized": lambda feed, tables: feed_quality.find_oversized_values(feed),
    "spellings": feed_quality.map_spellings,
    "names": feed_quality.resolve_feed_names,
    "corrections": lambda feed, tables: feed_quality.find_ignored_corrections(
        feed, tables[ORDERS]
    ),
}

_CHANGE_OPERATIONS = {
    "delete-orders": deleting.delete_orders,
    "delete-lookups": deleting.delete_lookup_rows,
    "delete-parents": deleting.delete_unused_parents,
    "rekey": rekeying.change_keys,
}


def create(spark: SparkSession, args: Arguments) -> DataFrame:
    """Reset the warehouse to nine empty tables."""
    loading.create_tables(spark, args.warehouse)
    return loading.describe_tables(spark, args.warehouse)


def copy(spark: SparkSession, args: Arguments) -> None:
    """Make a working copy of the warehouse without copying its data."""
    print(create_shallow_clone(spark, args.warehouse, args.target))


def deploy(spark: SparkSession, args: Arguments) -> None:
    """Store the table and view names with the warehouse, for notebooks that open it later."""
    lasting_names.deploy_names(spark, args.warehouse)


def load_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a folder of CSV exports."""
    options = {"multi_line": args.multi_line, "time_formats": args.time_format}
    return loading.load_csv_folder(
        spark, args.folder, args.warehouse, **options
    ).to_frame(spark)


def load(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a raw feed that is stored as Parquet."""
    feed = spark.read.parquet(args.feed)
    return loading.load_feed(
        feed, args.warehouse, time_formats=args.time_format
    ).to_frame(spark)


def load_batches(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load a Parquet feed one batch at a time, resuming after the finished ones."""
    feed = cleaning.with_iso_times(spark.read.parquet(args.feed), args.time_format)
    return loading.load_batches(feed, args.warehouse)


def restore_csv(spark: SparkSession, args: Arguments) -> None:
    """Write a Parquet archive of CSV lines back to files, in a new folder."""
    restore_csv_files(spark.read.parquet(args.archive), args.folder)


def check_feed(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show what a load of a Parquet feed would drop, change, cut or ignore."""
    return _FEED_CHECKS[args.check](
        spark.read.parquet(args.feed), open_tables(spark, args.warehouse)
    )


def quarantine(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write the rows that a load of a Parquet feed drops to the warehouse's quarantine."""
    rejected = feed_quality.quarantine_rejected_rows(
        spark.read.parquet(args.feed), f"{args.warehouse}/quarantine"
    )
    return rejected.groupBy("reason", "missing_columns").count()


def change(spark: SparkSession, args: Arguments) -> DataFrame | None:
    """Apply one kind of the requests in a Parquet table of key changes."""
    return _CHANGE_OPERATIONS[args.kind](
        spark.read.parquet(args.requests), args.warehouse
    )


def repair_items(spark: SparkSession, args: Arguments) -> DataFrame:
    """Remove the order items that repeated loads appended again."""
    return maintenance.deduplicate_items(spark, args.warehouse).filter("n_removed > 0")


def enforce_references(spark: SparkSession, args: Arguments) -> DataFrame:
    """Quarantine rows without a required parent, and clear optional references that lead nowhere."""
    return enforcing.enforce_references(
        spark, args.source or args.warehouse, args.warehouse
    )


def customer_history(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write each customer's periods of city and membership in a Parquet feed to an output folder."""
    return history.write_customer_history(spark.read.parquet(args.feed), args.output)


def compact(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rewrite the tables in buckets, so that reports join them without a shuffle."""
    return maintenance.compact_tables(spark, args.warehouse)


def query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a view, breakdown, estimate, model or audit by name."""
    return QUERIES[args.name](spark, args.warehouse)


def report(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a parameterized report by name."""
    return procedures.call_report(spark, args.warehouse, args.name, args.argument)


def sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a query over the tables and views, or call a report."""
    return catalog.run_sql(spark, args.warehouse, args.text)


def ask(spark: SparkSession, args: Arguments) -> DataFrame:
    """Answer an English question."""
    answer = english.ask(spark, args.warehouse, args.question)
    print(answer.sql, answer.summary, sep="\n\n")
    return answer.rows


def analyze(spark: SparkSession, args: Arguments) -> DataFrame:
    """Write all standard results to an output folder."""
    return analysis.run_analysis(spark, args.warehouse, args.output)


def read(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read a table that an analysis, a stream or the quarantine has written."""
    return TableStore(spark, args.output).snapshot()[args.table]


def stream_load(spark: SparkSession, args: Arguments) -> None:
    """Load the Parquet feed files that arrive in a landing folder."""
    feed_jobs.start_feed_load(
        read_feed_stream(spark, args.feed), args.warehouse, args.every
    ).awaitTermination()


def stream_delays(spark: SparkSession, args: Arguments) -> None:
    """Keep the delay figures current from the feed files that arrive."""
    feed_jobs.start_delay_figures(
        read_feed_stream(spark, args.feed), args.output, args.every
    ).awaitTermination()


def stream_alerts(spark: SparkSession, args: Arguments) -> None:
    """Raise an alert for each late delivery that arrives."""
    deliveries = read_table_stream(spark, args.deliveries, DELIVERIES)
    tables = open_tables(spark, args.warehouse)
    order_jobs.start_late_alerts(
        deliveries, tables, args.output, every=args.every
    ).awaitTermination()


def stream_status(spark: SparkSession, args: Arguments) -> None:
    """Match arriving orders and deliveries, and keep each order's status current."""
    streams = read_table_stream(spark, args.orders, ORDERS), read_table_stream(
        spark, args.deliveries, DELIVERIES
    )
    order_jobs.start_order_completion(
        *streams, args.output, every=args.every
    ).awaitTermination()


def stream_revenue(spark: SparkSession, args: Arguments) -> None:
    """Keep each city's daily revenue current from the orders that arrive."""
    orders = read_table_stream(spark, args.orders, ORDERS)
    tables = open_tables(spark, args.warehouse)
    order_jobs.start_daily_revenue(
        orders, tables, args.output, args.every
    ).awaitTermination()


def build_parser() -> argparse.ArgumentParser:
    """One sub-command per function above."""
    parser = argparse.ArgumentParser(prog="tiffin", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=50, metavar="N", help="result rows to print"
    )
    parser.add_argument(
        "--save", metavar="FOLDER", help="write the whole result there as Parquet"
    )
    parser.set_defaults(dry_run=False)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    changing = argparse.ArgumentParser(add_help=False)
    changing.add_argument(
        "--dry-run",
        action="store_true",
        help="work on a throwaway copy of the warehouse",
    )
    parsing = argparse.ArgumentParser(add_help=False)
    parsing.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="a further Spark pattern for times",
    )
    streaming = argparse.ArgumentParser(add_help=False)
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running; without it, stop when caught up",
    )

    def add(
        command: Callable, *positionals: str, options: Sequence = ()
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        sub = commands.add_parser(
            name, help=purpose, description=purpose, parents=options
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        return sub

    add(create, "warehouse", options=[changing])
    add(copy, "warehouse", "target")
    add(deploy, "warehouse", options=[changing])
    from_csv = add(load_csv, "warehouse", "folder", options=[changing, parsing])
    from_csv.add_argument(
        "--multi-line", action="store_true", help="quoted fields may hold line breaks"
    )
    add(load, "warehouse", "feed", options=[changing, parsing])
    add(load_batches, "warehouse", "feed", options=[changing, parsing])
    add(restore_csv, "archive", "folder")
    add(check_feed, "warehouse", "feed").add_argument("check", choices=_FEED_CHECKS)
    add(quarantine, "warehouse", "feed", options=[changing])
    add(change, "warehouse", "requests", options=[changing]).add_argument(
        "kind", choices=_CHANGE_OPERATIONS
    )
    add(repair_items, "warehouse", options=[changing])
    enforcement = add(enforce_references, "warehouse", options=[changing])
    enforcement.add_argument(
        "--source",
        metavar="FOLDER",
        help="copied tables, from which to make a new warehouse",
    )
    add(customer_history, "feed", "output")
    add(compact, "warehouse", options=[changing])
    add(query, "warehouse").add_argument(
        "name", choices=QUERIES, metavar="name", help=", ".join(QUERIES)
    )
    reporting = add(report, "warehouse")
    reporting.add_argument("name", choices=procedures.PROCEDURES)
    reporting.add_argument("argument", nargs="?")
    add(sql, "warehouse", "text")
    add(ask, "warehouse", "question")
    add(analyze, "warehouse", "output")
    add(read, "output", "table")
    add(stream_load, "warehouse", "feed", options=[streaming])
    add(stream_delays, "feed", "output", options=[streaming])
    add(stream_alerts, "warehouse", "deliveries", "output", options=[streaming])
    add(stream_status, "orders", "deliveries", "output", options=[streaming])
    add(stream_revenue, "warehouse", "orders", "output", options=[streaming])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and print or save its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tiffin").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if args.dry_run:
        args.warehouse = create_shallow_clone(spark, args.warehouse)
    try:
        result = args.command(spark, args)
    except (TiffinError, FileNotFoundError, FileExistsError) as error:
        raise SystemExit(f"tiffin: {error}") from error
    if result is not None and args.save:
        result.write.parquet(args.save)
    elif result is not None:
        result.show(args.show, truncate=False)
