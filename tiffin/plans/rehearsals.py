"""Dry runs: preview the effect of a write job by running it against a temporary warehouse.

Each takes a folder with a warehouse and its pending inputs (``order_feed``, ``feed_lines`` and
``key_changes``), runs in scratch space and leaves the folder unchanged.
"""

from collections.abc import Callable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics.catalog import DEFAULT_CATALOG, read_view
from tiffin.analytics.exploration import table_row_counts
from tiffin.analytics.lasting_names import deploy_names, measure_names, open_warehouse
from tiffin.operators.rows import literal_frame, union_all
from tiffin.plans import (
    deleting,
    enforcing,
    inserting,
    loading,
    maintenance,
    rekeying,
    workflows,
)
from tiffin.plans.cleaning import clean_rows, valid_rows
from tiffin.schema import (
    CUISINES,
    CUSTOMERS,
    DELIVERIES,
    FEEDBACK,
    ITEMS,
    LOCATIONS,
    LOOKUPS,
    ORDERS,
    RESTAURANTS,
    ROUTES,
    TABLES,
)
from tiffin.session import create_isolated_session
from tiffin.sources.csv_files import scan_csv_folder
from tiffin.sources.feeds import read_feed_lines, read_key_changes, read_order_feed
from tiffin.sources.line_archive import restore_csv_files
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import Warehouse, open_tables, create_shallow_clone

# Timestamp formats common in exports: day first, month first, and ISO with fractional seconds.
COMMON_TIME_FORMATS = (
    "dd/MM/yyyy HH:mm",
    "MM/dd/yyyy HH:mm",
    "yyyy-MM-dd HH:mm:ss.SSSSSS",
)


class LoadStopped(RuntimeError):
    """Raised to simulate a load failure during a recovery dry run."""


def rehearse_reset(spark: SparkSession, folder: str) -> DataFrame:
    """Reset a clone of the warehouse and return the catalog of its nine empty tables."""
    location = create_shallow_clone(spark, folder)
    loading.create_tables(spark, location)
    return loading.describe_tables(spark, location)


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Restore the archived CSV files, quarantine malformed lines and return the raw records."""
    output_scratch = Scratch(spark)
    with Scratch(spark) as csv_scratch:
        scan = scan_csv_folder(
            spark, _restore_archive(spark, folder, csv_scratch), output_scratch
        )
    scan.set_malformed_aside(output_scratch.child("quarantine"))
    return scan.numbered_records


def csv_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the archived CSV files into a new warehouse, register its views and return the order summary."""
    location = Scratch(spark).path
    with Scratch(spark) as csv_scratch:
        workflows.set_up_from_csv(
            spark, _restore_archive(spark, folder, csv_scratch), location
        )
    return read_view(spark, "vw_order_summary")


def first_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed into a new warehouse and return each table's row count."""
    report = loading.load_feed(read_order_feed(spark, folder), Scratch(spark).path)
    return report.to_frame(spark).selectExpr("table_name", "n_after AS n_rows")


def load_with_time_formats(
    spark: SparkSession, folder: str, time_formats: Sequence[str] = COMMON_TIME_FORMATS
) -> DataFrame:
    """Load a new warehouse using extra timestamp formats. Returns the orders with order and delivery times."""
    location = Scratch(spark).path
    loading.load_feed(
        read_order_feed(spark, folder), location, time_formats=time_formats
    )
    tables = open_tables(spark, location)
    delivery_times_df = tables[DELIVERIES].select("order_id", "delivery_time")
    return (
        tables[ORDERS]
        .drop("delivery_method")
        .join(delivery_times_df, "order_id", "left")
    )


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the feed into a clone of the warehouse and return the load counts per table."""
    report = loading.load_feed(
        read_order_feed(spark, folder), create_shallow_clone(spark, folder)
    )
    return report.to_frame(spark)


def recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Abort a load midway, restart it, then rerun it. Returns the row counts visible to readers at each step."""
    feed_df = read_order_feed(spark, folder)
    location = create_shallow_clone(spark, folder)

    def inject_failure(table: str) -> None:
        raise LoadStopped(f"stopped after writing {table}")

    def get_row_counts() -> dict[str, int]:
        return dict(table_row_counts(spark, location).collect())

    def load_and_count(
        on_written: Callable[[str], None] | None = None,
    ) -> dict[str, int]:
        try:
            loading.load_feed(feed_df, location, on_written)
        except LoadStopped as exc:
            loading.log.info("the load failed as planned: %s", exc)
        return get_row_counts()

    counts_by_step = [
        get_row_counts(),
        load_and_count(inject_failure),
        load_and_count(),
        load_and_count(),
    ]
    return literal_frame(
        spark,
        [(table, *(counts[table] for counts in counts_by_step)) for table in TABLES],
        "table_name string, n_before bigint, n_after_stop bigint, n_after_restart bigint, "
        "n_after_rerun bigint",
    )


def backlog_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the feed's first batch, then resume with the rest. Returns the load log."""
    feed_df = read_order_feed(spark, folder)
    location = create_shallow_clone(spark, folder)
    loading.load_batches(feed_df, location, max_batches=1)
    return loading.load_batches(feed_df, location)


def load_and_report(spark: SparkSession, folder: str) -> DataFrame:
    """Register the views, load the feed, and return the city metrics with the number of orders added."""
    return workflows.load_and_refresh_cities(
        read_order_feed(spark, folder), create_shallow_clone(spark, folder)
    )


def rehearse_load_with_reader(spark: SparkSession, folder: str) -> DataFrame:
    """Deploy the catalog objects in one session, open them in a second, and load the feed in a third.

    Returns what the reader session sees for each object before and after the load, without reopening
    the warehouse: the row count and, for views that count orders or deliveries, the sum of those counts.
    """
    deploy_session, reader_session, loader_session = (
        create_isolated_session(spark) for _ in range(3)
    )
    location = create_shallow_clone(deploy_session, folder)
    deploy_names(deploy_session, location)
    reader = open_warehouse(reader_session, location)
    counts_before = measure_names(reader)
    loading.load_feed(read_order_feed(loader_session, folder), location)
    counts_after = measure_names(reader)
    return literal_frame(
        spark,
        [
            (name, entry["kind"], *chain(*zip(counts_before[name], counts_after[name])))
            for name, entry in DEFAULT_CATALOG.items()
        ],
        "object_name string, kind string, n_before bigint, n_after bigint, orders_before bigint, orders_after bigint",
    )


def merge_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged cities; existing ids are preserved and new names get sequential ids."""
    return _rehearse_merge(spark, folder, LOCATIONS)


def merge_cuisines(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged cuisines; existing ids are preserved and new names get sequential ids."""
    return _rehearse_merge(spark, folder, CUISINES)


def merge_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged routes; a new route takes its type and flags from its first feed row."""
    return _rehearse_merge(spark, folder, ROUTES)


def merge_restaurants(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged restaurants, including new ones from the feed."""
    return _rehearse_merge(spark, folder, RESTAURANTS)


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged customers; a new customer's attributes come from their first feed row."""
    return _rehearse_merge(spark, folder, CUSTOMERS)


def merge_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged orders; a resent order keeps its existing values."""
    return _rehearse_merge(spark, folder, ORDERS)


def merge_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged order items; new items get sequential ids in arrival order."""
    return _rehearse_merge(spark, folder, ITEMS)


def merge_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged deliveries, with route names resolved to ids."""
    return _rehearse_merge(spark, folder, DELIVERIES)


def merge_feedback(spark: SparkSession, folder: str) -> DataFrame:
    """Return the merged feedback: one row per order, even if all its scores are null."""
    return _rehearse_merge(spark, folder, FEEDBACK)


def assigned_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids assigned to new cities, cuisines, routes and items, each with its name or order id."""
    subject_columns = {
        table: lookup.name_column for table, lookup in LOOKUPS.items()
    } | {ITEMS: "order_id"}
    merged_tables = loading.merge_tables(
        read_order_feed(spark, folder),
        create_shallow_clone(spark, folder),
        *subject_columns,
    )
    return union_all(
        merged_tables[table]
        .rows.filter("is_new")
        .selectExpr(
            f"'{table}' AS table_name",
            f"{TABLES[table].key.name} AS id",
            f"{column} AS subject",
        )
        for table, column in subject_columns.items()
    )


def bulk_append(spark: SparkSession, folder: str) -> DataFrame:
    """Append the feed's cleaned orders to a new table and return the incoming and resulting row counts."""
    orders_df = clean_rows(read_order_feed(spark, folder), TABLES[ORDERS].columns).drop(
        "src_pos"
    )
    store = TableStore(spark, Scratch(spark).path)
    n_incoming = inserting.append_rows(orders_df, store, ORDERS)
    stored_df = store.snapshot()[ORDERS]
    return stored_df.selectExpr(
        f"'{ORDERS}' AS table_name",
        f"{n_incoming}L AS n_offered",
        "count(*) AS n_after",
    )


def order_insertion(spark: SparkSession, folder: str) -> DataFrame:
    """Insert missing orders from all valid feed rows, without deduplicating first. Returns the inserted rows."""
    orders_df = valid_rows(read_order_feed(spark, folder), TABLES[ORDERS].columns)
    warehouse = Warehouse(spark, create_shallow_clone(spark, folder))
    with Scratch(spark) as scratch:
        return inserting.insert_if_absent(
            scratch.keep(orders_df), warehouse, ORDERS, "order_id", "src_pos"
        )


def rehearse_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Compact a clone of the warehouse and return each table's row count and new layout."""
    return maintenance.compact_tables(spark, create_shallow_clone(spark, folder))


def order_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested orders and return the remaining row counts per order id."""
    location = create_shallow_clone(spark, folder)
    deleting.delete_orders(read_key_changes(spark, folder), location)
    return deleting.count_rows_per_order(open_tables(spark, location))


def lookup_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the requested cities, cuisines and routes and return the foreign keys set to null."""
    changes_df = read_key_changes(spark, folder)
    return deleting.delete_lookup_rows(changes_df, create_shallow_clone(spark, folder))


def parent_deletion(spark: SparkSession, folder: str) -> DataFrame:
    """Process customer and restaurant deletion requests and return the outcome of each."""
    changes_df = read_key_changes(spark, folder)
    return deleting.delete_unused_parents(
        changes_df, create_shallow_clone(spark, folder)
    )


def key_change(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and apply key change requests and return the outcome of each."""
    return rekeying.change_keys(
        read_key_changes(spark, folder), create_shallow_clone(spark, folder)
    )


def item_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate order items and return the retained rows with their duplicate counts."""
    return maintenance.deduplicate_items(spark, create_shallow_clone(spark, folder))


def reference_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Enforce referential integrity and return the foreign keys that were nulled or whose rows were dropped."""
    return enforcing.enforce_references(spark, folder, Scratch(spark).path)


def _rehearse_merge(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return loading.merge_tables(
        read_order_feed(spark, folder), create_shallow_clone(spark, folder), table
    )[table].rows


def _restore_archive(spark: SparkSession, folder: str, scratch: Scratch) -> str:
    csv_folder = scratch.child("csv")
    restore_csv_files(read_feed_lines(spark, folder), csv_folder)
    return csv_folder
