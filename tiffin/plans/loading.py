"""Create the warehouse and load feeds into it.

Loads are insert-only: each writes the new rows for every table, validates them, and commits all
tables atomically. A failed load leaves no visible changes, and rerunning a load is idempotent.
"""

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tiffin.operators.broadcasting import is_small
from tiffin.operators.concurrency import map_concurrently, run_concurrently
from tiffin.operators.key_filter import drop_sparse_duplicates
from tiffin.operators.rows import count_rows, empty_frame, is_in, literal_frame
from tiffin.plans.cleaning import (
    IS_VALID,
    clean_rows,
    valid_rows,
    with_iso_times,
    write_clean_rows,
)
from tiffin.plans.normalizing import (
    Normalizer,
    TargetTables,
    feed_columns_for,
    measure_targets,
)
from tiffin.plans.validation import check_added_rows
from tiffin.schema import (
    FEED_COLUMNS,
    ITEMS,
    TABLES,
    get_foreign_keys,
    get_lookup_tables,
)
from tiffin.sources.csv_files import read_multi_line_csv, scan_csv_folder
from tiffin.sources.feeds import require_feed_columns
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction
from tiffin.sources.warehouse import (
    Source,
    Tables,
    Warehouse,
    open_tables,
    require_tables,
)

LOAD_LOG = "load_log"
_LOAD_LOG_SCHEMA = "batch_no int, table_name string, n_inserted bigint, n_after bigint"

# Maximum number of backlog batches to clean and materialize in one pass.
_BATCHES_PER_PASS = 100

# Metadata key under which a load records table sizes for the next load.
_TABLE_SIZES_KEY = "table sizes"

log = logging.getLogger(__name__)

ProgressCallback = Callable[[str], None]


@dataclass(frozen=True)
class LoadReport:
    """Feed metrics and per-table row counts for a load.

    ``n_malformed`` counts CSV lines that could not be parsed into feed rows. Feed metrics are observed
    during execution, so rows from retried tasks are counted again; per-table counts are always exact.
    """

    n_in: int
    n_missing_key: int
    n_duplicate: int
    n_before: dict[str, int]
    n_offered: dict[str, int]
    n_inserted: dict[str, int]
    n_malformed: int = 0

    @property
    def n_after(self) -> dict[str, int]:
        return {
            table: self.n_before[table] + self.n_inserted[table] for table in TABLES
        }

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the counts as a DataFrame with one row per table."""
        counts = (self.n_before, self.n_offered, self.n_inserted, self.n_after)
        return literal_frame(
            spark,
            [(table, *(count[table] for count in counts)) for table in TABLES],
            "table_name string, n_before bigint, n_offered bigint, n_inserted bigint, n_after bigint",
        )


@dataclass(frozen=True)
class MergedTable:
    """A merged table, with inserted rows flagged by ``is_new``, and its incoming key count."""

    rows: DataFrame
    n_offered: int


def create_tables(spark: SparkSession, location: str) -> None:
    """Reset the warehouse at ``location`` to nine empty tables, dropping any others."""
    with Warehouse(spark, location).draft() as txn:
        txn.clear()
        empty_tables = ensure_tables(txn)
        map_concurrently(
            spark, lambda table: txn.append(table, empty_tables[table]), TABLES
        )


def ensure_tables(txn: StoreTransaction) -> dict[str, DataFrame]:
    """Return the nine tables, creating them for a new warehouse. Raises if only some exist."""
    if not txn:
        for table in TABLES.values():
            txn.declare(table.name, table.schema)
    require_tables(txn)
    return {table: txn[table] for table in TABLES}


def describe_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per table and column, with its data type, constraints and the table's row count."""
    tables = open_tables(spark, source)
    dfs = {name: tables[name] for name in TABLES}
    columns = []
    for name, table in TABLES.items():
        types = dict(dfs[name].dtypes)
        parents = {fk.column: fk.parent for fk in get_foreign_keys(name)}
        for position, field in enumerate(table.fields, start=1):
            constraints = (
                field.max_length,
                field.required,
                field == table.key,
                parents.get(field.name),
            )
            columns.append(
                (name, field.name, position, types[field.name], *constraints)
            )
    catalog_df = literal_frame(
        spark,
        columns,
        "table_name string, column_name string, position int, data_type string, max_length int, "
        "required boolean, is_primary_key boolean, parent_table string",
    )
    return catalog_df.join(count_rows(dfs), "table_name")


def load_targets(txn: StoreTransaction) -> TargetTables:
    """Return the nine tables and their sizes, recomputed only if the base version did not record them."""
    tables = ensure_tables(txn)
    cached_stats = txn.notes.get(_TABLE_SIZES_KEY)
    if not txn.base:
        return TargetTables(tables, dict.fromkeys(TABLES, 0), 0)
    if cached_stats and cached_stats["version"] == txn.base.version:
        return TargetTables(
            tables, cached_stats["n_rows"], cached_stats["last_item_id"]
        )
    return measure_targets(tables)


def record_table_sizes(
    txn: StoreTransaction, targets: TargetTables, n_inserted: dict[str, int]
) -> None:
    """Record the updated table sizes in the metadata committed with the batch."""
    n_rows = {table: targets.n_rows[table] + n_inserted[table] for table in TABLES}
    last_item_id = targets.last_item_id + n_inserted[ITEMS]
    txn.notes[_TABLE_SIZES_KEY] = {
        "version": txn.version,
        "n_rows": n_rows,
        "last_item_id": last_item_id,
    }


def stage_batch(
    valid_df: DataFrame,
    get_targets: Callable[[], TargetTables],
    scratch: Scratch,
    columns: Sequence[str] = FEED_COLUMNS,
) -> Normalizer:
    """Clean and stage valid raw rows while fetching target table sizes, then match the rows to the targets."""
    staged_df, targets = run_concurrently(
        valid_df.sparkSession,
        lambda: write_clean_rows(valid_df, scratch, columns),
        get_targets,
    )
    return Normalizer(staged_df, targets, scratch)


def write_new_rows(
    batch: Normalizer, txn: StoreTransaction, on_written: ProgressCallback | None = None
) -> dict[str, DataFrame]:
    """Append a batch's new rows, writing lookups before dependent tables. Returns the written rows by table."""
    spark, inserted_dfs = txn.store.spark, {}

    def write_table(table: str) -> None:
        if batch.may_add_to(table):
            inserted_dfs[table] = txn.append(table, batch.new_rows(table, inserted_dfs))
        if on_written:
            on_written(table)

    def write_with_lookups(table: str) -> None:
        map_concurrently(
            spark, write_table, [lookup.table for lookup in get_lookup_tables(table)]
        )
        write_table(table)

    tables = batch.targets.tables
    referenced_lookups = {
        lookup.table for table in tables for lookup in get_lookup_tables(table)
    }
    map_concurrently(
        spark,
        write_with_lookups,
        [table for table in tables if table not in referenced_lookups],
    )
    return inserted_dfs


def insert_batch(
    batch: Normalizer, txn: StoreTransaction, on_written: ProgressCallback | None = None
) -> dict[str, int]:
    """Insert and validate a batch within a transaction. Returns the inserted row count per table."""
    inserted_dfs = write_new_rows(batch, txn, on_written)
    existing_keys = dict(batch.known)
    if ITEMS in inserted_dfs:
        # Item ids are generated surrogate keys, so existing ids below the first new one cannot collide.
        min_new_id = inserted_dfs[ITEMS].agg(F.min("order_item_id")).scalar()
        existing_keys[ITEMS] = batch.targets.tables[ITEMS].filter(
            col("order_item_id") >= min_new_id
        )
    n_inserted = check_added_rows(txn.store.spark, inserted_dfs, existing_keys)
    for table in inserted_dfs:
        if not n_inserted[table]:
            txn.revert(table)
    if any(n_inserted.values()):
        record_table_sizes(txn, batch.targets, n_inserted)
    return n_inserted


def load_feed(
    feed_df: DataFrame,
    location: str,
    on_written: ProgressCallback | None = None,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Clean a raw feed and merge it into the warehouse at ``location``, creating the warehouse if needed.

    ``on_written`` is called with each table's name as it is written; if it raises, the load aborts.
    ``time_formats`` are fallback Spark datetime patterns for non-ISO timestamps.
    """
    require_feed_columns(feed_df)
    spark = feed_df.sparkSession
    input_obs = Observation()
    valid_obs = Observation()
    count_expr = expr("count(*) AS n")
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        valid_df = (
            with_iso_times(feed_df, time_formats)
            .observe(input_obs, count_expr)
            .filter(IS_VALID)
            .observe(valid_obs, count_expr)
        )
        batch = stage_batch(valid_df, lambda: load_targets(txn), scratch)
        n_inserted = insert_batch(batch, txn, on_written)
    # Spark prunes empty stages from the plan, along with their observed metrics.
    n_in, n_valid = (
        (input_obs.get["n"], valid_obs.get["n"]) if batch.size else (feed_df.count(), 0)
    )
    n_incoming = {
        table: batch.count_offered(table, n_inserted[table]) for table in TABLES
    }
    report = LoadReport(
        n_in,
        n_in - n_valid,
        n_valid - batch.size,
        batch.targets.n_rows,
        n_incoming,
        n_inserted,
    )
    log.info(
        "of %d rows, %d lack a key and %d repeat an order",
        n_in,
        report.n_missing_key,
        report.n_duplicate,
    )
    log.info("rows now in %s: %s", location, report.n_after)
    return report


def load_csv_folder(
    spark: SparkSession,
    folder: str,
    location: str,
    quarantine: str | None = None,
    multi_line: bool = False,
    time_formats: Sequence[str] = (),
) -> LoadReport:
    """Load all CSV files in a folder as one feed. Fails before writing if there are none.

    Malformed lines go to the ``malformed_lines`` table in the quarantine store, which defaults to
    the warehouse's ``quarantine`` folder. With ``multi_line``, quoted fields may contain line breaks
    and a malformed record fails the load.
    """
    quarantine = quarantine or f"{location}/quarantine"
    with Scratch(spark) as scratch:
        if multi_line:
            return load_feed(
                read_multi_line_csv(spark, folder, scratch),
                location,
                time_formats=time_formats,
            )
        scan = scan_csv_folder(spark, folder, scratch)
        n_malformed = scan.set_malformed_aside(quarantine).count()
        log.info("set %d malformed lines aside in %s", n_malformed, quarantine)
        return replace(
            load_feed(scan.feed, location, time_formats=time_formats),
            n_malformed=n_malformed,
        )


def load_batches(
    feed_df: DataFrame, location: str, max_batches: int | None = None
) -> DataFrame:
    """Load a backlog of exports in ``batch_no`` order, committing each batch separately.

    The ``load_log`` table is committed with each batch, so a later call resumes from the first
    unlogged batch. ``max_batches`` limits how many batches this call loads. Returns the load log.
    """
    require_feed_columns(feed_df, "batch_no")
    spark = feed_df.sparkSession
    warehouse = Warehouse(feed_df.sparkSession, location)
    n_remaining = math.inf if max_batches is None else max_batches
    while n_remaining:
        pending_df = feed_df.select("batch_no").subtract(
            read_load_log(spark, location).select("batch_no")
        )
        batch_numbers = [
            batch_no
            for (batch_no,) in pending_df.orderBy("batch_no").take(
                min(n_remaining, _BATCHES_PER_PASS)
            )
        ]
        if batch_numbers:
            _load_pending(feed_df, batch_numbers, warehouse)
        n_remaining = (
            n_remaining - len(batch_numbers)
            if len(batch_numbers) == _BATCHES_PER_PASS
            else 0
        )
    return read_load_log(spark, location)


def read_load_log(spark: SparkSession, location: str) -> DataFrame:
    """Return the inserted and resulting row counts for each committed batch and table."""
    tables = open_tables(spark, location)
    return (
        tables[LOAD_LOG]
        if LOAD_LOG in tables
        else literal_frame(spark, [], _LOAD_LOG_SCHEMA)
    )


def merge_tables(
    feed_df: DataFrame, location: str, *tables: str
) -> dict[str, MergedTable]:
    """Merge a feed into the given tables and their lookups, e.g. to backfill only those tables.

    Other parent tables are neither loaded nor validated.
    """
    spark = feed_df.sparkSession
    table_names = [
        *(lookup.table for table in tables for lookup in get_lookup_tables(table)),
        *tables,
    ]
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        existing_tables = {name: txn[name] for name in table_names}
        columns = list(dict.fromkeys(["order_id", *feed_columns_for(table_names)]))
        batch = stage_batch(
            feed_df.filter(IS_VALID),
            lambda: measure_targets(existing_tables),
            scratch,
            columns,
        )
        n_inserted = {
            table: df.count() for table, df in write_new_rows(batch, txn).items()
        }
        for table in n_inserted:
            if not n_inserted[table]:
                txn.revert(table)
    return {
        table: MergedTable(
            existing_tables[table]
            .withColumn("is_new", lit(False))
            .unionByName(
                txn.added_since(txn.base, table).withColumn("is_new", lit(True))
            ),
            batch.count_offered(table, n_inserted.get(table, 0)),
        )
        for table in tables
    }


def _load_pending(
    feed_df: DataFrame, batch_numbers: list[int], warehouse: Warehouse
) -> None:
    with Scratch(warehouse.spark) as scratch:
        raw_df = feed_df.filter(is_in("batch_no", batch_numbers))
        is_small_feed = is_small(feed_df)
        backlog_df = (clean_rows if is_small_feed else valid_rows)(
            raw_df, FEED_COLUMNS, within=["batch_no"]
        )
        batches = scratch.keep_apart(backlog_df, "batch_no")
        empty_df = empty_frame(warehouse.spark, backlog_df.drop("batch_no").schema)
        for batch_no in batch_numbers:
            with Scratch(warehouse.spark) as batch_scratch:
                batch_df = batches.get(batch_no, empty_df)
                clean_df = (
                    batch_df
                    if is_small_feed
                    else drop_sparse_duplicates(
                        batch_df, "order_id", "src_pos", batch_scratch
                    )
                )
                _load_and_log(clean_df, batch_no, warehouse, batch_scratch)


def _load_and_log(
    clean_df: DataFrame, batch_no: int, warehouse: Warehouse, scratch: Scratch
) -> None:
    with warehouse.draft() as txn:
        batch = Normalizer(clean_df, load_targets(txn), scratch)
        n_inserted = insert_batch(batch, txn)
        entries = [
            (batch_no, table, n, batch.targets.n_rows[table] + n)
            for table, n in n_inserted.items()
        ]
        txn.append(LOAD_LOG, literal_frame(warehouse.spark, entries, _LOAD_LOG_SCHEMA))
    log.info("finished batch %d; rows inserted: %s", batch_no, n_inserted)
