"""Enforce referential integrity on tables copied sequentially from a live database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tiffin.errors import IntegrityError
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import literal_frame, union_all
from tiffin.plans.change_requests import join_keys
from tiffin.plans.key_audits import audit_foreign_keys
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    FEEDBACK,
    ITEMS,
    ORDERS,
    TABLES,
    ForeignKey,
    OnDelete,
    get_foreign_keys,
)
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction, Snapshot
from tiffin.sources.warehouse import (
    Source,
    Tables,
    Warehouse,
    open_tables,
    require_tables,
)

REFERENCE_REPAIRS = "reference_repairs"
_REPAIR_COLUMNS = "table_name string, row_key string, column_name string, old_value string, action string"

# Tables in each step depend only on the keys that remain after earlier steps.
_STEPS = ((CUSTOMERS, ORDERS), (ITEMS, DELIVERIES, FEEDBACK))

# Metadata key for the location and version that a warehouse's tables were imported from.
_ORIGIN = "copied from"


def quarantine_table_name(table: str) -> str:
    """Return the name of the quarantine table, which stores removed rows in full with their ``reason``."""
    return f"quarantined_{table.removeprefix('wh_')}"


def enforce_references(spark: SparkSession, source: Source, location: str) -> DataFrame:
    """Publish the nine source tables to ``location`` with all eight foreign keys enforced.

    City, cuisine and route IDs missing from their lookup table are set to null. Orders with no matching
    customer or restaurant are removed, as are items, deliveries and feedback whose order is missing or removed.
    Keys are matched exactly, and no other data changes. Removed rows are quarantined
    (see :func:`quarantine_table_name`).

    Returns one row per changed or removed row and violating column, with ``action`` set to ``set_null`` or
    ``removed``; these rows are also appended to ``reference_repairs``. All tables are validated and then
    published atomically. The operation is idempotent: a second run changes nothing and returns no rows.

    Source files are never modified, and files without violations are referenced rather than copied.
    To repair a warehouse in place, pass it as both ``source`` and ``location``. Raises ``FileExistsError``
    if ``location`` contains tables from a different source.
    """
    tables = open_tables(spark, source)
    require_tables(tables)
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        _import_source_tables(tables, txn)
        repair_dfs = []
        for step in _STEPS:
            repairs_by_table = map_concurrently(
                spark,
                lambda table: _repair_dangling_references(txn, table, scratch),
                step,
            )
            repair_dfs += [df for df in repairs_by_table.values() if df is not None]
        if not repair_dfs:
            return literal_frame(spark, [], _REPAIR_COLUMNS)
        if violation := audit_foreign_keys(spark, txn).first():
            raise IntegrityError(
                f"{violation.child_table}.{violation.child_column} still leads nowhere"
            )
        return txn.append(REFERENCE_REPAIRS, union_all(repair_dfs))


def _import_source_tables(tables: Tables, txn: StoreTransaction) -> None:
    """Import the tables into a new warehouse, unless it is their source or has already imported them."""
    origin = (
        [tables.store.location, tables.version]
        if isinstance(tables, Snapshot)
        else None
    )
    if origin and (origin[0] == txn.store.location or origin == txn.notes.get(_ORIGIN)):
        return
    if txn:
        raise FileExistsError(f"{txn.store.location} already holds other tables")
    if origin:
        txn.share(tables)
        txn.notes[_ORIGIN] = origin
    else:
        for table in TABLES.values():
            txn.declare(table.name, table.schema)
        map_concurrently(
            txn.store.spark, lambda table: txn.append(table, tables[table]), TABLES
        )


def _repair_dangling_references(
    txn: StoreTransaction, table: str, scratch: Scratch
) -> DataFrame | None:
    """Rewrite the table parts that contain dangling references and return the repairs, if any."""
    if not txn.paths(table):
        return None
    foreign_keys = get_foreign_keys(table)
    dangling_keys = scratch.keep_all(
        {fk.column: _find_dangling_keys(txn, fk) for fk in foreign_keys}
    )
    required_columns = [
        fk.column for fk in foreign_keys if fk.on_delete is not OnDelete.SET_NULL
    ]
    is_removed = (
        " OR ".join(map(_missing_parent_flag_name, required_columns)) or "false"
    )

    def flag_violations(df: DataFrame) -> DataFrame:
        for column, keys_df in dangling_keys.items():
            df = join_keys(
                df,
                table,
                txn,
                keys_df.withColumn(_missing_parent_flag_name(column), lit(True)),
                column,
                "left",
            )
        return df.fillna(
            False, list(map(_missing_parent_flag_name, dangling_keys))
        ).withColumn("is_removed", expr(is_removed))

    violations_df = scratch.keep(
        flag_violations(txn.with_part_names(table)).filter(
            " OR ".join(map(_missing_parent_flag_name, dangling_keys))
        )
    )
    affected_parts = [
        part for (part,) in violations_df.select("part").distinct().collect()
    ]
    if not affected_parts:
        return None
    set_null_exprs = {
        column: expr(f"IF({_missing_parent_flag_name(column)}, NULL, {column})")
        for column in dangling_keys
        if column not in required_columns
    }
    txn.append(
        table,
        flag_violations(txn.read_parts(table, affected_parts))
        .filter("NOT is_removed")
        .withColumns(set_null_exprs),
    )
    txn.drop_parts(table, affected_parts)
    if required_columns:
        reasons_sql = ", ".join(
            f"IF({_missing_parent_flag_name(column)}, 'unknown {column}', NULL)"
            for column in required_columns
        )
        quarantine_columns = [
            *TABLES[table].columns,
            f"concat_ws(', ', {reasons_sql}) AS reason",
        ]
        txn.append(
            quarantine_table_name(table),
            violations_df.filter("is_removed").selectExpr(*quarantine_columns),
        )
    return union_all(
        violations_df.filter(
            f"{_missing_parent_flag_name(column)} AND is_removed = {column in required_columns}"
        ).selectExpr(
            f"'{table}' AS table_name",
            f"string({TABLES[table].key.name}) AS row_key",
            f"'{column}' AS column_name",
            f"string({column}) AS old_value",
            "IF(is_removed, 'removed', 'set_null') AS action",
        )
        for column in dangling_keys
    )


def _find_dangling_keys(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return the foreign key values that have no matching parent row.

    Only distinct keys are shuffled. As long as few keys are dangling, full rows are never shuffled.
    """
    child_keys_df = tables[fk.child].select(fk.column).dropna().distinct()
    return child_keys_df.join(tables[fk.parent], fk.column, "left_anti")


def _missing_parent_flag_name(column: str) -> str:
    return f"lacks_{column}"
