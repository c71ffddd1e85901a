"""Apply primary key change requests and cascade them to all referencing tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from tiffin.operators.concurrency import map_concurrently, run_concurrently
from tiffin.operators.skew import find_hot_keys, salted_join
from tiffin.plans.change_requests import (
    cast_key_sql,
    is_valid_key_sql,
    join_keys,
    count_key_usage,
    select_old_keys,
    rewrite_affected_parts,
    filter_by_keys_if_small,
    select_requests,
)
from tiffin.plans.validation import check_primary_keys
from tiffin.schema import FOREIGN_KEYS, TABLES_BY_PRIMARY_KEY, TABLES
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction
from tiffin.sources.warehouse import Tables, Warehouse

_PARENT_TABLES = list(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))


def change_keys(changes: DataFrame, location: str) -> DataFrame:
    """Validate rekey requests, apply the valid ones and commit all tables atomically.

    Returns each request with the number of child rows updated and its ``status``, the first match
    among: ``unknown`` (the old key does not exist), ``invalid`` (the new key doesn't fit the column),
    ``taken`` (the new key already exists), ``conflict`` (another request has the same old or new key,
    or child rows already reference the new one) and ``applied``. Only the table parts that contain
    an old key are rewritten.
    """
    spark = changes.sparkSession
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        results_df = Scratch(spark).keep(
            _validate_rekey_requests(changes, txn.base, scratch)
        )
        key_mappings = _write_key_mappings(
            results_df.filter("status = 'applied'"), scratch
        )
        affected_tables = {
            *key_mappings,
            *(fk.child for fk in FOREIGN_KEYS if fk.parent in key_mappings),
        }
        mappings_by_column = {
            TABLES[table].key.name: mapping_df
            for table, mapping_df in key_mappings.items()
        }
        map_concurrently(
            spark,
            lambda table: _apply_key_mappings(txn, table, mappings_by_column),
            affected_tables,
        )
        check_primary_keys(
            spark,
            {
                table: filter_by_keys_if_small(
                    txn[table], mapping_df.selectExpr(f"new_key AS {column}")
                )
                for column, mapping_df in mappings_by_column.items()
                for table in TABLES_BY_PRIMARY_KEY[column]
            },
        )
    return results_df


def _validate_rekey_requests(
    changes: DataFrame, tables: Tables, scratch: Scratch
) -> DataFrame:
    requests_df = select_requests(
        changes, "rekey", _PARENT_TABLES, "old_key", "new_key"
    )
    usage_df, hot_old_keys, hot_new_keys = run_concurrently(
        changes.sparkSession,
        lambda: scratch.keep(
            count_key_usage(tables, requests_df, scratch, "old_key", "new_key")
        ),
        lambda: find_hot_keys(changes, "old_key"),
        lambda: find_hot_keys(changes, "new_key"),
    )
    for side, other, hot_keys in (
        ("old", "new", hot_old_keys),
        ("new", "old", hot_new_keys),
    ):
        counts_sql = (
            f"struct(n_held, n_references, n_{side}_key AS n_requests) AS {side}"
        )
        side_usage_df = usage_df.selectExpr(
            "table_name", f"key AS {side}_key", counts_sql
        )
        requests_df = salted_join(
            requests_df,
            side_usage_df,
            f"{side}_key",
            spread_by=f"{other}_key",
            hot=hot_keys,
            also_on=["table_name"],
        )
    valid_key_cases = " ".join(
        f"WHEN '{table}' THEN {is_valid_key_sql('new_key', table)}"
        for table in _PARENT_TABLES
    )
    status_sql = f"""CASE WHEN old.n_held = 0 THEN 'unknown'
        WHEN NOT CASE table_name {valid_key_cases} END THEN 'invalid'
        WHEN new.n_held > 0 THEN 'taken'
        WHEN old.n_requests > 1 OR new.n_requests > 1 OR new.n_references > 0 THEN 'conflict'
        ELSE 'applied' END"""
    return requests_df.withColumn("status", expr(status_sql)).selectExpr(
        "table_name",
        "old_key",
        "new_key",
        "status",
        "IF(status = 'applied', old.n_references, 0) AS n_references",
    )


def _write_key_mappings(
    applied_df: DataFrame, scratch: Scratch
) -> dict[str, DataFrame]:
    """Materialize each rekeyed table's old-to-new key mapping separately, so small ones can be broadcast."""
    tables = [
        row.table_name for row in applied_df.select("table_name").distinct().collect()
    ]
    return scratch.keep_all(
        {
            table: select_old_keys(
                applied_df, table, f"{cast_key_sql('new_key', table)} AS new_key"
            )
            for table in tables
        }
    )


def _apply_key_mappings(
    txn: StoreTransaction, table: str, mappings_by_column: dict[str, DataFrame]
) -> None:
    """Update a table's primary and foreign key columns to their new values."""
    mappings = {
        column: df
        for column, df in mappings_by_column.items()
        if column in TABLES[table].columns
    }

    def remap_keys(df: DataFrame) -> DataFrame:
        for column, mapping_df in mappings.items():
            df = join_keys(df, table, txn.base, mapping_df, column, "left")
            df = df.withColumn(column, coalesce("new_key", column)).drop("new_key")
        return df

    rewrite_affected_parts(txn, table, mappings, remap_keys)
