"""Process delete requests, applying each foreign key's ON DELETE action.

Each job rewrites only the table parts that contain affected rows, and commits them atomically.
If no rows are affected, nothing is committed.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, when

from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import count_per_key, union_all
from tiffin.plans.change_requests import (
    join_keys,
    count_key_usage,
    select_old_keys,
    rewrite_affected_parts,
    select_requests,
)
from tiffin.schema import (
    DELIVERIES,
    FEEDBACK,
    FOREIGN_KEYS,
    ITEMS,
    LOOKUPS,
    ORDERS,
    TABLES,
    ForeignKey,
    OnDelete,
    get_lookup_tables,
)
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction
from tiffin.sources.warehouse import Tables, Warehouse


def delete_orders(changes: DataFrame, location: str) -> None:
    """Delete the requested orders, cascading to their items, delivery and feedback.

    A request for a nonexistent order is a no-op, even if orphaned rows reference it.
    """
    spark = changes.sparkSession
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        delete_keys_df = scratch.keep(
            _rows_to_delete(changes, txn, ORDERS).select("order_id")
        )
        tables = [ORDERS, *(fk.child for fk in _links(OnDelete.CASCADE))]
        map_concurrently(
            spark, lambda table: _remove_rows(txn, table, delete_keys_df), tables
        )


def delete_lookup_rows(changes: DataFrame, location: str) -> DataFrame:
    """Delete the requested cities, cuisines and routes, and set the foreign keys referencing them to null.

    Returns one row per nullified foreign key value, with the lookup name it referenced.
    """
    spark = changes.sparkSession
    foreign_keys = _links(OnDelete.SET_NULL)
    with Warehouse(spark, location).draft() as txn:
        base_snapshot = txn.base
        deletes_by_table = Scratch(spark).keep_all(
            {table: _rows_to_delete(changes, base_snapshot, table) for table in LOOKUPS}
        )

        def rewrite_table(table: str) -> None:
            if table in LOOKUPS:
                _remove_rows(
                    txn, table, deletes_by_table[table].select(LOOKUPS[table].id_column)
                )
            else:
                deleted_ids = {
                    lookup.id_column: deletes_by_table[lookup.table]
                    for lookup in get_lookup_tables(table)
                }
                rewrite_affected_parts(
                    txn,
                    table,
                    deleted_ids,
                    lambda df: _nullify_deleted_references(df, deleted_ids),
                )

        map_concurrently(
            spark, rewrite_table, {*LOOKUPS, *(fk.child for fk in foreign_keys)}
        )

    return union_all(
        base_snapshot[fk.child]
        .join(broadcast_if_small(deletes_by_table[fk.parent]), fk.column)
        .selectExpr(
            f"'{fk.child}' AS child_table",
            f"'{fk.column}' AS child_column",
            f"{TABLES[fk.child].key.name} AS row_key",
            f"{fk.column} AS old_id",
            f"{LOOKUPS[fk.parent].name_column} AS old_name",
        )
        for fk in foreign_keys
    )


def delete_unused_parents(changes: DataFrame, location: str) -> DataFrame:
    """Delete the requested customers and restaurants that have no orders, and reject the other requests.

    Returns each request with its ``status`` (``unknown``, ``blocked`` or ``deleted``) and the
    number of orders referencing the key. A rejected request does not affect the others.
    """
    spark = changes.sparkSession
    parent_tables = [fk.parent for fk in _links(OnDelete.RESTRICT)]
    requests_df = select_requests(changes, "delete", parent_tables, "old_key")
    status = (
        when(col("n_held") == 0, "unknown")
        .when(col("n_references") > 0, "blocked")
        .otherwise("deleted")
    )
    with Scratch(spark) as scratch, Warehouse(spark, location).draft() as txn:
        results_df = Scratch(spark).keep(
            count_key_usage(txn.base, requests_df, scratch, "old_key")
            .withColumn("status", status)
            .selectExpr(
                "table_name", "key AS old_key", "status", "n_references AS n_orders"
            )
        )
        deleted_df = results_df.filter("status = 'deleted'")
        map_concurrently(
            spark,
            lambda table: _remove_rows(txn, table, select_old_keys(deleted_df, table)),
            parent_tables,
        )
    return results_df


def count_rows_per_order(tables: Tables) -> DataFrame:
    """Count the order, item, delivery and feedback rows for every order ID found in any of those tables."""
    tables_by_alias = {
        "n_orders": ORDERS,
        "n_items": ITEMS,
        "n_deliveries": DELIVERIES,
        "n_feedback": FEEDBACK,
    }
    return count_per_key(
        {alias: tables[table] for alias, table in tables_by_alias.items()}, "order_id"
    )


def _links(on_delete: OnDelete) -> list[ForeignKey]:
    return [fk for fk in FOREIGN_KEYS if fk.on_delete is on_delete]


def _rows_to_delete(changes: DataFrame, tables: Tables, table: str) -> DataFrame:
    keys_df = select_old_keys(
        select_requests(changes, "delete", [table], "old_key"), table
    )
    return tables[table].join(keys_df, TABLES[table].key.name, "left_semi")


def _remove_rows(txn: StoreTransaction, table: str, keys_df: DataFrame) -> None:
    (column,) = keys_df.columns

    def anti_join_keys(df: DataFrame) -> DataFrame:
        return join_keys(df, table, txn.base, keys_df, column, "left_anti")

    rewrite_affected_parts(txn, table, {column: keys_df}, anti_join_keys)


def _nullify_deleted_references(
    df: DataFrame, deleted_ids: Mapping[str, DataFrame]
) -> DataFrame:
    for column, ids_df in deleted_ids.items():
        flagged_df = df.join(
            broadcast_if_small(ids_df.selectExpr(column, "true AS is_deleted")),
            column,
            "left",
        )
        df = flagged_df.withColumn(
            column, when(isnull("is_deleted"), col(column))
        ).drop("is_deleted")
    return df
