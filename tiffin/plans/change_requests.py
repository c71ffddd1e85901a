"""Shared helpers for jobs that process warehouse delete and key update requests.

Requests are rows of ``change_kind``, ``table_name``, ``old_key`` and ``new_key``. Values are matched
exactly, and integer keys must be canonical decimal strings. Requests are deduplicated.
"""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, broadcast, col, lit

from tiffin.operators.broadcasting import is_small
from tiffin.operators.rows import count_per_key, union_all
from tiffin.operators.skew import find_hot_keys, salted_join
from tiffin.schema import TABLES, TEXT, get_referencing_foreign_keys
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction
from tiffin.sources.warehouse import Tables


def select_requests(
    changes: DataFrame, change_kind: str, tables: Iterable[str], *key_columns: str
) -> DataFrame:
    """Return the distinct requests of one kind for the given tables, dropping any with a null key column."""
    is_selected = (col("change_kind") == change_kind) & col("table_name").isin(*tables)
    return (
        changes.filter(is_selected)
        .select("table_name", *key_columns)
        .dropna()
        .distinct()
    )


def cast_key_sql(key_expr: str, table: str) -> str:
    """Return SQL that casts a requested key to the table's primary key type."""
    return f"try_cast({key_expr} AS {TABLES[table].key.data_type.simpleString()})"


def is_valid_key_sql(key_expr: str, table: str) -> str:
    """Return a SQL predicate that checks whether a string is a valid primary key value for the table."""
    primary_key = TABLES[table].key
    if primary_key.data_type == TEXT:
        return f"length({key_expr}) <= {primary_key.max_length}"
    return f"CAST({cast_key_sql(key_expr, table)} AS STRING) <=> {key_expr}"


def select_old_keys(requests_df: DataFrame, table: str, *extra_exprs: str) -> DataFrame:
    """Select the old keys of a table's requests, cast and renamed to match its primary key."""
    primary_key = TABLES[table].key
    table_requests_df = requests_df.filter(col("table_name") == table)
    if primary_key.data_type != TEXT:
        table_requests_df = table_requests_df.filter(is_valid_key_sql("old_key", table))
    return table_requests_df.selectExpr(
        f"{cast_key_sql('old_key', table)} AS {primary_key.name}", *extra_exprs
    )


def count_key_usage(
    tables: Tables, requests_df: DataFrame, scratch: Scratch, *key_columns: str
) -> DataFrame:
    """Return usage counts per ``table_name`` and ``key`` (as a string) found in the requests' ``key_columns``.

    ``n_held`` counts the table's rows with that key, ``n_references`` the child rows referencing it, and
    ``n_<column>`` the requests with it in that column. Tables without requests aren't read. The others
    share one shuffle, and are first filtered to the requested keys if those can be broadcast.
    """
    request_dfs = {
        f"n_{column}": requests_df.selectExpr("table_name", f"{column} AS key")
        for column in key_columns
    }
    table_names = list(TABLES)
    keys_df = union_all(request_dfs.values())
    indexed_df = keys_df.select(
        "key", array_position(lit(table_names), keys_df.table_name).alias("number")
    )
    keys_by_table = {
        table_names[position - 1]: df
        for position, df in scratch.keep_apart(indexed_df, "number").items()
    }

    def select_keys(parent: str, table: str) -> DataFrame:
        df = tables[table].selectExpr(
            f"'{parent}' AS table_name", f"string({TABLES[parent].key.name}) AS key"
        )
        return filter_by_keys_if_small(df, keys_by_table[parent])

    parent_dfs = [select_keys(parent, parent) for parent in keys_by_table]
    child_dfs = [
        select_keys(parent, fk.child)
        for parent in keys_by_table
        for fk in get_referencing_foreign_keys(parent)
    ]
    usage_dfs = {
        "n_held": union_all([keys_df.limit(0), *parent_dfs]),
        "n_references": union_all([keys_df.limit(0), *child_dfs]),
    }
    return count_per_key(usage_dfs | request_dfs, "table_name", "key").filter(
        f"{' + '.join(request_dfs)} > 0"
    )


def filter_by_keys_if_small(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi join to the keys if they are small enough to broadcast; otherwise return all rows."""
    return (
        df.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if is_small(keys_df)
        else df
    )


def rewrite_affected_parts(
    txn: StoreTransaction,
    table: str,
    keys_by_column: Mapping[str, DataFrame],
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Apply ``transform`` to only the table parts in which any listed column contains one of its keys."""
    if not txn.paths(table):
        return
    df = txn.with_part_names(table)
    matched_dfs = (
        join_keys(df, table, txn.base, keys_df, column, "left_semi")
        for column, keys_df in keys_by_column.items()
    )
    parts = [
        part
        for (part,) in union_all(
            matched_df.select("part") for matched_df in matched_dfs
        )
        .distinct()
        .collect()
    ]
    if parts:
        txn.append(table, transform(txn.read_parts(table, parts)))
        txn.drop_parts(table, parts)


def join_keys(
    df: DataFrame,
    table: str,
    stored_tables: Tables,
    keys_df: DataFrame,
    column: str,
    how: str,
) -> DataFrame:
    """Join a table's rows to unique keys. Hot key detection is skipped for the primary key, which cannot be skewed."""
    primary_key = TABLES[table].key.name
    hot_keys = (
        []
        if column == primary_key or is_small(keys_df)
        else find_hot_keys(stored_tables[table], column)
    )
    return salted_join(df, keys_df, column, how, spread_by=primary_key, hot=hot_keys)
