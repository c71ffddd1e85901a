"""Audits of the warehouse's primary, unique and foreign keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, when

from tiffin.functions import fields
from tiffin.functions.labels import label_key
from tiffin.operators.concurrency import run_concurrently
from tiffin.operators.rows import count_per_key, literal_frame, union_all
from tiffin.plans.cleaning import IS_VALID
from tiffin.schema import (
    FEED_COLUMNS,
    FEED_COLUMN_MAPPING,
    FOREIGN_KEYS,
    TABLES_BY_PRIMARY_KEY,
    LOOKUPS,
)
from tiffin.sources.feeds import read_order_feed
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import Source, Tables, open_tables

REPEATED_KEYS = "repeated_keys"
UNIQUE_KEY_SUMMARY = "unique_key_summary"

_TABLES_BY_NAME_COLUMN = {
    lookup.name_column: [table] for table, lookup in LOOKUPS.items()
}

# The tables in which each column must be unique.
_TABLES_BY_UNIQUE_COLUMN = TABLES_BY_PRIMARY_KEY | _TABLES_BY_NAME_COLUMN


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Return each foreign key value missing from its parent table, with its orphaned row count."""
    tables = open_tables(spark, source)
    violations = []
    for fk in FOREIGN_KEYS:
        key_counts_df = (
            tables[fk.child]
            .filter(f"{fk.column} IS NOT NULL")
            .groupBy(fk.column)
            .count()
        )
        violations.append(
            key_counts_df.join(tables[fk.parent], fk.column, "left_anti").selectExpr(
                f"'{fk.child}' AS child_table",
                f"'{fk.column}' AS child_column",
                f"CAST({fk.column} AS STRING) AS missing_key",
                f"'{fk.parent}' AS parent_table",
                "count AS n_rows",
            )
        )
    return union_all(violations)


def audit_unchecked_append(
    feed_df: DataFrame, tables: Tables, location: str
) -> DataFrame:
    """Count the uniqueness violations per column that an unchecked append of valid feed rows would cause.

    The simulated append inserts every row's order id, but each customer, restaurant and lookup name
    only once. Writes ``repeated_keys`` and ``unique_key_summary`` to the store at ``location`` and
    returns the summary.
    """
    spark = feed_df.sparkSession
    group_columns = ["table_name", "column_name"]
    all_checks_df = literal_frame(
        spark,
        [
            (table, column, 0)
            for column, table_names in _TABLES_BY_UNIQUE_COLUMN.items()
            for table in table_names
        ],
        "table_name string, column_name string, n_values bigint",
    )
    with Scratch(spark) as scratch, TableStore(spark, location).draft() as txn:
        incoming_df = scratch.keep(_select_incoming_keys(feed_df))
        counts_df = scratch.keep(
            union_all(
                _count_values(column, tables, incoming_df)
                for column in _TABLES_BY_UNIQUE_COLUMN
            )
        )
        summary_df = (
            union_all([counts_df, all_checks_df])
            .groupBy(*group_columns)
            .agg(
                F.sum("n_values").alias("n_values"),
                count("key").alias("n_repeated_keys"),
                expr("sum(IF(key IS NULL, 0, n_values - 1))").alias("n_surplus"),
            )
        )
        run_concurrently(
            spark,
            lambda: txn.replace(REPEATED_KEYS, counts_df.filter("key IS NOT NULL")),
            lambda: txn.replace(UNIQUE_KEY_SUMMARY, summary_df),
        )
    return txn[UNIQUE_KEY_SUMMARY]


def audit_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`audit_unchecked_append` on a folder's feed and tables, writing to scratch space."""
    feed_df = read_order_feed(spark, folder)
    return audit_unchecked_append(
        feed_df, open_tables(spark, folder), Scratch(spark).path
    )


def _select_incoming_keys(feed_df: DataFrame) -> DataFrame:
    """Select the unique key columns from valid feed rows, aliased to their warehouse names."""
    source_columns = {
        column: FEED_COLUMN_MAPPING.get(column, column)
        for column in _TABLES_BY_UNIQUE_COLUMN
    }
    return feed_df.filter(IS_VALID).selectExpr(
        *(
            f"{fields.read_value(source)} AS {name}"
            for name, source in source_columns.items()
            if source in FEED_COLUMNS
        )
    )


def _count_values(column: str, tables: Tables, incoming_df: DataFrame) -> DataFrame:
    """Count ``n_values`` per table and duplicate ``key``, grouping all other values under a null key."""
    table_names = _TABLES_BY_UNIQUE_COLUMN[column]
    dfs, n_appended_expr = {table: tables[table] for table in table_names}, "0"
    if column in incoming_df.columns:
        dfs["offered"] = incoming_df.filter(isnotnull(column))
        n_appended_expr = "offered" if column == "order_id" else "least(offered, 1)"
    counts_df = count_per_key(dfs, column)
    if column in _TABLES_BY_NAME_COLUMN:
        counts_df = counts_df.groupBy(label_key(column).alias(column)).agg(
            *(F.sum(name).alias(name) for name in dfs)
        )
    stack_args = ", ".join(
        f"'{table}', {table} + {n_appended_expr}" for table in table_names
    )
    return (
        counts_df.selectExpr(
            column, f"stack({len(table_names)}, {stack_args}) AS (table_name, n_values)"
        )
        .groupBy(
            "table_name",
            lit(column).alias("column_name"),
            when(col("n_values") > 1, col(column).cast("string")).alias("key"),
        )
        .agg(F.sum("n_values").alias("n_values"))
    )
