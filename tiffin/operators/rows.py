"""DataFrame helpers for unions, row counts, filtering and deduplication by key."""

import json
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql.functions import expr, from_json, inline, lit, row_number, xxhash64
from pyspark.sql.types import ArrayType, StructType


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null.

    The unions form a balanced tree, because Spark re-analyses both sides of each union.
    """
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    mid = len(dfs) // 2
    return union_all(dfs[:mid]).unionByName(
        union_all(dfs[mid:]), allowMissingColumns=True
    )


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a typed DataFrame that the optimizer knows is empty, so joins against it are optimized away."""
    columns = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    ]
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def literal_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame of string, numeric and boolean literals without starting Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def sql_literal(value: str | bytes | int) -> str:
    """Render any string, bytes or integer value as a SQL literal."""
    if isinstance(value, str):
        return f"string({sql_literal(value.encode())})"
    return (
        f"X'{value.hex()}'" if isinstance(value, bytes | bytearray) else f"{value:d}L"
    )


def is_in(column: str, values: Sequence[str | bytes | int]) -> Column:
    """Like ``isin`` for strings, bytes or integers, but sends the whole list to the JVM in one call."""
    return expr(
        f"{column} IN ({', '.join(map(sql_literal, values))})" if values else "false"
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``table_name`` and ``n_rows`` for each table, counting all tables in a single stage."""
    return count_per_key(tables).unpivot([], None, "table_name", "n_rows")


def count_per_key(dfs: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Return one row per key in any input, with a row count column named after each input.

    Acts as a full outer join of the counts in one shuffle. Hot keys are partially aggregated before the shuffle.
    """
    tagged_df = union_all(
        df.selectExpr(*keys, f"{i} AS _frame") for i, df in enumerate(dfs.values())
    )
    counts = [expr(f"count_if(_frame = {i}) AS `{name}`") for i, name in enumerate(dfs)]
    return tagged_df.groupBy(*keys).agg(*counts)


def window_by_key(*keys: str) -> WindowSpec:
    """Return a window partitioned by the given keys.

    Putting the key hash first lets the sort compare one number instead of long, similar IDs.
    """
    return Window.partitionBy(xxhash64(*keys), *keys)


def keep_first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Deduplicate by key, keeping the first row according to the ``order_by`` column.

    Spark also applies this limit before the shuffle, so a hot key sends one row per input task.
    The other columns are packed into a struct, which each step copies whole instead of field by field.
    """
    other_columns = [column for column in df.columns if column not in (*keys, order_by)]
    return (
        df.selectExpr(*keys, order_by, f"struct({', '.join(other_columns)}) AS _others")
        .withColumn("_nth", row_number().over(window_by_key(*keys).orderBy(order_by)))
        .filter("_nth = 1")
        .selectExpr(
            *(
                f"_others.{column}" if column in other_columns else column
                for column in df.columns
            )
        )
    )


def filter_to_batch_keys(
    stored_df: DataFrame, batch_df: DataFrame, *keys: str
) -> DataFrame:
    """Return the stored rows whose key occurs in the batch.

    Spark cannot broadcast the left side of an anti or outer join, so joining a small batch to a
    large table shuffles the whole table. This semi join can use a broadcast and only scans the table.
    """
    return stored_df.join(batch_df.select(*keys).distinct(), list(keys), "left_semi")
