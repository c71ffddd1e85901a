"""Warehouse data profiling: null counts, distinct counts, min/max and most frequent label per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr
from pyspark.sql.types import DecimalType

from tiffin.functions.labels import label_key
from tiffin.operators.rows import literal_frame, union_all
from tiffin.schema import BIGINT, INT, LABEL_COLUMNS, TABLES, TIME, Field
from tiffin.sources.warehouse import Source, Tables, open_tables

# All warehouse columns. Each is identified by its index in this list during the shuffle.
_COLUMNS = [(table.name, field) for table in TABLES.values() for field in table.fields]

# Each unpivoted value is stored in the column that matches its type; the others are null.
_VALUE_COLUMN_TYPES = {
    "whole": "BIGINT",
    "fraction": "DECIMAL(18, 4)",
    "time": "TIMESTAMP_NTZ",
    "text": "STRING",
}


def profile_warehouse(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact row, null and distinct counts for each column of each table.

    Numeric and timestamp columns also get a min and max. Labels are counted ignoring case and accents, and
    ``top_label`` is the most frequent one in its canonical (minimum) spelling, with ties broken in ascending
    order. All stored rows are included, and the columns of an empty table have counts of 0.

    Each column is scanned once, and values are pre-aggregated before the shuffle so that frequent values
    do not cause skew.
    """
    tables = open_tables(spark, source)
    label_indices = [
        index
        for index, (_, field) in enumerate(_COLUMNS)
        if field.name in LABEL_COLUMNS
    ]
    other_indices = [
        index for index in range(len(_COLUMNS)) if index not in label_indices
    ]
    stats = union_all(
        [
            _compute_label_stats(_count_values(tables, label_indices)),
            _compute_range_stats(_count_values(tables, other_indices)),
        ]
    )
    column_lookup = literal_frame(
        spark,
        [(index, table, field.name) for index, (table, field) in enumerate(_COLUMNS)],
        "place int, table_name string, column_name string",
    )
    count_columns = ["n_rows", "n_null", "n_distinct"]
    range_columns = ["min_number", "max_number", "min_time", "max_time"]
    return (
        column_lookup.join(broadcast(stats), "place", "left")
        .fillna(0, count_columns)
        .select(
            "table_name",
            "column_name",
            *count_columns,
            *range_columns,
            "top_label",
            "top_count",
        )
    )


def _get_value_column(field: Field) -> str:
    if isinstance(field.data_type, DecimalType):
        return "fraction"
    return {INT: "whole", BIGINT: "whole", TIME: "time"}.get(field.data_type, "text")


def _count_values(tables: Tables, column_indices: Sequence[int]) -> DataFrame:
    """Unpivot the given columns and return the row count ``n`` per column and value, including null."""
    stack_rows_by_table: dict[str, list[str]] = {}
    for index in column_indices:
        table, field = _COLUMNS[index]
        cast_exprs = (
            f"CAST({field.name if column == _get_value_column(field) else 'NULL'} AS {sql_type})"
            for column, sql_type in _VALUE_COLUMN_TYPES.items()
        )
        stack_rows_by_table.setdefault(table, []).append(
            f"{index}, {', '.join(cast_exprs)}"
        )
    unpivoted = union_all(
        tables[table].selectExpr(
            f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (place, {', '.join(_VALUE_COLUMN_TYPES)})"
        )
        for table, stack_rows in stack_rows_by_table.items()
    )
    return unpivoted.groupBy("place", *_VALUE_COLUMN_TYPES).agg(count("*").alias("n"))


def _aggregate_per_column(
    value_counts: DataFrame, null_condition: str, *agg_exprs: str
) -> DataFrame:
    count_exprs = (
        "sum(n) AS n_rows",
        f"sum(IF({null_condition}, n, 0)) AS n_null",
        f"count_if(NOT ({null_condition})) AS n_distinct",
    )
    return value_counts.groupBy("place").agg(*map(expr, (*count_exprs, *agg_exprs)))


def _compute_range_stats(value_counts: DataFrame) -> DataFrame:
    numeric_expr = "CAST(coalesce(whole, fraction) AS DECIMAL(23, 4))"
    return _aggregate_per_column(
        value_counts,
        " AND ".join(f"{column} IS NULL" for column in _VALUE_COLUMN_TYPES),
        f"min({numeric_expr}) AS min_number",
        f"max({numeric_expr}) AS max_number",
        "min(time) AS min_time",
        "max(time) AS max_time",
    )


def _compute_label_stats(value_counts: DataFrame) -> DataFrame:
    label_counts = value_counts.groupBy("place", label_key("text")).agg(
        F.min("text").alias("text"), F.sum("n").alias("n")
    )
    top_label_expr = "min(named_struct('rank', -n, 'label', text)) FILTER (WHERE text IS NOT NULL) AS top"
    stats = _aggregate_per_column(label_counts, "text IS NULL", top_label_expr)
    return stats.withColumns(
        {"top_label": col("top.label"), "top_count": -col("top.rank")}
    ).drop("top")
