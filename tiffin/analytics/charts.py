"""Datasets for the bar charts and heat map, usable with any plotting tool."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from tiffin.analytics.exploration import delay_by_traffic_weather
from tiffin.analytics.rollups import aggregate_by_customer, aggregate_by_delivery_keys
from tiffin.functions.figures import MetricSet, mean, sum_of
from tiffin.functions.labels import normalize_label, label_key
from tiffin.operators.grouping import combine_by_labels, get_canonical_labels
from tiffin.schema import CUSTOMERS, DELIVERIES, ORDERS
from tiffin.sources.warehouse import Source, open_tables

# Weather labels shown in the heat map by default.
DEFAULT_WEATHER_LABELS = ("Cloudy", "Foggy", "Hail", "Rainy", "Snowy", "Sunny")


def method_delay_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean delay by delivery method in descending order, with formatted value labels."""
    tables = open_tables(spark, source)
    metrics = MetricSet(avg_delay_min=mean("delivery_delay"))
    partial_aggregates = aggregate_by_delivery_keys(tables, metrics, "delivery_method")
    return (
        combine_by_labels(
            partial_aggregates,
            ["delivery_method"],
            metrics,
            spelled_in=[tables[ORDERS]],
        )
        .withColumn("label", _format_value_label("avg_delay_min"))
        .orderBy(desc("avg_delay_min"), "delivery_method")
    )


def loyalty_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean order value and total revenue by loyalty membership."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        avg_order_value=mean("order_value"), total_revenue=sum_of("order_value")
    )
    customers = tables[CUSTOMERS].join(
        aggregate_by_customer(tables, metrics), "customer_id", "left"
    )
    return metrics.combine(customers, "loyalty_program")


def chart_series(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per bar across all three bar charts, with formatted value labels."""
    tables = open_tables(spark, source)
    method_df = method_delay_series(spark, tables).selectExpr(
        "'method_delay' AS chart",
        "delivery_method AS category",
        "avg_delay_min AS value",
    )
    loyalty_df = loyalty_series(spark, tables).selectExpr(
        "string(loyalty_program) AS category",
        "avg_order_value AS loyalty_order_value",
        "total_revenue AS loyalty_revenue",
    )
    series_df = method_df.unionByName(
        loyalty_df.unpivot("category", None, "chart", "value")
    )
    return series_df.withColumn("label", _format_value_label("value"))


def delay_pivot(
    spark: SparkSession,
    source: Source,
    weather: Sequence[str] | None = DEFAULT_WEATHER_LABELS,
) -> DataFrame:
    """Pivot the mean delay to one row per traffic condition and one column per lowercased weather label.

    With ``weather=None``, the pivot columns are inferred from the data.
    """
    tables = open_tables(spark, source)
    labels = _weather_labels(tables[DELIVERIES]) if weather is None else weather
    delay_df = delay_by_traffic_weather(spark, tables).withColumn(
        "key", label_key("weather_condition")
    )
    pivot_exprs = [
        F.max(when(col("key") == normalize_label(label), col("avg_delay"))).alias(
            label.lower()
        )
        for label in labels
    ]
    if not pivot_exprs:
        return delay_df.select("traffic_condition").distinct()
    return delay_df.groupBy("traffic_condition").agg(*pivot_exprs)


def _format_value_label(column: str) -> Column:
    """Format a numeric column as a string with exactly two decimal places."""
    return col(column).cast("decimal(38,2)").cast("string")


def _weather_labels(deliveries: DataFrame) -> list[str]:
    max_labels = int(deliveries.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    label_rows = (
        get_canonical_labels(deliveries, "weather_condition")
        .dropna()
        .orderBy("label_key")
        .take(max_labels + 1)
    )
    if len(label_rows) > max_labels:
        raise ValueError(
            f"there are over {max_labels} weather labels; list those to show"
        )
    return [row.weather_condition for row in label_rows]
