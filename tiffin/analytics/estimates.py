"""Approximate metrics computed with sketches, which use a small, fixed amount of memory per group."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    when,
    xxhash64,
)

from tiffin.functions.labels import label_key
from tiffin.functions.times import truncate_to_month
from tiffin.operators.grouping import get_canonical_labels
from tiffin.operators.rows import is_in
from tiffin.schema import DELIVERIES, ITEMS, ORDERS
from tiffin.sources.warehouse import Source, open_tables

# A percentile's rank error is at most the group size divided by this value.
_PERCENTILE_ACCURACY = 2_000

# Base-2 logarithm of the HyperLogLog register count, giving a standard error of 0.8%.
_SKETCH_BITS = 14


def approx_delay_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the p50, p90 and p99 delivery delay for each traffic and weather combination."""
    deliveries_df = open_tables(spark, source)[DELIVERIES]
    label_columns = ["traffic_condition", "weather_condition"]
    percentiles = percentile_approx(
        "delivery_delay", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY
    )
    percentiles_df = (
        deliveries_df.filter("delivery_delay IS NOT NULL")
        .groupBy(
            *(label_key(column).alias(f"{column}_key") for column in label_columns)
        )
        .agg(count("*").alias("n"), percentiles.alias("p"))
    )
    for column in label_columns:
        canonical_df = get_canonical_labels(deliveries_df, column).withColumnRenamed(
            "label_key", f"{column}_key"
        )
        percentiles_df = percentiles_df.join(canonical_df, f"{column}_key", "left")
    return percentiles_df.selectExpr(
        *label_columns, "n", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def approx_active_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct customers per restaurant and month; null marks a total over that dimension.

    One HyperLogLog sketch is built per restaurant and month, and totals merge those sketches.
    """
    # Hash the IDs first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), _SKETCH_BITS)
    return (
        open_tables(spark, source)[ORDERS]
        .groupBy("restaurant_id", truncate_to_month("order_time").alias("order_month"))
        .agg(count("*").alias("n_orders"), sketch.alias("customers"))
        .cube("restaurant_id", "order_month")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
        )
    )


def approx_frequent_food_items(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Return the food items that account for at least ``share`` of all order item rows.

    A frequent-items sketch yields at most ``2 / share`` candidates with no false negatives. Only
    these are then counted, so the long tail of names is never shuffled and the counts are exact.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError("the share must lie between 0.0002 and 1")
    items_df = open_tables(spark, source)[ITEMS].select(
        "food_item", label_key("food_item").alias("dish")
    )
    candidates = items_df.freqItems(["dish"], support=share / 2).first()[0]
    return (
        items_df.groupBy(
            when(is_in("dish", candidates), col("food_item")).alias("food_item")
        )
        .count()
        .groupBy(label_key("food_item"))
        .agg(
            F.min("food_item").alias("food_item"), F.sum("count").alias("approx_count")
        )
        .selectExpr("food_item", "approx_count", "sum(approx_count) OVER () AS n_total")
        .filter(f"food_item IS NOT NULL AND approx_count >= {share:f}BD * n_total")
    )
