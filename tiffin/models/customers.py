"""Customer models: loyalty programme propensity and segmentation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    ln,
    log1p,
    struct,
    try_divide,
    unix_date,
    when,
)

from tiffin.functions.times import truncate_to_day
from tiffin.models.clustering import nearest_centre, standardize
from tiffin.models.regression import fit_probability
from tiffin.operators.concurrency import run_concurrently
from tiffin.schema import CUSTOMERS, ORDERS
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Source, Tables, open_tables

# Covariates of the propensity model, and the source column of each metric compared between members and non-members.
_ATTRIBUTES = ("age", "order_history")
_MEASURES = {"order_value": "avg_order_value", "order_count": "n_orders"}


def loyalty_propensity(spark: SparkSession, source: Source) -> DataFrame:
    """Return raw and adjusted differences in order value and order count between members and non-members.

    Propensity scores are fitted on age and order history. Each customer is then weighted by their
    probability of being in the opposite group (overlap weights; Li, Morgan and Zaslavsky, 2018), which
    balances both covariates exactly. The result shows association only.
    """
    customers = Scratch(spark).keep(
        _get_customers_with_orders(open_tables(spark, source))
        .dropna(subset=_ATTRIBUTES)
        .select("loyalty_program", *_ATTRIBUTES, *_MEASURES.values())
    )
    has_both_classes = customers.agg(
        F.min("loyalty_program") < F.max("loyalty_program")
    ).first()[0]
    propensity = (
        fit_probability(customers, "loyalty_program", _ATTRIBUTES)
        if has_both_classes
        else lit(0.5)
    )
    overlap_weight = when(col("loyalty_program"), 1 - propensity).otherwise(propensity)
    gaps = [
        struct(
            lit(measure).alias("measure"),
            count("*").alias("n_customers"),
            _member_mean_difference(column, weight=lit(1.0)).alias("raw_gap"),
            _member_mean_difference(column, weight=col("overlap")).alias(
                "adjusted_gap"
            ),
        )
        for measure, column in _MEASURES.items()
    ]
    return (
        customers.withColumn("overlap", overlap_weight)
        .agg(array(gaps).alias("gaps"))
        .select(inline("gaps"))
    )


def customer_segments(
    spark: SparkSession, source: Source, n_segments: int = 5
) -> DataFrame:
    """Segment customers with at least one order by recency, frequency and average order value (RFM).

    ``idle_days`` is the number of days from a customer's last order to the latest order overall.
    Segments are numbered from 0 by ascending order count.
    """
    tables = open_tables(spark, source)
    output_cols = ("customer_id", "loyalty_program", "n_orders", "avg_order_value")
    customers, latest_day = run_concurrently(
        spark,
        lambda: Scratch(spark).keep(
            _get_customers_with_orders(tables).select(*output_cols, "last_day")
        ),
        lambda: tables[ORDERS].agg(_last_order_day()).first()[0] or 0,
    )
    customers = customers.select(
        *output_cols, (latest_day - col("last_day")).alias("idle_days")
    )
    features = standardize(
        customers,
        [
            ln("n_orders"),
            log1p(greatest("avg_order_value", lit(0.0))),
            col("idle_days"),
        ],
    )
    return customers.withColumn(
        "segment", nearest_centre(customers, features, n_segments)
    )


def _get_customers_with_orders(tables: Tables) -> DataFrame:
    order_stats = (
        tables[ORDERS]
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            (F.sum("order_value") / count("*")).cast("double").alias("avg_order_value"),
            _last_order_day().alias("last_day"),
        )
    )
    return order_stats.join(tables[CUSTOMERS], "customer_id")


def _last_order_day() -> Column:
    return unix_date(F.max(truncate_to_day("order_time")))


def _member_mean_difference(column: str, weight: Column) -> Column:
    """Return a column's weighted mean for members minus its weighted mean for non-members."""

    def weighted_mean(condition: Column) -> Column:
        return try_divide(
            F.sum(when(condition, weight * col(column))), F.sum(when(condition, weight))
        )

    return weighted_mean(col("loyalty_program")) - weighted_mean(
        ~col("loyalty_program")
    )
