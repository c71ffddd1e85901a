"""Loyalty programme analysis: spend, order frequency, ratings and retention by membership status.

Orders with no matching customer record have no membership status and are excluded. The warehouse
has no programme cost data, so net return is not computed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lag,
    lead,
    lit,
    sqrt,
    struct,
    try_divide,
    var_samp,
    when,
)

from tiffin.analytics.common import with_feedback
from tiffin.functions.times import MICROS_PER_HOUR, truncate_to_month
from tiffin.operators.gaps import compute_event_gaps
from tiffin.operators.median import compute_exact_medians
from tiffin.operators.skew import find_hot_keys, join_children
from tiffin.schema import CUSTOMERS, ORDERS
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Source, Tables, open_tables

# The normal quantile for a 95% confidence interval.
_Z_95 = 1.96


def loyalty_roi(spark: SparkSession, source: Source) -> DataFrame:
    """Compare members and non-members on revenue share, orders per customer, order value and rating."""
    segments_df = (
        _aggregate_customer_totals(open_tables(spark, source))
        .groupBy("loyalty_program")
        .agg(
            _sum_or_zero("spend").cast("double").alias("revenue"),
            avg("n_orders").alias("orders_per_customer"),
            try_divide(F.sum("spend").cast("double"), F.sum("n_orders")).alias(
                "order_value"
            ),
            try_divide(F.sum("rating_total"), F.sum("n_ratings")).alias("rating"),
        )
    )
    segment_window = Window.orderBy("loyalty_program")

    def diff_from_other_segment(column: str) -> Column:
        return col(column) - coalesce(
            lag(column).over(segment_window), lead(column).over(segment_window)
        )

    return segments_df.select(
        "loyalty_program",
        try_divide("revenue", F.sum("revenue").over(Window.partitionBy())).alias(
            "revenue_share"
        ),
        "orders_per_customer",
        diff_from_other_segment("order_value").alias("spend_diff"),
        diff_from_other_segment("rating").alias("rating_diff"),
    )


def loyalty_gap_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return member minus non-member mean order count, order value and rating, with 95% confidence intervals.

    Customers are weighted equally because orders from the same customer are not independent.
    """
    measures = {
        "order_count": col("n_orders"),
        "order_value": try_divide(col("spend").cast("double"), "n_orders"),
        "rating": try_divide("rating_total", "n_ratings"),
    }
    margin = _Z_95 * col("std_error")
    return (
        _aggregate_customer_totals(open_tables(spark, source))
        .agg(
            array(
                [_compare_group_means(name, value) for name, value in measures.items()]
            ).alias("comparisons")
        )
        .select(inline("comparisons"))
        .withColumns(
            {
                "ci_low": col("difference") - margin,
                "ci_high": col("difference") + margin,
            }
        )
    )


def loyalty_reorder_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Return repeat customer counts and the mean and exact median hours between orders, by membership status."""
    tables = open_tables(spark, source)
    hot_keys = find_hot_keys(tables[ORDERS], "customer_id")
    gaps_df = compute_event_gaps(tables[ORDERS], "customer_id", "order_time", hot_keys)
    histogram_df = Scratch(spark).keep(
        join_children(
            tables[CUSTOMERS],
            gaps_df,
            "customer_id",
            spread_by="order_time",
            hot=hot_keys,
        )
        .groupBy("loyalty_program", "gap")
        .agg(F.sum("n").alias("n"), count_if("is_repeated").alias("n_repeating"))
    )
    frequency, gap = col("n"), col("gap")
    segments_df = histogram_df.groupBy("loyalty_program").agg(
        _sum_or_zero(when(gap.isNull(), frequency)).alias("n_ordering"),
        F.sum("n_repeating").alias("n_repeating"),
        _sum_or_zero(when(gap.isNotNull(), frequency)).alias("n_gaps"),
        F.sum(gap.cast("double") * frequency).alias("all_gaps"),
    )
    medians_df = compute_exact_medians(
        histogram_df.filter(gap.isNotNull()), "loyalty_program", "gap", "n"
    )
    gap_hours = {
        "avg_gap_hours": try_divide("all_gaps", "n_gaps") / MICROS_PER_HOUR,
        "median_gap_hours": col("median") / MICROS_PER_HOUR,
    }
    return (
        segments_df.join(medians_df, "loyalty_program", "left")
        .withColumns(gap_hours)
        .drop("all_gaps", "median")
    )


def loyalty_cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return monthly customer retention by membership status and first-order month."""
    tables = open_tables(spark, source)
    active_months_df = (
        tables[ORDERS]
        .select("customer_id", truncate_to_month("order_time").alias("month"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        "12 * (year(month) - year(cohort_month)) + month(month) - month(cohort_month)"
    )
    # Every customer is active in their cohort's first month, so the maximum is the cohort size.
    cohort_size = F.max("n_active").over(
        Window.partitionBy("loyalty_program", "cohort_month")
    )
    return (
        active_months_df.join(tables[CUSTOMERS], "customer_id")
        .groupBy(
            "loyalty_program", "cohort_month", expr(f"{months_since} AS months_since")
        )
        .agg(count("*").alias("n_active"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("n_active") / col("cohort_size"))
    )


def _aggregate_customer_totals(tables: Tables) -> DataFrame:
    """Return order count, spend and rating totals for every customer, including those with no orders."""
    totals_df = (
        with_feedback(tables[ORDERS], tables)
        .groupBy("customer_id")
        .agg(
            count("*").alias("n_orders"),
            F.sum("order_value").alias("spend"),
            count("customer_rating").alias("n_ratings"),
            F.sum("customer_rating").alias("rating_total"),
        )
    )
    return (
        tables[CUSTOMERS].join(totals_df, "customer_id", "left").fillna({"n_orders": 0})
    )


def _compare_group_means(measure: str, value: Column) -> Column:
    """Build an aggregate over customers for the member minus non-member mean and its standard error."""
    member = when(col("loyalty_program"), value)
    non_member = when(~col("loyalty_program"), value)
    variance = sum(
        try_divide(var_samp(segment), count(segment))
        for segment in (member, non_member)
    )
    return struct(
        lit(measure).alias("measure"),
        count(member).alias("n_members"),
        count(non_member).alias("n_others"),
        (avg(member) - avg(non_member)).alias("difference"),
        sqrt(variance).alias("std_error"),
    )


def _sum_or_zero(column: Column | str) -> Column:
    return coalesce(F.sum(column), lit(0))
