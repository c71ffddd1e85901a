"""Customer satisfaction analysis by food quality and delivery delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, floor, pmod

from tiffin.functions.figures import MetricSet, mean, row_count, true_count
from tiffin.operators.grouping import canonicalize_labels
from tiffin.operators.variance import rank_factors
from tiffin.schema import DELIVERIES, FEEDBACK
from tiffin.sources.warehouse import Source, open_tables

QUALITY_FACTORS = ("food_temperature", "food_freshness", "packaging_quality")


def satisfaction_factor_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank temperature, freshness and packaging by how much variance in satisfaction they explain."""
    feedback = open_tables(spark, source)[FEEDBACK]
    return rank_factors(feedback, "customer_satisfaction", QUALITY_FACTORS)


def best_quality_combination(
    spark: SparkSession, source: Source, limit: int = 10, min_orders: int = 10
) -> DataFrame:
    """Return the combinations of temperature, freshness and packaging with the highest mean satisfaction.

    Only complete feedback rows are counted, and each combination needs at least ``min_orders`` of them.
    """
    metrics = MetricSet(
        n_orders=true_count("is_complete"),
        avg_satisfaction=mean("customer_satisfaction"),
    )
    # Keep incomplete rows without counting them, because they may hold a label's canonical spelling.
    not_null_conditions = [
        f"{column} IS NOT NULL"
        for column in (*QUALITY_FACTORS, "customer_satisfaction")
    ]
    feedback = open_tables(spark, source)[FEEDBACK]
    flagged = feedback.selectExpr(
        "*", f"{' AND '.join(not_null_conditions)} AS is_complete"
    )
    partials = metrics.partial(flagged, *QUALITY_FACTORS)
    return (
        metrics.combine(
            canonicalize_labels(partials, "food_temperature"), *QUALITY_FACTORS
        )
        .filter(col("n_orders") >= max(min_orders, 1))
        .orderBy(desc("avg_satisfaction"), *QUALITY_FACTORS)
        .limit(limit)
    )


def satisfaction_by_delay(
    spark: SparkSession, source: Source, band_minutes: int = 5
) -> DataFrame:
    """Return mean satisfaction and rating per delay band (start inclusive, end exclusive)."""
    if band_minutes <= 0:
        raise ValueError("a band must be at least a minute wide")
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        avg_satisfaction=mean("customer_satisfaction"),
        avg_rating=mean("customer_rating"),
    )
    delay_minutes = floor("delivery_delay").cast("int")
    bands = (
        tables[DELIVERIES]
        .filter("delivery_delay IS NOT NULL")
        .select(
            "order_id",
            (delay_minutes - pmod(delay_minutes, band_minutes)).alias("band_start"),
        )
    )
    return metrics.summarize(bands.join(tables[FEEDBACK], "order_id"), "band_start")
