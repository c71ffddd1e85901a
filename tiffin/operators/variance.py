"""One-way analysis of variance (ANOVA) for several factors in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    lit,
    rank,
    try_divide,
    var_pop,
    when,
)

from tiffin.functions.labels import label_key
from tiffin.operators.rows import literal_frame, union_all


def rank_factors(df: DataFrame, target: str, factors: Sequence[str]) -> DataFrame:
    """Rank factor columns by the proportion of the target's variance that each explains on its own.

    Each factor uses the rows where it and the target are non-null, and its levels are normalized as labels.
    ``spread`` is the range of the level means, and ``eta_squared`` is the between-level sum of squares
    divided by the total sum of squares. Both measure association, not causation.

    Rows are pre-aggregated by factor and raw level value before the shuffle. Sums of squares are
    mean-centered for numerical stability when values are large and their variance is small.
    """
    level_stats_df = (
        df.filter(isnotnull(target))
        .withColumns({factor: col(factor).cast("string") for factor in factors})
        .unpivot([target], list(factors), "factor", "level")
        .filter(isnotnull("level"))
        .groupBy("factor", "level")
        .agg(
            count("*").alias("n"),
            F.sum(target).alias("total"),
            (var_pop(target) * count("*")).alias("within"),
            F.min(target).alias("low"),
            F.max(target).alias("high"),
        )
        .withColumn("level", label_key("level"))
    )
    all_factors_df = literal_frame(df.sparkSession, zip(factors), "factor string")
    with_means_df = (
        union_all([level_stats_df, all_factors_df])
        .withColumn("mean", _mean_over("factor"))
        .withColumn("level_mean", _mean_over("factor", "level"))
    )
    n, mean = col("n"), col("mean")
    ss_between = F.sum(n * (col("level_mean") - mean) ** 2)
    ss_total = F.sum(col("within") + n * (col("total").cast("double") / n - mean) ** 2)
    return (
        with_means_df.groupBy("factor")
        .agg(
            coalesce(F.sum(n), lit(0)).alias("n_rows"),
            count_distinct("level").alias("n_levels"),
            (F.max("level_mean") - F.min("level_mean")).alias("spread"),
            when(F.max("high") > F.min("low"), try_divide(ss_between, ss_total)).alias(
                "eta_squared"
            ),
        )
        .withColumn(
            "rank", rank().over(Window.orderBy(F.round("eta_squared", 4).desc()))
        )
    )


def _mean_over(*keys: str) -> Column:
    window = Window.partitionBy(*keys)
    return F.sum("total").over(window).cast("double") / F.sum("n").over(window)
