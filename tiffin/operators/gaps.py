"""Compute the time between consecutive events per key, with handling for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lag, lead, lit

from tiffin.functions.times import truncate_to_day, micros_between
from tiffin.operators.rows import is_in, union_all


def compute_event_gaps(
    events: DataFrame, key: str, time_col: str, hot_keys: Sequence = ()
) -> DataFrame:
    """Return the key, timestamp, ``gap`` since the previous event in microseconds, and occurrence count ``n``.

    A key's first event has a null gap and is flagged ``is_repeated`` if more events follow. Events of
    ``hot_keys`` are partitioned by day, and gaps across day boundaries are computed separately.
    """
    events = events.select(key, time_col)
    if not hot_keys:
        return _compute_gaps_by_window(events, key, time_col)
    is_hot = is_in(key, hot_keys)
    non_hot_gaps = _compute_gaps_by_window(events.filter(~is_hot), key, time_col)
    return non_hot_gaps.unionByName(
        _compute_gaps_by_day(events.filter(is_hot), key, time_col)
    )


def _compute_gaps_by_window(events: DataFrame, key: str, time_col: str) -> DataFrame:
    window = Window.partitionBy(key).orderBy(time_col)
    return events.withColumn("before", lag(time_col).over(window)).select(
        key,
        time_col,
        micros_between("before", time_col).alias("gap"),
        lit(1).cast("bigint").alias("n"),
        (isnull("before") & lead(time_col).over(window).isNotNull()).alias(
            "is_repeated"
        ),
    )


def _compute_gaps_by_day(events: DataFrame, key: str, time_col: str) -> DataFrame:
    """Compute gaps, limiting each window partition to a key's distinct timestamps in one day, or one row per day."""
    timestamp_counts = (
        events.groupBy(key, time_col)
        .count()
        .withColumn("day", truncate_to_day(time_col))
    )
    zero_gaps = timestamp_counts.filter("count > 1").selectExpr(
        key, time_col, "0L AS gap", "count - 1 AS n"
    )
    intraday_gaps = (
        timestamp_counts.withColumn(
            "before",
            lag(time_col).over(Window.partitionBy(key, "day").orderBy(time_col)),
        )
        .filter("before IS NOT NULL")
        .select(key, time_col, micros_between("before", time_col).alias("gap"))
    )
    key_window = Window.partitionBy(key)
    cross_day_gaps = (
        events.groupBy(key, truncate_to_day(time_col).alias("day"))
        .agg(
            F.min(time_col).alias("earliest"),
            F.max(time_col).alias("latest"),
            count("*").alias("size"),
        )
        .withColumn("before", lag("latest").over(key_window.orderBy("day")))
        .select(
            key,
            col("earliest").alias(time_col),
            micros_between("before", "earliest").alias("gap"),
            (isnull("before") & (F.sum("size").over(key_window) > 1)).alias(
                "is_repeated"
            ),
        )
    )
    return union_all([zero_gaps, intraday_gaps, cross_day_gaps]).fillna(
        {"n": 1, "is_repeated": False}
    )
