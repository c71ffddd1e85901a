"""Exact medians of groups that are too large to sort in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, shiftright

# Bit shift for each radix selection pass, from the most to the least significant bits.
_SHIFTS = (40, 20, 0)


def compute_exact_medians(
    histogram: DataFrame, group_col: str, value_col: str, weight_col: str
) -> DataFrame:
    """Compute the exact ``median`` of bigint values per group, with frequencies given by ``weight_col``.

    Each pass sums the weights per value bucket and keeps only the buckets containing the two middle
    ranks, so a window partition holds at most the sub-buckets of one bucket. The histogram is read
    once per pass and should be materialized. For an even count, the two middle values are averaged.
    """
    median_buckets = None
    for parent_shift, shift in zip((None, *_SHIFTS), _SHIFTS):
        bucket = shiftright(value_col, shift).alias("bucket")
        if median_buckets is None:
            group_size = F.sum("n").over(Window.partitionBy(group_col))
            buckets = (
                histogram.groupBy(group_col, bucket)
                .agg(F.sum(weight_col).alias("n"))
                .withColumn("size", group_size)
                .selectExpr(
                    "*",
                    "posexplode(array((size + 1) div 2, size div 2 + 1)) AS (side, rank)",
                )
            )
        else:
            buckets = (
                histogram.withColumn("parent", shiftright(value_col, parent_shift))
                .join(median_buckets, [group_col, "parent"])
                .groupBy(group_col, "side", "rank", bucket)
                .agg(F.sum(weight_col).alias("n"))
            )
        cumulative_count = F.sum("n").over(
            Window.partitionBy(group_col, "side").orderBy("bucket")
        )
        median_buckets = (
            buckets.withColumn("rank", col("rank") - (cumulative_count - col("n")))
            .filter("rank BETWEEN 1 AND n")
            .selectExpr(group_col, "side", "rank", "bucket AS parent")
        )
    return median_buckets.groupBy(group_col).agg(avg("parent").alias("median"))
