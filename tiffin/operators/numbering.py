"""Assign consecutive row numbers without shuffling a large table to a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from tiffin.operators.rows import literal_frame
from tiffin.sources.scratch import Scratch

_SINGLE_TASK_ROWS = 5_000


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: Scratch,
    *,
    after: int = 0,
    at_most: int | None = None,
) -> DataFrame:
    """Add bigint row numbers as ``output_col``, starting at ``after + 1``. ``order_by`` must be a total order.

    Rows are range-partitioned, sorted and materialized with their position in the partition, so later
    recomputation cannot change the partitioning. Each partition is then offset by the row count of the
    preceding ones. ``at_most`` is a known upper bound on the row count; a small bound skips these steps.
    In that case the rows are still computed in parallel before being shuffled to one task.
    """
    if at_most is not None and at_most <= _SINGLE_TASK_ROWS:
        row_number = F.row_number().over(Window.orderBy(*order_by))
        return df.withColumn(output_col, row_number.cast("bigint") + after)

    partitioned_df = scratch.keep(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_range": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.min("_place"), count("*")).collect()
    )
    offsets, next_number = [], after + 1
    for partition_id, min_id, n_rows in sorted(partition_stats):
        offsets.append((partition_id, next_number - min_id))
        next_number += n_rows
    # Safe to broadcast: there is one offset per shuffle partition, regardless of the row count.
    offsets_df = broadcast(
        literal_frame(df.sparkSession, offsets, "_range int, _shift bigint")
    )
    return partitioned_df.join(offsets_df, "_range").select(
        *df.columns, (col("_place") + col("_shift")).alias(output_col)
    )
