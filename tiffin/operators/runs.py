"""Number runs of consecutive equal values per key (gaps and islands), including for heavily skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, max_by, min_by, spark_partition_id

from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.sources.scratch import Scratch


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state_column: str
) -> DataFrame:
    """Add ``run_no``, which starts at 1 for each key and increments when the non-null ``state_column`` changes.

    ``order_by`` must have no ties. All rows of a key are processed by a single task.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    is_run_start = ~lag(state_column).over(window).eqNullSafe(col(state_column))
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("run_no", is_run_start.cast("int")).withColumn(
        "run_no", F.sum("run_no").over(cumulative_window)
    )


def number_runs_range_partitioned(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    state_column: str,
    scratch: Scratch,
) -> DataFrame:
    """Like :func:`number_runs`, for keys with too many rows for one task.

    Rows are range partitioned into roughly equal sizes and numbered within each partition. One summary row
    per key and partition then gives the run number offset, accounting for runs that span partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_keys = [*keys, "_slice"]
    # Range boundaries are sampled, so materialize the partitioning before it is read twice.
    partitioned_df = scratch.keep(
        df.repartitionByRange(num_partitions, *keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    numbered_df = number_runs(partitioned_df, partition_keys, order_by, state_column)
    summary_df = numbered_df.groupBy(*partition_keys).agg(
        min_by(state_column, "run_no").alias("first"),
        max_by(state_column, "run_no").alias("last"),
        F.max("run_no").alias("n"),
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    continues_previous_run = lag("last").over(window).eqNullSafe(col("first"))
    offsets_df = summary_df.withColumn(
        "n_opened", col("n") - continues_previous_run.cast("int")
    ).select(
        *partition_keys, (F.sum("n_opened").over(window) - col("n")).alias("_offset")
    )
    return (
        numbered_df.join(broadcast_if_small(offsets_df), partition_keys)
        .withColumn("run_no", col("run_no") + col("_offset"))
        .drop("_slice", "_offset")
    )
