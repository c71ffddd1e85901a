"""Size-based broadcast hints that apply even when Spark's automatic broadcast joins are disabled."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Session config key and default for the broadcast threshold, in total source bytes.
BROADCAST_BYTES = "spark.tiffin.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 4 * 2**20


def estimate_source_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. Files use their on-disk size; unknown sizes count as huge."""
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(sources.apply(i).stats().sizeInBytes()) for i in range(sources.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Check whether the total source size is within the broadcast threshold. The query must not fan out rows."""
    return estimate_source_bytes(rows) <= int(
        rows.sparkSession.conf.get(BROADCAST_BYTES, str(_DEFAULT_BROADCAST_BYTES))
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame is small; otherwise let Spark choose the join strategy."""
    return broadcast(rows) if is_small(rows) else rows


def prevent_large_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to stop Spark from broadcasting a DataFrame above the threshold.

    Spark estimates from the compressed size of the selected columns, so a million ids look like a few megabytes.
    """
    return rows if is_small(rows) else rows.hint("merge")
