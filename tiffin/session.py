"""SparkSession helpers and recommended settings. The library also works with any existing session."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tiffin.operators.broadcasting import BROADCAST_BYTES
from tiffin.operators.skew import HOT_KEY_ROWS

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Order ids share a long prefix and sort slowly, so prefer shuffled hash joins for small partitions.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    app_name: str = "tiffin", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``settings`` and spark-submit options override the recommended settings."""
    conf = SparkConf().setAll(list((settings or {}).items()))
    for key, value in RECOMMENDED_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.appName(app_name).config(conf=conf).getOrCreate()


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session that inherits the settings of ``spark`` but not its temporary views or functions."""
    isolated_session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if key in (
            BROADCAST_BYTES,
            HOT_KEY_ROWS,
            "spark.checkpoint.dir",
        ) or spark.conf.isModifiable(key):
            if isolated_session.conf.get(key, None) != value:
                isolated_session.conf.set(key, value)
    return isolated_session


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within this block, clean up shuffle files when each query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
