"""Readers for the raw Parquet inputs stored alongside a warehouse export."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.errors import FeedLayoutError
from tiffin.schema import FEED_COLUMNS, KEY_CHANGE_SCHEMA


def read_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read the flat order export, inferring the schema from its files."""
    return spark.read.parquet(f"{folder}/order_feed.parquet")


def read_feed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive of raw CSV files, one row per line."""
    schema = "line_pos bigint, file_name string, line_text string"
    return spark.read.schema(schema).parquet(f"{folder}/feed_lines.parquet")


def read_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Read the pending delete and rekey requests."""
    return spark.read.schema(KEY_CHANGE_SCHEMA).parquet(f"{folder}/key_changes.parquet")


def require_feed_columns(feed_df: DataFrame, *extra_columns: str) -> None:
    """Raise ``FeedLayoutError`` unless the feed has ``src_pos``, all 31 feed columns and ``extra_columns``."""
    actual_columns = set(feed_df.columns)
    missing_columns = [
        column
        for column in ("src_pos", *FEED_COLUMNS, *extra_columns)
        if column not in actual_columns
    ]
    if missing_columns:
        raise FeedLayoutError(
            f"the feed lacks the columns {', '.join(missing_columns)}"
        )
