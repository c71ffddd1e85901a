"""Streaming sources for landing directories, where producers write Parquet files or directories of them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tiffin.schema import FEED_SCHEMA, TABLES


def read_feed_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the raw feed as a stream. Input batches must arrive atomically and in ``src_pos`` order."""
    return _read_parquet_stream(spark, landing_dir, FEED_SCHEMA)


def read_table_stream(spark: SparkSession, landing_dir: str, table: str) -> DataFrame:
    """Read incoming rows for one warehouse table as a stream. Rows may arrive in any order."""
    return _read_parquet_stream(spark, landing_dir, TABLES[table].schema)


def _read_parquet_stream(
    spark: SparkSession, landing_dir: str, schema: StructType
) -> DataFrame:
    return spark.readStream.schema(schema).parquet(
        landing_dir, recursiveFileLookup=True
    )
