"""Read and write Parquet folders bucketed by a key, so that joins on that key avoid a shuffle.

Spark supports bucketing only through its catalog. Folders are therefore registered as a randomly
named external table, which is dropped as soon as they have been written or opened.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from os.path import commonprefix
from typing import NamedTuple
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class BucketSpec(NamedTuple):
    """A layout that hash-partitions rows by ``column`` into ``number`` sorted bucket files."""

    column: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write a DataFrame to a new folder using this bucket spec."""
        writer = (
            df.repartition(self.number, self.column)
            .write.format("parquet")
            .option("path", path)
        )
        with _temporary_table(df.sparkSession) as table_name:
            writer.bucketBy(self.number, self.column).sortBy(self.column).saveAsTable(
                table_name
            )

    def read(
        self, spark: SparkSession, schema: StructType, paths: list[str]
    ) -> DataFrame:
        """Read folders with this bucket spec. Falls back to an unbucketed scan if they span file systems."""
        if len({urlsplit(path)[:2] for path in paths}) > 1:
            return spark.read.schema(schema).parquet(*paths)
        location = _build_glob_pattern(paths).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet "
                f"CLUSTERED BY ({self.column}) SORTED BY ({self.column}) INTO {self.number} BUCKETS "
                f"LOCATION '{location}'"
            )
            return spark.table(table_name).select("*")


def _build_glob_pattern(paths: list[str]) -> str:
    """Combine paths into a glob such as ``root/{a,b}``, since a table can have only one location."""
    if len(paths) == 1:
        return paths[0]
    root = commonprefix(paths).rpartition("/")[0] + "/"
    alternatives = ",".join(
        path.removeprefix(root).replace(",", "\\,") for path in paths
    )
    return f"{root}{{{alternatives}}}"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"tiffin_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
