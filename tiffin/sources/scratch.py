"""Materialize intermediate DataFrames in the cluster's shared checkpoint folder."""

import tempfile
from collections.abc import Mapping
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tiffin.operators.rows import empty_frame, union_all
from tiffin.sources.files import UniqueFolder

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder. Only local mode may set neither."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tiffin-"))
    return sc.getCheckpointDir()


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, preserving row order."""
    sc = df.sparkSession.sparkContext
    folder = get_checkpoint_folder(df.sparkSession)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return df.checkpoint()


class Scratch(UniqueFolder):
    """A per-job temporary folder in shared storage, deleted on exit when used as a context manager.

    Use it without ``with`` when the DataFrame that a job returns still reads from it. The folder
    is then retained until the application exits.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, _get_application_folder(spark))
        self._spark = spark

    def keep(self, df: DataFrame, compression: str | None = None) -> DataFrame:
        """Materialize a DataFrame as Parquet and read it back.

        Unlike a cache, the copy survives executor loss, truncates the lineage, and has size
        statistics that Spark uses to decide whether to broadcast it.
        """
        path = self.child("rows")
        df.write.parquet(path, compression=compression)
        return self._spark.read.schema(df.schema).parquet(path)

    def keep_apart(self, df: DataFrame, column: str) -> dict[int, DataFrame]:
        """Materialize a DataFrame partitioned by an integer column, and return the partitions keyed by value."""
        path = self.child("rows")
        df.write.parquet(path, partitionBy=column)
        reader = self._spark.read.schema(df.drop(column).schema)
        return {
            int(value): reader.parquet(folder)
            for value, folder in self.partitions(path, column).items()
        }

    def keep_all(self, dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Materialize several DataFrames in one job, so that their common shuffles are reused."""
        if not dfs:
            return {}
        tagged_dfs = [
            df.selectExpr(f"struct(*) AS row_{i}", f"{i} AS frame")
            for i, df in enumerate(dfs.values())
        ]
        partitions = self.keep_apart(union_all(tagged_dfs), "frame")
        return {
            name: (
                partitions[i].select(f"row_{i}.*")
                if i in partitions
                else empty_frame(self._spark, df.schema)
            )
            for i, (name, df) in enumerate(dfs.items())
        }

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.discard()


def _get_application_folder(spark: SparkSession) -> str:
    """Return the parent of this application's scratch folders, which is deleted when the application exits."""
    checkpoint_folder = get_checkpoint_folder(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_folder)
    if cache_key not in _APPLICATION_FOLDERS:
        folder = UniqueFolder(spark, f"{checkpoint_folder}/tiffin")
        folder.discard_on_exit()
        _APPLICATION_FOLDERS[cache_key] = folder.path
    return _APPLICATION_FOLDERS[cache_key]
