"""Helpers for running NumPy code on the texts of a partition in small blocks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from importlib import resources
from importlib.resources.abc import Traversable
from threading import Lock

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tiffin.llm.corpus import sanitized_text
from tiffin.sources.scratch import Scratch

_BLOCK_BYTES = 2**19
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2**20

_PREPARED_APPLICATIONS: set[str] = set()
_PREPARE_LOCK = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers, and set a small Arrow batch size unless one is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    with _PREPARE_LOCK:
        if spark.sparkContext.applicationId not in _PREPARED_APPLICATIONS:
            zip_buffer, folder = io.BytesIO(), Scratch(spark)
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                _add_sources(archive, resources.files("tiffin"), "tiffin")
            folder.create_bytes(
                path := f"{folder.child('tiffin')}.zip", zip_buffer.getvalue()
            )
            spark.sparkContext.addPyFile(folder.qualified(path))
            _PREPARED_APPLICATIONS.add(spark.sparkContext.applicationId)


def text_blocks(texts: pa.Array) -> Iterator[list[bytes]]:
    """Yield texts as UTF-8 bytes, in blocks sized for the CPU cache. Texts must be non-null and are never split."""
    if task := TaskContext.get():
        _release_memory_once(task.stageId())
    block, size = [], 0
    for text in texts.cast(pa.large_binary()).to_pylist():
        if block and size + len(text) > _BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append(text)
        size += len(text)
    if block:
        yield block


def map_texts(
    spark: SparkSession, func: Callable[[list[bytes]], Iterable], result_type: str
) -> Column:
    """Apply ``func`` to blocks of the ``text`` column in an Arrow UDF. It must return one value per text."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [value for block in text_blocks(texts) for value in func(block)], arrow_type
        )

    return arrow_udf(apply_to_texts, spark_type)(sanitized_text())


def map_rows(
    spark: SparkSession, func: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each row's values in an Arrow UDF. Intended for expensive per-row computations."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(list(map(func, *map(_to_python_values, arrays))), arrow_type)

    return arrow_udf(apply_to_rows, spark_type)(*columns)


def map_batches(
    spark: SparkSession, func: Callable, result_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each batch in an Arrow UDF. It takes Arrow arrays and must return one value per row."""
    prepare_workers(spark)
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_to_batch(*arrays: pa.Array) -> pa.Array:
        return pa.array(func(*arrays), arrow_type)

    return arrow_udf(apply_to_batch, spark_type)(*columns)


@lru_cache(maxsize=1)
def _release_memory_once(stage: int) -> None:
    """Release unused Arrow memory once per stage, so a reused worker doesn't keep the last stage's peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _to_python_values(column: pa.Array) -> list:
    """Convert an Arrow array to Python values, with numeric lists as NumPy arrays."""
    return (
        list(column.to_numpy(zero_copy_only=False))
        if pa.types.is_list(column.type)
        else column.to_pylist()
    )


def _add_sources(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
