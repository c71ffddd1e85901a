"""Detect candidate duplicate hashes across a table using a pair of Bloom filters."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import crc32
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import GOLDEN_RATIO_64, count_values, mix64
from tiffin.llm.workers import prepare_workers

_N_PROBES = 3
_MERGE_GROUPS = 4

# Filters are serialized as sparse slices, each holding the 16-bit offsets and values of its nonzero bytes.
_SLICE_BYTES = 2**16
_SLICE_SCHEMA = pa.schema(
    {
        "start": pa.int64(),
        "places": pa.binary(),
        "once": pa.binary(),
        "twice": pa.binary(),
    }
)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of 64-bit hashes. Lookups may return false positives."""

    bits: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        offsets, masks = _locate_bits(_compute_probes(hashes, len(self.bits)))
        return (self.bits[offsets] & masks).all(axis=0)


class DuplicateFilters:
    """Two Bloom filters: ``once`` tracks bits set at least once, and ``twice`` bits set more than once."""

    def __init__(self, n_bytes: int):
        self.once = np.zeros(n_bytes, np.uint8)
        self.twice = np.zeros(n_bytes, np.uint8)

    def add(self, hashes: np.ndarray) -> None:
        probes, counts = count_values(_compute_probes(hashes, len(self.once)).ravel())
        offsets, masks = _locate_bits(probes)
        is_repeat = (counts > 1) | (self.once[offsets] & masks != 0)
        np.bitwise_or.at(self.twice, offsets[is_repeat], masks[is_repeat])
        np.bitwise_or.at(self.once, offsets, masks)

    def merge(self, start: int, places: bytes, once: bytes, twice: bytes) -> None:
        """Merge in a slice from another filter pair. The result is independent of merge order."""
        offsets = np.frombuffer(places, "<u2") + np.int64(start)
        other_once = np.frombuffer(once, np.uint8)
        self.twice[offsets] |= np.frombuffer(twice, np.uint8) | (
            self.once[offsets] & other_once
        )
        self.once[offsets] |= other_once

    def slices(self, only_repeats: bool = False) -> Iterator[pa.RecordBatch]:
        bits = self.twice if only_repeats else self.once
        for start in range(0, len(bits), _SLICE_BYTES):
            if len(offsets := np.flatnonzero(bits[start : start + _SLICE_BYTES] != 0)):
                arrays = (
                    offsets.astype("<u2"),
                    self.once[start + offsets],
                    self.twice[start + offsets],
                )
                yield pa.record_batch(
                    [[start], *([array.tobytes()] for array in arrays)],
                    schema=_SLICE_SCHEMA,
                )


def build_duplicate_filter(
    df: DataFrame, hash_batch: Callable[[pa.RecordBatch], np.ndarray], n_bytes: int
) -> BloomFilter:
    """Build a filter of ``n_bytes`` containing every hash that ``hash_batch`` emits more than once over ``df``.

    Each task builds a pair of filters. They are merged slice by slice in two shuffles, and only the
    final duplicate filter is collected to the driver.
    """
    prepare_workers(df.sparkSession)

    def build_partition_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filters = DuplicateFilters(n_bytes)
        for batch in batches:
            filters.add(hash_batch(batch))
        return filters.slices()

    def merge_slices(batches: Iterable[pa.RecordBatch]) -> DuplicateFilters:
        filters = DuplicateFilters(n_bytes)
        for row in (row for batch in batches for row in batch.to_pylist()):
            filters.merge(**row)
        return filters

    schema = from_arrow_schema(_SLICE_SCHEMA)
    task_slices = df.mapInArrow(build_partition_filters, schema).repartition(
        "start", crc32("places") % _MERGE_GROUPS
    )
    group_slices = task_slices.mapInArrow(
        lambda batches: merge_slices(batches).slices(), schema
    ).repartition("start")
    duplicate_slices = group_slices.mapInArrow(
        lambda batches: merge_slices(batches).slices(only_repeats=True), schema
    )
    return BloomFilter(merge_slices(duplicate_slices.toArrow().to_batches()).twice)


def _compute_probes(hashes: np.ndarray, n_bytes: int) -> np.ndarray:
    """Return the bit indices for each hash, one row per probe."""
    return mix64(
        hashes + np.arange(_N_PROBES, dtype=np.uint64)[:, None] * GOLDEN_RATIO_64
    ) % np.uint64(8 * n_bytes)


def _locate_bits(probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return (probes >> 3).view(np.int64), (1 << (probes & 7)).astype(np.uint8)
