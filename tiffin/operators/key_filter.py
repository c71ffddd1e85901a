"""Bloom filtering to avoid shuffling wide rows when an operation affects only a subset of keys."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, xxhash64

from tiffin.operators.broadcasting import is_small
from tiffin.operators.rows import keep_first_per_key
from tiffin.sources.scratch import Scratch

# Each block has 2,048 bits, or 16 bits per key. The filter is capped at 32 MiB.
_WORDS_PER_BLOCK = 32
_KEYS_PER_BLOCK = 128
_MAX_BLOCKS = 2**17


class KeyFilter:
    """A Bloom filter on a key column that splits a DataFrame without shuffling it.

    Rows with the same key always get the same result. There are no false negatives, and the false positive rate
    is about 1 in 70. The filter's size is capped so it can always be broadcast; the rate rises beyond 16 million keys.
    """

    def __init__(self, hashes: DataFrame, key: str, scratch: Scratch):
        self._hash = f"xxhash64({key})"
        self._n_blocks = min(hashes.count() // _KEYS_PER_BLOCK + 1, _MAX_BLOCKS)
        block, word, bitmask = self._position("hash")
        words = ", ".join(
            f"bit_or(IF(word = {i}, bits, 0))" for i in range(_WORDS_PER_BLOCK)
        )
        self._blocks = scratch.keep(
            hashes.toDF("hash")
            .repartition(expr(block))
            .selectExpr(f"{block} AS _block", f"{word} AS word", f"{bitmask} AS bits")
            .groupBy("_block")
            .agg(expr(f"array({words}) AS _words"))
        )

    @classmethod
    def of(cls, rows: DataFrame, key: str, scratch: Scratch) -> Self:
        """Build a filter from all keys of a materialized DataFrame, which should have few rows per key."""
        return cls(rows.select(xxhash64(key)), key, scratch)

    def hits(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter."""
        return rows.join(broadcast(self._blocks), self._is_hit(), "left_semi")

    def misses(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(broadcast(self._blocks), self._is_hit(), "left_anti")

    def _is_hit(self) -> Column:
        block, word, bitmask = self._position(self._hash)
        return expr(f"{block} = _block AND ({bitmask} & ~_words[{word}]) = 0")

    def _position(self, hash_sql: str) -> tuple[str, str, str]:
        """Return SQL expressions for a hash's block index, word index within the block, and two-bit mask."""
        return (
            f"shiftrightunsigned({hash_sql}, 24) % {self._n_blocks}",
            f"int(shiftrightunsigned({hash_sql}, 12) % {_WORDS_PER_BLOCK})",
            f"(shiftleft(1L, int({hash_sql} & 63)) | shiftleft(1L, int(shiftright({hash_sql}, 6) & 63)))",
        )


def prefilter_by_keys(
    rows: DataFrame, keys_df: DataFrame, key: str, scratch: Scratch
) -> DataFrame:
    """Return a superset of the rows whose key is in the materialized ``keys_df``.

    Small inputs aren't worth filtering and are returned unchanged.
    """
    return rows if is_small(rows) else KeyFilter.of(keys_df, key, scratch).hits(rows)


def anti_join_with_bloom_filter(
    rows: DataFrame, exclude_df: DataFrame, join_keys: Sequence[str], scratch: Scratch
) -> DataFrame:
    """Anti join two materialized DataFrames, shuffling only rows whose first join key may be in ``exclude_df``."""
    if is_small(rows):
        return rows.join(exclude_df, list(join_keys), "left_anti")
    bloom_filter = KeyFilter.of(exclude_df, join_keys[0], scratch)
    return bloom_filter.misses(rows).unionByName(
        bloom_filter.hits(rows).join(exclude_df, list(join_keys), "left_anti")
    )


def drop_sparse_duplicates(
    rows: DataFrame, key: str, order_by: str, scratch: Scratch
) -> DataFrame:
    """Deduplicate like ``keep_first_per_key``, optimized for wide, materialized DataFrames with few duplicates.

    Only key hashes are shuffled to find duplicates, followed by the candidate rows. Other rows stay in their files.
    """
    duplicate_hashes = (
        rows.groupBy(xxhash64(key).alias("hash"))
        .count()
        .filter("count > 1")
        .select("hash")
    )
    bloom_filter = KeyFilter(scratch.keep(duplicate_hashes), key, scratch)
    return bloom_filter.misses(rows).union(
        scratch.keep(keep_first_per_key(bloom_filter.hits(rows), [key], order_by))
    )
