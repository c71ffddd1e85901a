"""Deduplicate lines shared by many documents, such as menus and licence notices.

Two Bloom filters select candidate duplicate lines. Only the candidates are shuffled, as SHA-256
digests, for exact counting. A line's key is the line with surrounding ASCII whitespace stripped and
A-Z lowercased.
"""

import hashlib
from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
)

from tiffin.llm.arrays import sizes_to_offsets, split
from tiffin.llm.bloom import build_duplicate_filter
from tiffin.llm.corpus import (
    join_doc_results,
    doc_id,
    doc_key,
    unique_column_name,
    sanitized_text,
    expand_struct,
)
from tiffin.llm.workers import map_texts, text_blocks
from tiffin.operators.broadcasting import estimate_source_bytes
from tiffin.operators.skew import salted_hash_join
from tiffin.sources.scratch import Scratch

_INPUT_BYTES_PER_FILTER_BYTE = 256
_MIN_FILTER_BYTES = 1024
_KEEP_AGGREGATES = {"first": F.min, "last": F.max}


def drop_repeated_lines(
    docs: DataFrame,
    min_chars: int = 40,
    min_docs: int = 5,
    keep: Literal["first", "last"] = "first",
    *,
    max_filter_bytes: int = 2**26,
    max_broadcast_lines: int = 500_000,
) -> DataFrame:
    """Remove duplicate lines from ``text``, and add ``n_lines`` (the original count) and ``n_dropped``.

    Lines whose key has at least ``min_chars`` characters and occurs under at least ``min_docs`` ids are
    dropped, except in the document with the smallest id (``keep="first"``) or the largest (``keep="last"``).

    The Bloom filters scale with the input up to ``max_filter_bytes``, which caps their broadcast size. Beyond
    that, the false positive rate rises. Up to ``max_broadcast_lines`` distinct duplicate lines are broadcast;
    above that threshold, a shuffle join is used. Neither limit affects the result.

    All rows are returned. A null or empty text counts as one line and is unchanged; a text with all its
    lines dropped becomes empty. Rows with the same id count as one document. Rows with a null id together
    count as one more, which never retains a duplicate line.
    """
    if min_docs < 2:
        raise ValueError("a repeated line occurs in at least two documents")
    filter_bytes = max(
        estimate_source_bytes(docs) // _INPUT_BYTES_PER_FILTER_BYTE, _MIN_FILTER_BYTES
    )
    dropped_col = unique_column_name(docs, "_dropped")
    lines_col = unique_column_name(docs, "_lines")

    with Scratch(docs.sparkSession) as scratch:
        candidates = scratch.keep(
            find_candidate_duplicate_lines(
                docs, min_chars, min(filter_bytes, max_filter_bytes)
            )
        )
        duplicates = scratch.keep(
            candidates.select("digest", "doc.doc_id")
            .distinct()
            .groupBy("digest")
            .agg(
                count("*").alias("n_docs"),
                _KEEP_AGGREGATES[keep]("doc_id").alias("keeper"),
            )
            .filter(col("n_docs") >= min_docs)
        )
        if duplicates.count() <= max_broadcast_lines:
            annotated_docs = expand_struct(
                docs, struct(_lines_to_drop(duplicates, min_chars).alias(dropped_col))
            )
        else:
            dropped_lines = salted_hash_join(
                candidates, duplicates, "digest", spread_by="doc"
            ).filter("NOT doc.doc_id <=> keeper")
            dropped_by_doc = dropped_lines.groupBy("doc").agg(
                collect_set("line").alias(dropped_col)
            )
            annotated_docs = join_doc_results(
                docs, Scratch(docs.sparkSession).keep(dropped_by_doc)
            )

    retained_indices = array_except(sequence(lit(0), size(lines_col) - 1), dropped_col)
    deduplicated_text = array_join(
        transform(retained_indices, lambda index: col(lines_col)[index]), "\n"
    )
    return (
        annotated_docs.withColumn(lines_col, F.split(sanitized_text(), "\n"))
        .withColumns(
            {
                "text": when(array_size(dropped_col) > 0, deduplicated_text).otherwise(
                    col("text")
                ),
                "n_lines": size(lines_col).cast("bigint"),
                "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
            }
        )
        .drop(dropped_col, lines_col)
    )


def find_candidate_duplicate_lines(
    docs: DataFrame, min_chars: int, filter_bytes: int
) -> DataFrame:
    """Return ``doc``, ``line`` index and key ``digest`` for all long duplicate lines, plus some false positives."""
    spark = docs.sparkSession

    def hash_lines(batch: pa.RecordBatch) -> np.ndarray:
        texts = (text for block in text_blocks(batch["text"]) for text in block)
        return _hash_line_keys(
            [
                line
                for text in texts
                for line in _extract_long_line_keys(text, min_chars)
            ]
        )

    broadcast_filter = spark.sparkContext.broadcast(
        build_duplicate_filter(docs.select(sanitized_text()), hash_lines, filter_bytes)
    )

    def find_candidates(texts: list[bytes]) -> Iterator[list[tuple[int, bytes]]]:
        keyed_lines = [_extract_long_line_keys(text, min_chars) for text in texts]
        is_candidate = broadcast_filter.value.may_hold(
            _hash_line_keys([line for lines in keyed_lines for line in lines])
        )
        for lines, flags in zip(
            keyed_lines,
            split(is_candidate, sizes_to_offsets(list(map(len, keyed_lines)))),
        ):
            yield [
                (index, hashlib.sha256(key).digest())
                for (index, key), flag in zip(lines, flags.tolist())
                if flag
            ]

    return docs.select(
        doc_key(),
        inline(
            map_texts(spark, find_candidates, "array<struct<line int, digest binary>>")
        ),
    )


def _lines_to_drop(duplicates: DataFrame, min_chars: int) -> Column:
    """Return the indices of a text's lines that are retained in another document, using a broadcast lookup."""
    table = duplicates.toArrow()
    retained_doc_by_digest = dict(
        zip(table["digest"].to_pylist(), table["keeper"].to_pylist())
    )
    broadcast_lookup = duplicates.sparkSession.sparkContext.broadcast(
        retained_doc_by_digest
    )

    def find_duplicates(texts: list[bytes]) -> Iterator[list[tuple[int, int]]]:
        for text in texts:
            digests = (
                (index, hashlib.sha256(key).digest())
                for index, key in _extract_long_line_keys(text, min_chars)
            )
            yield [
                (index, broadcast_lookup.value[digest])
                for index, digest in digests
                if digest in broadcast_lookup.value
            ]

    matches = map_texts(
        duplicates.sparkSession,
        find_duplicates,
        "array<struct<line int, keeper bigint>>",
    )
    return F.filter(matches, lambda match: ~match.keeper.eqNullSafe(doc_id())).line


def _extract_long_line_keys(text: bytes, min_chars: int) -> list[tuple[int, bytes]]:
    """Return the index and key of each line whose key has at least ``min_chars`` characters."""
    keys = enumerate(map(bytes.strip, text.lower().split(b"\n")))
    return [
        (index, key)
        for index, key in keys
        if len(key) >= min_chars and len(key.decode()) >= min_chars
    ]


def _hash_line_keys(lines: list[tuple[int, bytes]]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(key) for _, key in lines], np.uint64)
