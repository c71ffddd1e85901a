"""Detect benchmark contamination: documents that contain exact or approximate copies of benchmark items.

Texts are normalized to lowercase letters and digits, with each run of other characters collapsed to one space.
The benchmark is the query set and is broadcast to all tasks, one block of bounded size at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    xxhash64,
)

from tiffin.llm.characters import LETTERS_AND_DIGITS, normalize_chars
from tiffin.llm.corpus import join_doc_results, doc_key, unique_column_name
from tiffin.llm.qgrams import PassageIndex
from tiffin.llm.workers import map_texts
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.rows import union_all
from tiffin.sources.scratch import Scratch

_MATCHES_SCHEMA = "array<struct<passage_key bigint, n_edits int>>"


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for matching a document against a benchmark item.

    A document matches if it contains any ``passage_chars`` consecutive characters of the item, or all of a
    shorter item, with at most ``max_error`` edits per character. Edits are also capped so that one ``q``-gram
    stays intact. Items shorter than ``min_chars``, such as "yes", are no evidence of contamination and never match.
    """

    passage_chars: int = 100
    max_error: float = 0.1
    q: int = 8
    min_chars: int = 20

    def __post_init__(self) -> None:
        if not 1 <= self.q <= self.min_chars <= self.passage_chars:
            raise ValueError(
                "q, min_chars and passage_chars must be positive and ascending"
            )

    def passages(self, item: bytes) -> list[bytes]:
        """Split an item into UTF-32 passages that overlap so that every ``passage_chars`` window fits within one."""
        normalized = normalize_chars(item, LETTERS_AND_DIGITS)
        if len(normalized) < self.min_chars:
            return []
        starts = range(
            0, max(len(normalized) - self.passage_chars, 0) + 1, self.passage_chars
        )
        return [
            normalized[start : start + 2 * self.passage_chars - 1].tobytes()
            for start in starts
        ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
    *,
    block_passages: int = 20_000,
) -> DataFrame:
    """Return one row per distinct document and matching benchmark item: the key ``doc``, ``item_id``, the
    number of the item's passages that matched (``n_passages``), and the minimum edit distance (``n_edits``).

    The benchmark must have ``item_id`` and ``text`` columns. The corpus is scanned roughly once per
    ``block_passages`` distinct passages and is never shuffled. Null and empty texts on either side never
    match, duplicate rows count once, and null ids are preserved.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        passages_col = map_texts(
            spark, lambda items: map(rule.passages, items), "array<binary>"
        )
        passages = benchmark.select(
            "item_id", explode(passages_col).alias("passage")
        ).distinct()
        passages = scratch.keep(passages.withColumn("passage_key", xxhash64("passage")))
        queries = passages.select("passage_key", "passage").distinct()
        n_blocks = max(ceil(queries.count() / block_passages), 1)

        blocks = (
            queries.filter(pmod("passage_key", lit(n_blocks)) == block_id)
            for block_id in range(n_blocks)
        )
        matches = union_all(
            scratch.keep(_find_contaminated_in_block(docs, block, rule))
            for block in blocks
        )
        return Scratch(spark).keep(
            matches.distinct()
            .join(broadcast_if_small(passages.drop("passage")), "passage_key")
            .groupBy("doc", "item_id")
            .agg(count("*").alias("n_passages"), F.min("n_edits").alias("n_edits"))
        )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``contaminated``, the number of matching items (``n_items``) and the minimum edit distance (``n_edits``).

    All rows are returned; ``n_edits`` is null for uncontaminated rows. See ``find_contamination`` for
    null and duplicate handling.
    """
    matches_by_doc = find_contamination(docs, benchmark, rule).groupBy("doc")
    summary = matches_by_doc.agg(
        count("*").alias("n_items"), F.min("n_edits").alias("n_edits")
    )
    return join_doc_results(docs, summary).withColumns(
        {"n_items": coalesce("n_items", lit(0)), "contaminated": isnotnull("n_items")}
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop rows that match any benchmark item, preserving all input columns."""
    flag_col = unique_column_name(docs, "_quotes")
    contaminated = (
        find_contamination(docs, benchmark, rule)
        .select("doc", lit(True).alias(flag_col))
        .distinct()
    )
    return join_doc_results(docs, contaminated).filter(isnull(flag_col)).drop(flag_col)


def _find_contaminated_in_block(
    docs: DataFrame, block: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Return ``doc``, ``passage_key`` and ``n_edits`` for each match between a document and a passage in the block."""
    spark, rows = docs.sparkSession, block.collect()
    if not rows:
        return docs.limit(0).select(doc_key(), inline(lit(None).cast(_MATCHES_SCHEMA)))
    passages = [np.frombuffer(row.passage, np.uint32) for row in rows]
    index = PassageIndex(passages, rule.q, rule.max_error, window=rule.passage_chars)
    broadcast_index = spark.sparkContext.broadcast(
        (index, [row.passage_key for row in rows])
    )

    def search_passages(texts: list[bytes]) -> Iterator[list[tuple[int, int]]]:
        passage_index, passage_keys = broadcast_index.value
        for matches in passage_index.search(
            [normalize_chars(text, LETTERS_AND_DIGITS) for text in texts]
        ):
            yield [
                (passage_keys[passage_id], n_edits)
                for passage_id, n_edits in matches.items()
            ]

    return docs.select(
        doc_key(), inline(map_texts(spark, search_passages, _MATCHES_SCHEMA))
    )
