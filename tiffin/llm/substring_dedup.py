"""Substring deduplication: find and remove passages that exactly or nearly duplicate an earlier document.

1. Every word n-gram is a *seed*. Seeds are short enough that a passage within the edit budget keeps one intact.
2. Each seed occurrence is joined to the first occurrence in the corpus, so a passage shared by a million
   documents produces a million *anchors* instead of an all-pairs join.
3. A document's anchors are chained per source. Every chain, even a single anchor, is aligned within its
   context window, unless the count of seeds or shared words there rules out a passage.
   Repetitive text produces one chain per repeat, so nearby chains share their context as a *bundle*.
   Their alignments are the same span at different offsets, so they are reduced to a minimal cover.
4. The first document containing a seed may have only a fragment of a passage. Steps 2 and 3 are therefore rerun
   around seeds that aren't well inside a passage, using ``min_words``-grams as seeds so no exact repeat is missed.
5. Edited spans that remain uncovered are re-anchored by seed pairs, one seed from each end, to the first document
   containing both, for each distance between them. This excludes fragments, which don't span both ends.

Words are split on ASCII whitespace and compared with A-Z lowercased.
"""

from collections.abc import Generator, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate, batched, islice, pairwise
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_min,
    bit_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    explode,
    expr,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    shiftright,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    split,
)
from tiffin.llm.bloom import build_duplicate_filter
from tiffin.llm.chaining import (
    Alignment,
    Anchor,
    align_chain,
    find_minimal_cover,
    find_chains,
)
from tiffin.llm.corpus import (
    join_doc_results,
    hint_shuffle_hash,
    unique_column_name,
    sanitized_text,
)
from tiffin.llm.first_holders import (
    ROW_SPACING,
    WORD_BYTES,
    find_matches,
    build_word_layout,
    find_seed_occurrences,
    pack_matches,
    group_matches_by_doc,
    unpack,
    unpack_rows,
)
from tiffin.llm.widening import TextPairs
from tiffin.llm.words import find_words
from tiffin.llm.workers import map_batches, map_rows
from tiffin.operators.key_filter import prefilter_by_keys
from tiffin.operators.skew import salted_hash_join, salted_join
from tiffin.session import short_lived_shuffles
from tiffin.sources.scratch import Scratch

_MATCHES = pa.schema(
    dict.fromkeys(["doc", "source", "chunk", "place", "mask"], pa.int64())
)
# The anchors of a bundle's chains are concatenated, and ``sizes`` holds the anchor count of each chain.
_BUNDLE = "places array<int>, source_places array<int>, sizes array<int>"
_CHAINS = f"array<struct<source bigint, {_BUNDLE}>>"
_LISTS = dict.fromkeys(["places", "source_places", "sizes"], pa.list_(pa.int32()))
_DENSE_BUNDLES = pa.schema({"row": pa.int64(), "source": pa.int64(), **_LISTS})
_SKETCHED_CHAINS = pa.schema(
    {"doc": pa.int64(), "source": pa.int64(), **_LISTS, "sketch": pa.binary()}
)
_END_PAIRS = pa.schema(
    dict.fromkeys(["doc", "size", "left", "right"], pa.int64())
    | {"places": pa.list_(pa.int32())}
)
_PAIR_CHAINS = f"array<struct<{_BUNDLE}>>"
_ALIGNMENTS = (
    "array<struct<start int, end int, source_start int, source_end int, n_edits int>>"
)
_SKETCH_BITS = 1024
_SKETCHED_AT_ONCE = 1024
_PAIRED_AT_ONCE = 2048
_ALIGNED_AT_ONCE = 1024
_MAX_FILTER_BYTES = 2**25


@dataclass(frozen=True)
class PassageRule:
    """Match thresholds and search parameters for repeated passages.

    A passage starts and ends with a word that matches its source. It has at least ``min_words`` words, at
    most one edit per ``words_per_edit`` words, and at most ``max_gap_edits`` edits between two anchors. Anchors
    at most ``max_gap`` words apart are chained. The seed length is derived from the edit budget.
    """

    min_words: int = 50
    words_per_edit: int = 5
    max_gap_edits: int = 12
    max_gap: int = 64

    def __post_init__(self) -> None:
        if not 1 <= self.min_words <= self.max_gap or self.words_per_edit < 2:
            raise ValueError(
                "min_words must lie between 1 and max_gap, and words_per_edit must be at least 2"
            )

    @cached_property
    def seed_words(self) -> int:
        """The longest exact match guaranteed in every passage, since k edits split it into at most k + 1 runs."""
        return min(
            ceil((n_words - n_edits) / (n_edits + 1))
            for n_words, n_edits in self._worst_cases()
        )

    @cached_property
    def min_seeds(self) -> int:
        """The minimum number of seeds a passage shares with its source. Each edit breaks at most ``seed_words``."""
        return max(
            min(
                n_words + 1 - self.seed_words * (n_edits + 1)
                for n_words, n_edits in self._worst_cases()
            ),
            1,
        )

    @cached_property
    def reach(self) -> int:
        """The maximum distance a passage of up to twice ``min_words`` can extend from a seed, in either text."""
        return max(
            2 * self.min_words + 2 * self.min_words // self.words_per_edit, self.max_gap
        )

    def _worst_cases(self) -> list[tuple[int, int]]:
        return [
            (n, n // self.words_per_edit)
            for n in range(self.min_words, self.min_words + self.words_per_edit)
        ]


def find_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Return one row per passage that a document repeats from a document with a smaller id.

    The columns are the keys ``doc`` and ``source``, the word ranges ``start`` to ``end`` and
    ``source_start`` to ``source_end`` (zero-based, end-exclusive), and the alignment's ``n_edits``.
    The reported passages cover every ``min_words``-gram that also occurs in an earlier document.
    A document's passages may overlap but are never nested. A phrase that repeats many times produces only
    as many passages as are needed to fully contain each ``min_words``-gram, not one per repetition.

    Null, empty and short texts have no passages. Rows with a null id are skipped. Rows that share an id
    aren't compared with each other, and duplicate rows count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    with Scratch(spark) as work, short_lived_shuffles(spark):
        words = work.keep(build_word_layout(docs), compression="zstd")
        matches = find_matches(words, rule.seed_words, work)
        passages = work.keep(
            _align(
                _find_gapped_chains(matches, words, rule, work),
                words,
                rule.seed_words,
                rule,
                work,
            )
        )
        passages = passages.union(
            work.keep(_find_missed_exact_repeats(passages, matches, words, rule, work))
        )
        passages = _drop_nested_passages(
            passages.union(
                _find_passages_from_later_sources(passages, matches, words, rule, work)
            )
        )
        return Scratch(spark).keep(
            passages.selectExpr(
                "key AS doc", "source_key AS source", *Alignment._fields
            )
        )


def drop_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule()
) -> DataFrame:
    """Remove repeated passages from ``text`` and add ``n_dropped_words``.

    All rows are returned. Whitespace around a passage is preserved, and texts with no passages are unchanged.
    """
    spans_col = unique_column_name(docs, "_spans")
    result_col = unique_column_name(docs, "_result")
    span_bounds = flatten(collect_set(array("start", "end"))).alias(spans_col)
    spans_by_doc = Scratch(docs.sparkSession).keep(
        find_repeated_passages(docs, rule).groupBy("doc").agg(span_bounds)
    )
    affected_text = when(isnotnull(spans_col), sanitized_text().cast("binary"))
    return (
        join_doc_results(docs, spans_by_doc)
        .withColumn(
            result_col,
            map_rows(
                docs.sparkSession,
                _remove_word_spans,
                "text string, n_words bigint",
                affected_text,
                spans_col,
            ),
        )
        .withColumns(
            {
                "text": coalesce(f"{result_col}.text", "text"),
                "n_dropped_words": col(f"{result_col}.n_words"),
            }
        )
        .drop(spans_col, result_col)
    )


def _find_gapped_chains(
    matches: DataFrame, words: DataFrame, rule: PassageRule, work: Scratch
) -> DataFrame:
    """Return the ``doc``, ``source`` and anchors of the chain bundles that are candidates for alignment.

    Most chains are false positives. They are filtered out by shuffling a sketch of their context instead of the words.
    """
    spark = words.sparkSession
    matches_by_doc = group_matches_by_doc(matches.where("NOT first"), rule.min_seeds)
    texts = matches_by_doc.join(words.hint("merge"), "doc").select(
        "doc", "matches", "words"
    )
    is_candidate = map_batches(
        spark, partial(_is_candidate_source, rule), "boolean", "sketch", "words"
    )
    with Scratch(spark) as step_scratch:
        chains = step_scratch.keep(
            texts.mapInArrow(
                partial(_sketch_chains, rule), from_arrow_schema(_SKETCHED_CHAINS)
            )
        )
        with_source_words = _trim_to_context(
            _join_source_words(chains, words, step_scratch),
            "source_places",
            rule.seed_words,
            rule,
        )
        flagged_chains = with_source_words.select(
            *chains.drop("sketch").columns, is_candidate.alias("fits")
        )
        return work.keep(flagged_chains).where("fits").drop("fits")


def _find_missed_exact_repeats(
    known_passages: DataFrame,
    matches: DataFrame,
    words: DataFrame,
    rule: PassageRule,
    work: Scratch,
) -> DataFrame:
    """Return passages covering every exactly repeated ``min_words``-gram that no known passage contains."""

    def find_ngram_starts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places, seeds, sources in unpack_rows(batch["matches"]):
                if len(
                    start_idx := np.flatnonzero(
                        places[last_seed_offset:]
                        - places[: len(places) - last_seed_offset]
                        == last_seed_offset
                    )
                ):
                    sources, chunks, places, masks = pack_matches(
                        places[start_idx], seeds[start_idx], sources[start_idx]
                    )
                    # A match's position may fall slightly before the first word of its row.
                    rows = (places + ROW_SPACING // 2) // ROW_SPACING
                    fields = [
                        batch["doc"].take(rows),
                        sources,
                        chunks,
                        places - rows * ROW_SPACING,
                        masks,
                    ]
                    yield pa.record_batch(fields, schema=_MATCHES)

    def build_bundles(doc_matches: np.ndarray) -> list[tuple]:
        places, seeds, sources = unpack(doc_matches)
        # These chains must be gapless, so that a chain only replaces others whose words it actually matches.
        chains_by_source = _build_chains(
            sources, places, seeds - sources, rule.min_words
        )
        chains = [
            (source, anchors)
            for _, source, source_chains in chains_by_source
            for anchors in source_chains
        ]
        cover_idx = find_minimal_cover(
            [(anchors[0][0], anchors[-1][0] + rule.min_words) for _, anchors in chains]
        )
        return [
            (chains[i][0], *bundle)
            for i in cover_idx
            for bundle in _bundle_chains([chains[i][1]], rule.reach)
        ]

    spark = words.sparkSession
    last_seed_offset = rule.min_words - rule.seed_words
    ngram_starts = group_matches_by_doc(
        matches.where("NOT first"), last_seed_offset + 1
    ).mapInArrow(find_ngram_starts, from_arrow_schema(_MATCHES))
    uncovered_starts = _exclude_covered_positions(
        ngram_starts, known_passages, rule.min_words
    )
    places = map_rows(
        spark, lambda doc_matches: unpack(doc_matches)[0], "array<bigint>", "matches"
    ).alias("places")
    candidates = work.keep(
        group_matches_by_doc(
            find_seed_occurrences(uncovered_starts, matches, work), 1
        ).select("doc", places)
    )
    texts = prefilter_by_keys(words, candidates, "doc", work).join(
        candidates.hint("merge"), "doc"
    )
    texts = texts.withColumn(
        "places", expr(f"filter(places, place -> place + {rule.min_words} <= n_words)")
    )
    exact_matches = find_matches(
        work.keep(texts, compression="zstd"), rule.min_words, work
    ).where("NOT first")
    matches_by_doc = group_matches_by_doc(
        _exclude_covered_positions(exact_matches, known_passages, rule.min_words), 1
    )
    bundles = work.keep(
        matches_by_doc.select(
            "doc", inline(map_rows(spark, build_bundles, _CHAINS, "matches"))
        )
    )
    return _align(bundles, words, rule.min_words, rule, work)


def _find_passages_from_later_sources(
    known_passages: DataFrame,
    matches: DataFrame,
    words: DataFrame,
    rule: PassageRule,
    work: Scratch,
) -> DataFrame:
    """Find passages outside ``known_passages``, using the first document with a seed from each end as the source."""

    def build_seed_pairs(
        occurrences: DataFrame, asked_for: Broadcast | None
    ) -> DataFrame:
        generate_pairs = partial(_generate_boundary_seed_pairs, rule, asked_for)
        pairs = group_matches_by_doc(occurrences, rule.min_seeds).mapInArrow(
            generate_pairs, from_arrow_schema(_END_PAIRS)
        )
        return pairs.withColumn("pair", col("left").bitwiseXOR(col("right")))

    def duplicate_hashes(pairs: pa.RecordBatch) -> np.ndarray:
        return np.tile(
            distinct(np.concatenate([column.to_numpy() for column in pairs.columns])), 2
        ).view(np.uint64)

    def build_bundles(packed: np.ndarray) -> list[tuple]:
        places, source_places = np.divmod(np.sort(packed), 2**32)
        anchors = list(zip(places.tolist(), source_places.tolist()))
        return _bundle_chains(find_chains(anchors, rule.max_gap), rule.reach)

    spark = words.sparkSession
    uncovered_matches = work.keep(
        _exclude_covered_positions(
            matches.where("NOT first"), known_passages, rule.seed_words
        )
    )
    query_pairs = work.keep(build_seed_pairs(uncovered_matches, None))
    n_bytes = min(
        4 * query_pairs.agg(approx_count_distinct("pair")).first()[0] + 1,
        _MAX_FILTER_BYTES,
    )
    bloom_filter = spark.sparkContext.broadcast(
        build_duplicate_filter(
            query_pairs.select("left", "right", "pair"), duplicate_hashes, n_bytes
        )
    )
    source_pairs = build_seed_pairs(
        find_seed_occurrences(uncovered_matches, matches, work), bloom_filter
    )
    first_occurrence_aggs = F.min("doc").alias("source"), expr(
        "min(doc + places[0]) - min(doc) AS source_place"
    )
    first_occurrences = work.keep(
        source_pairs.groupBy("pair", col("size").alias("source_size")).agg(
            *first_occurrence_aggs
        )
    )
    bloom_filter.unpersist()
    start_anchor = col("place") * 2**32 + col("source_place")
    end_anchor = start_anchor + col("size") * 2**32 + col("source_size")
    bundles_expr = map_rows(spark, build_bundles, _PAIR_CHAINS, "anchors")
    bundles = work.keep(
        salted_hash_join(query_pairs, first_occurrences, "pair", spread_by="doc")
        .where(
            f"source < doc AND abs(size - source_size) * {rule.words_per_edit} <= size + {rule.seed_words}"
        )
        .withColumn("place", explode("places"))
        .select(
            "doc", "source", explode(array(start_anchor, end_anchor)).alias("anchor")
        )
        .distinct()
        .groupBy("doc", "source")
        .agg(collect_list("anchor").alias("anchors"))
        .select("doc", "source", inline(bundles_expr))
    )
    return _align(bundles, words, rule.seed_words, rule, work)


def _generate_boundary_seed_pairs(
    rule: PassageRule, asked_for: Broadcast | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes and positions of seed pairs with few enough seeds missing between them to bound a passage.

    If a document repeats a pair at the same distance, a single row lists its positions in ``places``.
    On the source side, ``asked_for`` is a Bloom filter of the query side's seed and pair hashes, used to skip the rest.
    Only the first occurrence in a source matters, so pairs inside a span that the source repeats are also skipped.
    """
    min_words = rule.min_words
    words_per_edit = rule.words_per_edit
    if asked_for:
        # A source may be shorter than its copy by up to one word per edit.
        min_words = min_words - min_words // words_per_edit
        words_per_edit = words_per_edit - 1

    def probe_filter(hashes: np.ndarray) -> np.ndarray:
        return (
            np.flatnonzero(asked_for.value.may_hold(hashes))
            if asked_for
            else np.arange(len(hashes))
        )

    blocks = (
        (batch["doc"].to_numpy(), *block)
        for batch in batches
        for block in unpack_rows(batch["matches"])
    )
    for docs, places, seeds, _ in blocks:
        cumulative_edits = sizes_to_offsets(
            (np.diff(places) + rule.seed_words - 2) // rule.seed_words
        )
        left_hashes = mix64(seeds.view(np.uint64) + GOLDEN_RATIO_64)
        right_hashes = mix64(left_hashes)
        left_candidates = probe_filter(left_hashes)
        right_candidates = probe_filter(right_hashes)
        lower_bounds = np.maximum(
            places + min_words - rule.seed_words,
            _find_self_repeat_ends(places, seeds) if asked_for else 0,
        )
        for start in range(0, len(left_candidates), _PAIRED_AT_ONCE):
            left_batch = left_candidates[start : start + _PAIRED_AT_ONCE]
            upper_bounds = places[left_batch] + rule.reach + 1 - rule.seed_words
            low, high = np.searchsorted(
                places[right_candidates],
                [np.minimum(lower_bounds[left_batch], upper_bounds), upper_bounds],
            )
            left_idx = np.repeat(left_batch, high - low)
            right_idx = right_candidates[concat_ranges(low, high - low)]
            min_edits = cumulative_edits[right_idx] - cumulative_edits[left_idx]
            distances = places[right_idx] - places[left_idx]
            valid_idx = np.flatnonzero(
                min_edits * words_per_edit <= distances + rule.seed_words
            )
            pair_hashes = (
                left_hashes[left_idx[valid_idx]] ^ right_hashes[right_idx[valid_idx]]
            )
            if len(hit_idx := probe_filter(pair_hashes)):
                valid_idx = valid_idx[
                    hit_idx[
                        np.argsort(
                            pair_hashes[hit_idx].view(np.int64)
                            + distances[valid_idx[hit_idx]],
                            kind="stable",
                        )
                    ]
                ]
                rows, doc_places = np.divmod(places[left_idx[valid_idx]], ROW_SPACING)
                keys = (
                    docs[rows],
                    distances[valid_idx],
                    left_hashes[left_idx[valid_idx]].view(np.int64),
                    right_hashes[right_idx[valid_idx]].view(np.int64),
                )
                bounds = _group_bounds(*keys)
                yield pa.record_batch(
                    [
                        *(key[bounds[:-1]] for key in keys),
                        _to_list_array(doc_places, bounds),
                    ],
                    schema=_END_PAIRS,
                )


def _find_self_repeat_ends(places: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """For each position, return the end of the within-row repeat containing it, or the position itself if none does."""
    order = np.argsort(seeds, kind="stable")
    lags = np.zeros((2, len(seeds)), np.int64)
    repeat_idx = np.flatnonzero(
        (np.diff(seeds[order]) == 0) & (np.diff(places[order] // ROW_SPACING) == 0)
    )
    earlier = order[repeat_idx]
    later = order[repeat_idx + 1]
    lags[:, later] = later - earlier, places[later] - places[earlier]
    bounds = _group_bounds(*lags)
    return np.where(
        lags[0] > 0, np.repeat(places[bounds[1:] - 1] + 1, np.diff(bounds)), places
    )


def _group_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal keys, followed by the total length."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def _drop_nested_passages(passages: DataFrame) -> DataFrame:
    """Drop passages contained in another in the same document. For equal spans, keep the one with the fewest edits."""
    doc_window = Window.partitionBy("doc").orderBy(
        "start", desc("end"), "n_edits", "source", "source_start"
    )
    max_previous_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        passages.withColumn("reached", max_previous_end)
        .where("reached IS NULL OR reached < end")
        .drop("reached")
    )


def _exclude_covered_positions(
    matches: DataFrame, passages: DataFrame, ngram_size: int
) -> DataFrame:
    """Remove the match positions whose n-gram of ``ngram_size`` words is fully contained in a passage.

    Coverage is stored in 64-bit blocks, so each match checks two blocks however many passages its document has.
    """

    def build_range_mask_sql(first: str, last: str, block: str) -> str:
        low = f"int(greatest({first} - 64 * {block}, 0))"
        high = f"int(least({last} - 64 * {block}, 63))"
        return f"IF({low} <= {high}, shiftleft(-1L, {low}) & shiftrightunsigned(-1L, 63 - {high}), 0L)"

    def aggregate_block_mask(block: str) -> Column:
        return bit_or(
            expr(
                f"IF({block} = opening, opened, {build_range_mask_sql('64 * opening', 'reached', block)})"
            )
        )

    # Among passages that start in the same block, only the one that ends last affects later blocks.
    start_blocks = passages.groupBy("doc", expr("start DIV 64 AS opening")).agg(
        expr(
            f"bit_or({build_range_mask_sql('start', f'end - {ngram_size}', '(start DIV 64)')}) AS opened"
        ),
        expr(f"max(end) - {ngram_size} AS reached"),
    )
    blocks = start_blocks.withColumn(
        "block", expr("explode(sequence(opening - 1, reached DIV 64))")
    )
    masks = blocks.groupBy("doc", "block").agg(
        aggregate_block_mask("block").alias("here"),
        aggregate_block_mask("(block + 1)").alias("beyond"),
    )
    covered_mask_sql = "shiftrightunsigned(here, int(place & 63)) | shiftleft(shiftleft(beyond, 1), 63 - int(place & 63))"
    return (
        matches.withColumn("block", shiftright("place", 6))
        .join(hint_shuffle_hash(masks), ["doc", "block"], "left")
        .withColumn("mask", expr(f"mask & ~coalesce({covered_mask_sql}, 0L)"))
        .where("mask <> 0")
        .drop("block", "here", "beyond")
    )


def _sketch_chains(
    rule: PassageRule, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's candidate chain bundles, each with a bitmap sketch of its context words."""
    for batch in batches:
        bits, bounds = _sketch_bits(batch["words"])
        blocks = (
            _find_dense_bundles(*block, rule) for block in unpack_rows(batch["matches"])
        )
        for bundles in (
            chunk
            for block in blocks
            for chunk in block.combine_chunks().to_batches(_SKETCHED_AT_ONCE)
        ):
            rows = bundles["row"].to_numpy()
            places = bundles["places"].flatten().to_numpy()
            bundle_offsets = sizes_to_offsets(
                bundles["places"].value_lengths().to_numpy()
            )[:-1]
            starts = bounds[rows] + np.maximum(places[bundle_offsets] - rule.reach, 0)
            ends = (
                bounds[rows]
                + np.maximum.reduceat(places, bundle_offsets)
                + rule.seed_words
                + rule.reach
            )
            sketches = np.zeros((len(rows), _SKETCH_BITS), bool)
            for sketch, start, end in zip(
                sketches, starts.tolist(), np.minimum(ends, bounds[rows + 1]).tolist()
            ):
                sketch[bits[start:end]] = True
            packed = list(map(np.ndarray.tobytes, np.packbits(sketches, axis=1)))
            yield pa.record_batch(
                [batch["doc"].take(rows), *bundles.columns[1:], packed],
                schema=_SKETCHED_CHAINS,
            )


def _find_dense_bundles(
    places: np.ndarray, seeds: np.ndarray, sources: np.ndarray, rule: PassageRule
) -> pa.Table:
    """Bundle the chains that include a position where seed density is high enough for a passage.

    Most (row, source) anchor groups already form a single chain, so only the rest go through full chaining.
    """
    is_dense = _is_dense(places, rule)
    group_keys = mix64(sources.view(np.uint64)).view(np.int64) + places // ROW_SPACING
    source_places = seeds - sources
    anchor_idx = np.flatnonzero(
        _has_enough_nearby_seeds(places, rule.min_seeds, rule.reach)
    )
    anchor_idx = anchor_idx[
        _downsample_anchor_runs(
            sources[anchor_idx],
            places[anchor_idx],
            source_places[anchor_idx],
            rule.max_gap,
        )
    ]
    anchor_idx = anchor_idx[
        np.isin(
            group_keys[anchor_idx],
            group_keys[anchor_idx[is_dense[anchor_idx]]],
            kind="sort",
        )
    ]
    anchor_idx = anchor_idx[np.argsort(sources[anchor_idx], kind="stable")]
    bounds = run_bounds(group_keys[anchor_idx])
    deltas = np.diff([places[anchor_idx], source_places[anchor_idx]])
    cumulative_breaks = sizes_to_offsets(
        ((deltas <= 0) | (deltas > rule.max_gap)).any(axis=0)
    )
    is_single_chain = np.repeat(
        cumulative_breaks[bounds[:-1]] == cumulative_breaks[bounds[1:] - 1],
        np.diff(bounds),
    )
    single_chain_idx = anchor_idx[is_single_chain]
    multi_chain_idx = np.sort(anchor_idx[~is_single_chain])

    (rows, doc_places), bounds = np.divmod(
        places[single_chain_idx], ROW_SPACING
    ), run_bounds(group_keys[single_chain_idx])
    list_arrays = (
        _to_list_array(doc_places, bounds),
        _to_list_array(source_places[single_chain_idx], bounds),
        _to_list_array(np.diff(bounds), np.arange(len(bounds))),
    )
    batch_columns = [
        [rows[bounds[:-1]], sources[single_chain_idx[bounds[:-1]]], *list_arrays]
    ]
    dense_places = set(places[multi_chain_idx[is_dense[multi_chain_idx]]].tolist())
    bundles = []
    for row, source, chains in _build_chains(
        sources[multi_chain_idx],
        places[multi_chain_idx],
        source_places[multi_chain_idx],
        rule.max_gap,
    ):
        chains = [
            chain
            for chain in chains
            if any(row * ROW_SPACING + place in dense_places for place, _ in chain)
        ]
        bundles.extend(
            (row, source, *bundle) for bundle in _bundle_chains(chains, rule.reach)
        )
    if bundles:
        batch_columns.append(list(zip(*bundles)))
    return pa.Table.from_batches(
        [pa.record_batch(columns, schema=_DENSE_BUNDLES) for columns in batch_columns]
    )


def _to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow array of int32 lists by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.astype(np.int32))


def _is_candidate_source(
    rule: PassageRule, sketches: pa.Array, packed: pa.Array
) -> np.ndarray:
    """Flag texts that have a span with enough sketch hits for a passage, and with misses within the edit budget."""
    bits, bounds = _sketch_bits(packed)
    is_set = np.unpackbits(
        np.frombuffer(b"".join(sketches.to_pylist()), np.uint8)
    ).view(bool)
    bits += np.repeat(np.arange(len(packed)) * _SKETCH_BITS, np.diff(bounds))
    hit_idx = np.flatnonzero(is_set[bits])
    is_candidate = np.zeros(len(packed), bool)
    min_lag = rule.min_words - rule.min_words // rule.words_per_edit - 1
    rows = bits[hit_idx] // _SKETCH_BITS
    scores = (
        np.arange(len(hit_idx)) * rule.words_per_edit
        - hit_idx * (rule.words_per_edit - 1)
        - rows * ROW_SPACING
    )
    is_candidate[
        rows[min_lag:][
            scores[min_lag:]
            - np.minimum.accumulate(scores[: max(len(hit_idx) - min_lag, 0)])
            >= -1
        ]
    ] = True
    return is_candidate


def _sketch_bits(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch bit index of every word in the packed texts, and the word offsets that delimit each text."""
    texts = packed.to_pylist()
    bits = np.frombuffer(b"".join(texts), np.uint32) & np.int64(_SKETCH_BITS - 1)
    return bits, sizes_to_offsets(list(map(len, texts))) // WORD_BYTES


def _build_chains(
    sources: np.ndarray, places: np.ndarray, source_places: np.ndarray, max_gap: int
) -> Iterator[tuple]:
    """Return ``(row, source, chains)`` for each row and source. Anchors must be sorted by position."""
    sampled_idx = np.flatnonzero(
        _downsample_anchor_runs(sources, places, source_places, max_gap)
    )
    sampled_idx = sampled_idx[np.argsort(sources[sampled_idx], kind="stable")]
    rows, doc_places = np.divmod(places[sampled_idx], ROW_SPACING)
    anchors = list(zip(doc_places.tolist(), source_places[sampled_idx].tolist()))
    bounds = _group_bounds(rows, sources[sampled_idx])
    chains = (
        find_chains(anchors[start:end], max_gap)
        for start, end in pairwise(bounds.tolist())
    )
    return zip(
        rows[bounds[:-1]].tolist(), sources[sampled_idx[bounds[:-1]]].tolist(), chains
    )


def _bundle_chains(chains: Iterable[list[Anchor]], reach: int) -> list[tuple]:
    """Group nearby chains between a document and one source into ``(places, source_places, sizes)`` bundles."""
    bundles = []
    source_bin = None
    end = 0
    chains = list(chains)
    if len(chains) == 1:
        return [(*zip(*chains[0]), (len(chains[0]),))]
    for chain in sorted(chains, key=lambda chain: (chain[0][1] // reach, chain[0][0])):
        place, source_place = chain[0]
        if source_place // reach != source_bin or place > end + reach:
            anchors, sizes, source_bin, end = [], [], source_place // reach, place
            bundles.append((anchors, sizes))
        anchors.extend(chain)
        sizes.append(len(chain))
        end = max(end, chain[-1][0])
    return [(*zip(*anchors), sizes) for anchors, sizes in bundles]


def _is_dense(places: np.ndarray, rule: PassageRule) -> np.ndarray:
    """Flag positions in a span of at least ``min_words`` words that has enough seeds for a passage of that length.

    A span of ``n`` words has ``n - seed_words + 1`` seeds, and each edit breaks at most ``seed_words`` of them.
    """
    intact_per_edit = rule.words_per_edit - rule.seed_words
    slack = rule.seed_words * (rule.seed_words - 1)
    min_seeds = max(
        ceil(
            (intact_per_edit * (rule.min_words - rule.seed_words + 1) - slack)
            / rule.words_per_edit
        ),
        1,
    )
    scores = np.arange(len(places)) * rule.words_per_edit - places * intact_per_edit
    suffix_max = np.maximum.accumulate(scores[::-1])[::-1][min_seeds - 1 :]
    is_dense_window = (
        suffix_max
        - np.minimum.accumulate(scores[: len(suffix_max)])
        + rule.seed_words
        + slack
        >= 0
    )
    return _in_windows(is_dense_window, min_seeds, len(places))


def _has_enough_nearby_seeds(
    places: np.ndarray, min_seeds: int, reach: int
) -> np.ndarray:
    """Flag positions in a group of ``min_seeds`` seeds within ``reach`` words, regardless of source."""
    window_ends = places[min_seeds - 1 :]
    return _in_windows(
        window_ends - places[: len(window_ends)] < reach, min_seeds, len(places)
    )


def _in_windows(
    is_window_start: np.ndarray, window_size: int, n_items: int
) -> np.ndarray:
    """Flag items covered by a window of ``window_size`` items that starts where ``is_window_start`` is true."""
    is_covered = np.zeros(n_items, bool)
    for offset in range(window_size):
        is_covered[offset : offset + len(is_window_start)] |= is_window_start
    return is_covered


def _downsample_anchor_runs(
    sources: np.ndarray, places: np.ndarray, source_places: np.ndarray, max_gap: int
) -> np.ndarray:
    """Flag the anchors to keep: the ends of each consecutive same-source run, and enough in between to chain them."""
    is_adjacent = (np.diff(sources) == 0) & (np.diff(places) == 1)
    source_deltas = np.diff(source_places)
    is_continuation = is_adjacent & (source_deltas == 1)
    is_repeat = is_adjacent & (source_deltas == 0)
    is_interior = np.zeros(len(places), bool)
    is_interior[1:-1] = (is_continuation[:-1] & is_continuation[1:]) | (
        is_repeat[:-1] & is_repeat[1:]
    )
    return ~is_interior | ((places & (ROW_SPACING - 1)) % max(max_gap // 2, 1) == 0)


def _slice_context_words(places: str, seed_words: int, rule: PassageRule) -> Column:
    """Return the slice of ``words`` within ``rule.reach`` of the positions in the ``places`` column."""
    start = greatest(array_min(places) - rule.reach, lit(0))
    length = array_max(places) + seed_words + rule.reach - start
    return substring("words", start * WORD_BYTES + 1, length * WORD_BYTES)


def _trim_to_context(
    texts: DataFrame, places: str, seed_words: int, rule: PassageRule
) -> DataFrame:
    """Trim ``words`` to the context window around the positions in the ``places`` column.

    The slice goes through ``explode``. Otherwise Spark would buffer the full text with each row queued for the Python UDF.
    """
    return texts.withColumn(
        "words", explode(array(_slice_context_words(places, seed_words, rule)))
    )


def _select_words_for_chains(
    chains: DataFrame, join_key: str, words: DataFrame, work: Scratch
) -> DataFrame:
    """Select ``key`` and ``words`` for the documents in the chains' ``join_key`` column. May include extra documents."""
    texts = words.selectExpr(
        f"doc AS {join_key}", "struct(doc_id, text_hash) AS key", "words"
    )
    return prefilter_by_keys(
        texts, chains.select(join_key).distinct(), join_key, work
    ).hint("merge")


def _join_source_words(chains: DataFrame, words: DataFrame, work: Scratch) -> DataFrame:
    """Join each chain to its source's words, salting the join to handle skew from frequently matched sources."""
    return salted_join(
        chains,
        _select_words_for_chains(chains, "source", words, work),
        "source",
        spread_by="doc",
    )


def _align(
    chains: DataFrame,
    words: DataFrame,
    seed_words: int,
    rule: PassageRule,
    work: Scratch,
) -> DataFrame:
    """Join each bundle to its context words from the document and the source, and align its chains."""
    source_words = _slice_context_words("source_places", seed_words, rule).alias(
        "source_words"
    )
    with_source_words = _join_source_words(chains, words, work).select(
        *chains.columns, col("key").alias("source_key"), source_words
    )
    # Alignment is expensive relative to its input size, so fix the partition count to prevent AQE coalescing.
    with_source_words = with_source_words.repartition(
        int(chains.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc"
    )
    text_pairs = with_source_words.join(
        _select_words_for_chains(chains, "doc", words, work), "doc"
    ).where("source_key.doc_id < key.doc_id")
    input_cols = ("places", "source_places", "sizes", "words", "source_words")
    alignments = map_batches(
        chains.sparkSession,
        partial(_align_bundles, seed_words, rule),
        _ALIGNMENTS,
        *input_cols,
    )
    return _trim_to_context(text_pairs, "places", seed_words, rule).select(
        "doc", "source", "key", "source_key", inline(alignments)
    )


def _align_bundles(
    seed_words: int, rule: PassageRule, *columns: pa.Array
) -> list[list[tuple[int, ...]]]:
    """Return the distinct passages of each bundle. Chains with identical anchors and context are aligned once."""

    def slice_context(
        places: list[int], packed: bytes, base_offset: int
    ) -> tuple[int, bytes, list[int]]:
        offset = max(places[0] - rule.reach, 0)
        end = places[-1] + seed_words + rule.reach
        context = packed[
            (offset - base_offset) * WORD_BYTES : (end - base_offset) * WORD_BYTES
        ]
        return offset, context, [place - offset for place in places]

    def iter_chains() -> Iterator[tuple]:
        list_columns = (
            map(np.ndarray.tolist, column.to_numpy(zero_copy_only=False))
            for column in columns[:3]
        )
        bundles = zip(*list_columns, *(column.to_pylist() for column in columns[3:]))
        for row, (
            places,
            source_places,
            sizes,
            doc_context,
            source_context,
        ) in enumerate(bundles):
            base_offset = max(places[0] - rule.reach, 0)
            source_base_offset = max(min(source_places) - rule.reach, 0)
            has_repeats[row] = len(sizes) > 1 and len(set(source_places)) < len(
                source_places
            )
            for start, end in pairwise(accumulate(sizes, initial=0)):
                offset, words, relative_places = slice_context(
                    places[start:end], doc_context, base_offset
                )
                source_offset, source_words, source_relative_places = slice_context(
                    source_places[start:end], source_context, source_base_offset
                )
                yield row, offset, source_offset, (
                    words,
                    source_words,
                    tuple(zip(relative_places, source_relative_places)),
                )

    alignments = [set() for _ in range(len(columns[0]))]
    has_repeats = [False] * len(columns[0])
    for batch in batched(iter_chains(), _ALIGNED_AT_ONCE):
        passages_by_chain = _passages([chain for *_, chain in batch], seed_words, rule)
        for row, offset, source_offset, chain in batch:
            alignments[row].update(
                (
                    start + offset,
                    end + offset,
                    source_start + source_offset,
                    source_end + source_offset,
                    n_edits,
                )
                for start, end, source_start, source_end, n_edits in passages_by_chain[
                    chain
                ]
            )
    return [
        (
            _select_minimal_cover(passages, rule.min_words)
            if is_repetitive
            else sorted(passages)
        )
        for passages, is_repetitive in zip(alignments, has_repeats)
    ]


def _select_minimal_cover(
    passages: Iterable[tuple[int, ...]], min_words: int
) -> list[tuple[int, ...]]:
    """Select the fewest passages that cover the same ``min_words``-grams. For equal spans, prefer fewer edits."""
    sorted_by_edits = sorted(passages, key=lambda passage: (passage[-1], passage))
    return [
        sorted_by_edits[i]
        for i in find_minimal_cover(
            [(start, end - min_words + 1) for start, end, *_ in sorted_by_edits]
        )
    ]


def _passages(
    chains: list[tuple], seed_words: int, rule: PassageRule
) -> dict[tuple, list[Alignment]]:
    """Map each chain, given as ``(words, source_words, anchors)``, to its passages."""
    passages_by_chain = {chain: [] for chain in chains}
    packed = [side for chain in passages_by_chain for side in chain[:2]]
    text_pairs = TextPairs(
        packed, rule.min_words, seed_words, rule.words_per_edit, rule.max_gap_edits
    )
    searches = [
        _search_chain(*chain, seed_words, rule, passages)
        for chain, passages in passages_by_chain.items()
    ]
    pending = {pair_idx: next(search) for pair_idx, search in enumerate(searches)}
    while cores := [
        (pair_idx, core)
        for pair_idx, pair_cores in pending.items()
        for core in pair_cores
    ]:
        extensions = text_pairs.widen(*zip(*cores))
        pending = {
            pair_idx: searches[pair_idx].send(list(islice(extensions, len(pair_cores))))
            for pair_idx, pair_cores in pending.items()
            if pair_cores
        }
    return passages_by_chain


def _search_chain(
    words: bytes,
    source: bytes,
    chain: tuple[Anchor, ...],
    seed_words: int,
    rule: PassageRule,
    passages: list[Alignment],
) -> Generator[list[tuple[int, ...]], list[Alignment | None], None]:
    """Append to ``passages`` the alignments along a chain, then those through any anchors still uncovered.

    Yields core alignments and receives their extensions via ``send``, so extension can be batched across chains.
    Yields an empty list when done.
    """

    def is_covered(start: int, length: int = seed_words) -> bool:
        return bool(passages) and any(
            passage.start <= start and start + length <= passage.end
            for passage in passages
        )

    def is_inside_exact_run(prev_anchor: Anchor, next_anchor: Anchor) -> bool:
        """Check for an exact run, whose anchors extend identically unless it is near a text boundary on both sides."""
        start = prev_anchor[0] * WORD_BYTES
        source_start = prev_anchor[1] * WORD_BYTES
        end = next_anchor[0] * WORD_BYTES
        source_end = next_anchor[1] * WORD_BYTES
        margin = rule.reach * WORD_BYTES
        has_margin = (
            start >= margin <= source_start
            or len(words) - end >= margin <= len(source) - source_end
        )
        return has_margin and words[start:end] == source[source_start:source_end]

    word_hashes = (memoryview(side).cast("I").tolist() for side in (words, source))
    cores = list(
        align_chain(
            *word_hashes, chain, seed_words, rule.words_per_edit, rule.max_gap_edits
        )
    )
    for core, extension in zip(cores, (yield cores)):
        if extension and not is_covered(core.start, core.end - core.start):
            passages.append(extension)

    uncovered_cores = {
        i: (x, x + seed_words, y, y + seed_words, 0)
        for i, (x, y) in enumerate(chain)
        if not is_covered(x)
    }
    interior_idx = {
        i
        for i in uncovered_cores
        if 0 < i < len(chain) - 1 and is_inside_exact_run(chain[i - 1], chain[i + 1])
    }
    extensions, last_failed_idx = {}, None
    for i, core in uncovered_cores.items():
        if last_failed_idx == i - 1 and i in interior_idx:
            last_failed_idx = i
        elif not is_covered(core[0]):
            if i not in extensions:
                skipped = extensions or interior_idx
                pending_idx = [
                    j for j in uncovered_cores if j == i or (j > i and j not in skipped)
                ]
                extensions.update(
                    zip(pending_idx, (yield [uncovered_cores[j] for j in pending_idx]))
                )
            if extensions[i]:
                passages.append(extensions[i])
            else:
                last_failed_idx = i
    yield []


def _remove_word_spans(
    text: bytes | None, edges: np.ndarray | None
) -> tuple[str | None, int]:
    """Remove the word spans in ``edges`` (flattened start/end pairs). Return the text and the removed word count."""
    if text is None:
        return None, 0
    words = find_words([text])
    coverage = np.bincount(
        edges, np.resize([1, -1], len(edges)), len(words.hashes) + 1
    ).cumsum()
    starts, ends = np.flatnonzero(np.diff(coverage > 0, prepend=False)).reshape(-1, 2).T
    retained_ranges = zip(
        [0, *words.ends[ends - 1]], [*words.starts[starts], len(text)]
    )
    return b"".join(text[start:end] for start, end in retained_ranges).decode(), int(
        (ends - starts).sum()
    )
