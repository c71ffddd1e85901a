"""Find the first occurrence of each word n-gram, or *seed*, in a corpus.

Documents are concatenated in id order, which gives each word a global *position*. A document is identified by
the position of its first word, and a seed by the position of its first occurrence. Documents are aligned to
multiples of 64, so a *chunk* of 64 positions never spans two documents.

There are as many seeds as words, so they are shuffled as packed binary records. Seeds that are consecutive in
both documents are returned as one row of *matches*: for each set bit ``b`` of ``mask``, seed ``64 * chunk + b``
of ``source`` also occurs at word ``place + b`` of ``doc``. ``first`` is true if the two documents have the same id.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    col,
    collect_list,
    expr,
    flatten,
    size,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tiffin.llm.arrays import (
    GOLDEN_RATIO_64,
    GOLDEN_RATIO_32,
    mix64,
    sizes_to_offsets,
    concat_ranges,
    run_bounds,
    split,
)
from tiffin.llm.corpus import doc_key, sanitized_text
from tiffin.llm.words import find_words
from tiffin.llm.workers import prepare_workers, text_blocks
from tiffin.operators.rows import union_all
from tiffin.operators.skew import salted_hash_join
from tiffin.sources.scratch import Scratch

WORD_BYTES = 4
ROW_SPACING = 2**36

_CHUNK = 64
_PARTITION_BITS = 40

# Documents that start in the same stripe (position range) are hashed together. A stripe's id is its first position.
_STRIPE_BITS = 19
_SEEDS_PER_PART = 2**20
_MAX_PASSES = 3

# Batch sizes chosen to fit in the CPU cache.
_HASHED_AT_ONCE = 32
_UNPACKED_AT_ONCE = 2**15

_SEED = np.dtype([("low", "<u4"), ("high", "<u2"), ("offset", "<u4")])
_WORDS = pa.schema(
    dict.fromkeys(["doc", "first_of_id", "doc_id", "text_hash", "n_words"], pa.int64())
    | {"words": pa.binary()}
)
_PIECE = pa.schema({"part": pa.int64(), "stripe": pa.int64(), "packed": pa.binary()})
_LINK = np.dtype([("offset", "<u4"), ("origin", "<i8")])
_MATCH = pa.schema(
    dict.fromkeys(["doc", "first_of_id", "chunk", "place", "mask"], pa.int64())
)


def build_word_layout(docs: DataFrame) -> DataFrame:
    """Return the global position (``doc``), key and word hashes (``words``) of each distinct document.

    Documents with a null id or no words are skipped. Materialize the result before use to keep positions stable.
    """

    def assign_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = first_of_id = TaskContext.get().partitionId() << _PARTITION_BITS
        prev_key = None, None
        for batch in batches:
            rows = []
            keys = zip(batch["doc_id"].to_pylist(), batch["text_hash"].to_pylist())
            for key, words in zip(
                keys,
                (
                    packed
                    for block in text_blocks(batch["text"])
                    for packed in _pack_word_hashes(block)
                ),
            ):
                if words and key != prev_key:
                    first_of_id = first_of_id if key[0] == prev_key[0] else position
                    n_words = len(words) // WORD_BYTES
                    rows.append((position, first_of_id, *key, n_words, words))
                    position = position + n_words + -n_words % _CHUNK
                    prev_key = key
            if rows:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=_WORDS)

    prepare_workers(docs.sparkSession)
    texts = (
        docs.where("doc_id IS NOT NULL")
        .select(doc_key(), sanitized_text())
        .select("doc.*", "text")
    )
    sorted_texts = texts.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text_hash"
    )
    return sorted_texts.mapInArrow(assign_positions, from_arrow_schema(_WORDS))


def find_matches(words: DataFrame, seed_words: int, scratch: Scratch) -> DataFrame:
    """Match repeated seeds in the word layout ``words`` to their first occurrences.

    If ``words`` has a ``places`` column, only seeds at those offsets are considered. Large inputs are processed
    in several passes, each over a subset of the hashes, to limit peak disk usage.
    """
    n_seeds = (
        words.agg(
            F.sum(size("places") if "places" in words.columns else "n_words")
        ).first()[0]
        or 0
    )
    n_passes = min(n_seeds // (8 * _SEEDS_PER_PART) + 1, _MAX_PASSES)
    n_parts = n_seeds // (n_passes * _SEEDS_PER_PART) + 1
    packed_schema = from_arrow_schema(_PIECE)
    word_hashes = words.drop("first_of_id", "doc_id", "text_hash", "n_words")
    docs = words.select(
        expr(f"doc - doc % {2**_STRIPE_BITS} AS stripe"), "doc", "first_of_id"
    )
    chunks_expr = f"explode(sequence(doc DIV {_CHUNK}, (doc + n_words - 1) DIV {_CHUNK})) AS chunk"
    with Scratch(words.sparkSession) as pass_scratch:
        links = []
        for pass_index in range(n_passes):
            partition_fn = partial(
                _partition_seeds,
                seed_words,
                _STRIPE_BITS,
                pass_index,
                n_passes,
                n_parts,
            )
            pass_links = (
                word_hashes.mapInArrow(partition_fn, packed_schema)
                .groupBy("part")
                .applyInArrow(_link_to_first_occurrences, packed_schema)
            )
            links.append(pass_scratch.keep(pass_links.drop("part"), compression="zstd"))
        stripes = union_all(links).groupBy("stripe").cogroup(docs.groupBy("stripe"))
        matches = pass_scratch.keep(
            stripes.applyInArrow(_merge_links, from_arrow_schema(_MATCH))
        )
        with_source = salted_hash_join(
            matches,
            words.selectExpr("doc AS source", chunks_expr),
            "chunk",
            spread_by="doc",
        )
        return scratch.keep(
            with_source.withColumn("first", expr("source >= first_of_id")).drop(
                "first_of_id"
            )
        )


def find_seed_occurrences(
    target_matches: DataFrame, matches: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return matches for every occurrence of the seeds in ``target_matches``, including the first."""
    seeds = scratch.keep(
        target_matches.groupBy("chunk", "source").agg(bit_or("mask").alias("wanted"))
    )
    later_occurrences = salted_hash_join(
        matches, seeds.drop("source"), "chunk", spread_by="doc"
    )
    return (
        later_occurrences.selectExpr(
            "doc", "source", "chunk", "place", "mask & wanted AS mask"
        )
        .where("mask <> 0")
        .union(
            seeds.selectExpr(
                "source AS doc",
                "source",
                "chunk",
                f"chunk * {_CHUNK} - source",
                "wanted",
            )
        )
    )


def group_matches_by_doc(matches: DataFrame, min_seeds: int) -> DataFrame:
    """Collect the ``matches`` of each ``doc`` into a flat array for :func:`unpack`.

    Documents with fewer than ``min_seeds`` matched seeds are dropped. There is at most one seed per word.
    """
    matches_col = flatten(
        collect_list(array("source", "chunk", "place", "mask"))
    ).alias("matches")
    grouped = (
        matches.repartition("doc")
        .groupBy("doc")
        .agg(matches_col, F.sum(bit_count("mask")).alias("n_seeds"))
    )
    return grouped.where(col("n_seeds") >= min_seeds).drop("n_seeds")


def unpack(matches: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Decode a document's matches into sorted word offsets, with the seed and source document at each offset."""
    sources, chunks, offsets, masks = matches.reshape(-1, 4).T
    is_set = np.unpackbits(masks.astype("<i8").view(np.uint8), bitorder="little").view(
        bool
    )
    rows, bits = np.divmod(np.flatnonzero(is_set), _CHUNK)
    order = np.argsort(offsets[rows] + bits)
    rows, bits = rows[order], bits[order]
    return offsets[rows] + bits, chunks[rows] * _CHUNK + bits, sources[rows]


def unpack_rows(
    match_lists: pa.ListArray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Apply :func:`unpack` to batches of whole documents. Each row's offsets start at ``row * ROW_SPACING``."""
    matches = match_lists.flatten().to_numpy().reshape(-1, 4).copy()
    sizes = match_lists.value_lengths().to_numpy() // 4
    matches[:, 2] += np.repeat(np.arange(len(match_lists)) * ROW_SPACING, sizes)
    bounds = sizes_to_offsets(sizes)
    seed_offsets = sizes_to_offsets(np.bitwise_count(matches[:, 3].view(np.uint64)))
    return map(
        unpack,
        split(
            matches, bounds[run_bounds(seed_offsets[bounds[:-1]] // _UNPACKED_AT_ONCE)]
        ),
    )


def pack_matches(
    places: np.ndarray, seeds: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Encode seeds at ascending ``places`` as group id, chunk, offset and mask arrays. No match spans two groups."""
    chunks, bits = np.divmod(seeds, _CHUNK)
    keys = (group_ids, chunks, places - bits)
    is_run_start = np.ones(len(seeds), bool)
    is_run_start[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    run_starts = np.flatnonzero(is_run_start)
    return *(key[run_starts] for key in keys), np.bitwise_or.reduceat(
        1 << bits, run_starts
    )


def _pack_word_hashes(texts: list[bytes]) -> list[bytes]:
    """Encode each text as one 32-bit hash per word."""
    words = find_words([text.lower() for text in texts])
    return [
        hashes.tobytes()
        for hashes in split(words.hashes.astype(np.uint32), words.bounds)
    ]


def _partition_seeds(
    seed_words: int,
    stripe_bits: int,
    number: int,
    n_passes: int,
    n_parts: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash-partition the seeds of pass ``number``, deduplicating per stripe so that frequent seeds don't cause skew.

    Duplicates are linked to the first occurrence in their stripe and sent to a separate partition with a negative id.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for stripe, docs in groupby(
        rows, key=lambda row: row["doc"] >> stripe_bits << stripe_bits
    ):
        blocks = [
            _hash_seeds(block, seed_words, number, n_passes)
            for block in batched(docs, _HASHED_AT_ONCE)
        ]
        hashes, positions = map(np.concatenate, zip(*blocks))
        origins = _min_per_key(hashes, positions)
        is_first = origins == positions
        links = np.rec.fromarrays(
            [positions[~is_first] - stripe, origins[~is_first]], _LINK
        )
        yield _build_partition_batch(
            np.full(len(links), ~stripe), np.full(len(links), stripe), links
        )

        hashes = hashes[is_first]
        positions = positions[is_first]
        partition_ids = ((hashes >> 32) * np.uint64(n_parts) >> 32).astype(
            np.min_scalar_type(n_parts)
        )
        order = np.argsort(partition_ids, kind="stable")
        seeds = np.rec.fromarrays(
            [hashes[order], hashes[order] >> 32, positions[order] - stripe], _SEED
        )
        yield _build_partition_batch(
            partition_ids[order].astype(np.int64), np.full(len(seeds), stripe), seeds
        )


def _hash_seeds(
    docs: tuple[dict, ...], seed_words: int, number: int, n_passes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and positions of the seeds in ``docs`` that are assigned to pass ``number``.

    The assignment depends only on a seed's first and last word, so other passes can skip hashing it.
    """
    packed = list(map(itemgetter("words"), docs))
    doc_starts = np.array([doc["doc"] for doc in docs])
    words = np.frombuffer(b"".join(packed), np.uint32)
    bounds = sizes_to_offsets(list(map(len, packed))) // WORD_BYTES
    last_words = words[seed_words - 1 :]
    is_seed = np.zeros(len(last_words), bool)
    for doc, start, end in zip(docs, bounds.tolist(), bounds[1:].tolist()):
        is_seed[start : max(end - seed_words + 1, 0)][
            doc.get("places", slice(None))
        ] = True
    pass_indices = (
        (words[: len(last_words)] * GOLDEN_RATIO_32 + last_words) >> 16
    ) * n_passes >> 16
    seed_starts = np.flatnonzero(is_seed & (pass_indices == number))
    hashes = words.take(seed_starts).astype(np.uint64)
    for offset in range(1, seed_words):
        hashes = (hashes ^ hashes >> 32) * GOLDEN_RATIO_64 + words[offset:].take(
            seed_starts
        )
    return mix64(hashes), seed_starts + np.repeat(
        doc_starts - bounds[:-1], np.diff(np.searchsorted(seed_starts, bounds))
    )


def _link_to_first_occurrences(pieces: pa.Table) -> pa.Table:
    """Link each repeated seed in a partition to its first occurrence."""
    if pieces["part"][0].as_py() < 0:
        return pieces
    packed = pieces["packed"].to_pylist()
    seeds = np.frombuffer(b"".join(packed), _SEED)
    stripes = np.repeat(
        pieces["stripe"].to_numpy(),
        [len(buffer) // _SEED.itemsize for buffer in packed],
    )
    positions = stripes + seeds["offset"]
    origins = _min_per_key(
        seeds["high"].astype(np.int64) << 32 | seeds["low"], positions
    )
    duplicate_indices = np.flatnonzero(origins < positions)
    links = np.rec.fromarrays(
        [seeds["offset"][duplicate_indices], origins[duplicate_indices]], _LINK
    )
    return pa.table(
        _build_partition_batch(
            np.zeros(len(links), np.int64), stripes[duplicate_indices], links
        )
    )


def _merge_links(pieces: pa.Table, docs: pa.Table) -> pa.Table:
    """Merge a stripe's links into bitmask-encoded match rows."""
    links = np.frombuffer(b"".join(pieces["packed"].to_pylist()), _LINK)
    order = np.argsort(links["offset"])
    docs = docs.sort_by("doc")
    positions = links["offset"][order] + np.int64(docs["stripe"][0].as_py())
    origins = links["origin"][order]
    # The first occurrence in the stripe may itself be linked to an earlier one.
    origin_indices = np.searchsorted(positions, origins)
    origins = np.where(
        positions[origin_indices] == origins, origins[origin_indices], origins
    )
    starts = docs["doc"].to_numpy()
    first_of_id = docs["first_of_id"].to_numpy()
    doc_indices, chunks, offsets, masks = pack_matches(
        positions, origins, np.searchsorted(starts, positions, "right") - 1
    )
    return pa.table(
        [
            starts[doc_indices],
            first_of_id[doc_indices],
            chunks,
            offsets - starts[doc_indices],
            masks,
        ],
        schema=_MATCH,
    )


def _min_per_key(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return, for each element, the minimum value among elements with the same key.

    Most keys are unique. A plain sort of their low bits and indices, much faster than ``argsort``, filters those out.
    """
    n_bits = len(keys).bit_length()
    matches_prev = np.zeros(len(keys) + 1, bool)
    indexed_keys = keys << n_bits | np.arange(len(keys), dtype=keys.dtype)
    indexed_keys.sort()
    matches_prev[1:-1] = (indexed_keys[1:] ^ indexed_keys[:-1]) >> n_bits == 0
    candidates = indexed_keys[matches_prev[1:] | matches_prev[:-1]].view(np.int64) & (
        2**n_bits - 1
    )
    order = candidates[np.argsort(keys[candidates])]
    min_values = values.copy()
    bounds = run_bounds(keys[order])
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], bounds[:-1]), np.diff(bounds)
    )
    return min_values


def _build_partition_batch(
    parts: np.ndarray, stripes: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Pack each run of records with the same partition and stripe into one row. Only one of the two keys may vary."""
    bounds = run_bounds(parts + stripes)
    packed = [
        run.tobytes()
        for run in split(np.asarray(records).view(np.uint8), bounds * records.itemsize)
    ]
    return pa.record_batch(
        [parts[bounds[:-1]], stripes[bounds[:-1]], packed], schema=_PIECE
    )
