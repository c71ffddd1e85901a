"""Cluster near-duplicate documents using circulant MinHash LSH and exact Jaccard similarity.

No step materializes all pairs in a bucket, and no task holds more than two blocks of texts:

1. Documents with identical shingle sets are deduplicated into one ``node``.
2. A node is pruned from hot buckets (``is_busy``), such as those caused by a page template, if too many
   of its shingles are unique among hot-bucket nodes for it to reach the similarity threshold.
3. Nodes in shared buckets form candidate groups (``crowd``), keyed by the smallest node in any of their
   buckets. Each group is split into blocks (``cell``) of bounded size; most fit in a single block.
4. In a multi-block group, every node is first compared with the most central node. The matches form the
   group's *core*; they are already connected, so they need not be compared with each other.
5. All other nodes that share a bucket are compared in a block pair (``tile``), which checks their full
   shingle sets and returns only the edges needed to connect similar nodes.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tiffin.llm.components import connected_components
from tiffin.llm.corpus import (
    join_doc_results,
    doc_id,
    doc_key,
    unique_column_name,
    sanitized_text,
)
from tiffin.llm.minhash import CirculantMinHash, link_similar, build_shingle_sets
from tiffin.llm.workers import map_texts, text_blocks
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.skew import salted_hash_join, salted_join
from tiffin.sources.scratch import Scratch

# Per-document overhead added to the text size. It caps the number of documents in a block.
_BYTES_PER_DOCUMENT = 8192


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_similarity: float = 0.8,
    *,
    band_size: int = 6,
    miss_probability: float = 1e-6,
    cell_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and the key ``doc`` for each input row.

    Two documents match if the Jaccard similarity of their word shingle sets is at least
    ``min_similarity``. ``component_id`` is the smallest id in the connected component of matches, and
    that document is marked ``kept``. The number of bands is chosen so that a match exactly at the
    threshold is missed with probability at most ``miss_probability``; there are no false positives.
    ``cell_bytes`` only affects how work is partitioned.

    A null, empty or blank text has no shingles and never matches. A row with a null id never matches
    either; it is kept, with a null component. Rows that share an id are treated as one document with
    the matches of all its texts. Other columns are ignored.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("the similarity must be above 0 and at most 1")
    spark = docs.sparkSession
    minhash = CirculantMinHash.for_similarity(
        min_similarity, band_size, miss_probability
    )
    similarity = Fraction(min_similarity).limit_denominator(10**6)

    with Scratch(spark) as scratch:
        sketches = scratch.keep(_compute_sketches(docs, shingle_words, minhash))
        nodes = scratch.keep(_deduplicate_by_fingerprint(sketches))
        duplicated_nodes = nodes.filter("doc_id < last_id").select(
            "fingerprint", "doc_id"
        )
        doc_fingerprints = sketches.selectExpr("fingerprint", "doc.doc_id AS linked_id")
        exact_edges = salted_hash_join(
            doc_fingerprints, duplicated_nodes, "fingerprint", spread_by="linked_id"
        )

        members = _find_shared_buckets(nodes, cell_bytes, scratch)
        candidates = scratch.keep(_build_candidates(members))
        texts = scratch.keep(
            docs.select(xxhash64(doc_key()).alias("node"), doc_id(), sanitized_text())
            .join(broadcast_if_small(candidates.select("node")), "node", "left_semi")
            .distinct()
        )
        if not (hot_nodes := candidates.filter("smallest_rival IS NOT NULL")).isEmpty():
            prunable = scratch.keep(
                _find_prunable_nodes(
                    hot_nodes, texts, shingle_words, similarity
                ).withColumn("is_busy", lit(True))
            )
            members = members.join(
                broadcast_if_small(prunable), ["node", "is_busy"], "left_anti"
            )
            candidates = scratch.keep(_build_candidates(members))

        verify = partial(_verify, texts, shingle_words, similarity)
        edges = _verify_candidate_links(
            members, candidates, verify, cell_bytes, scratch
        )
        roots = connected_components(
            edges.unionByName(exact_edges.drop("fingerprint")), scratch
        )

        component = coalesce("root", "doc_id")
        return Scratch(spark).keep(
            sketches.select("doc.doc_id", "n_shingles", "doc")
            .join(
                broadcast_if_small(roots.withColumnRenamed("node", "doc_id")),
                "doc_id",
                "left",
            )
            .withColumns(
                {"component_id": component, "kept": component.eqNullSafe(col("doc_id"))}
            )
            .select("doc_id", "n_shingles", "component_id", "kept", "doc")
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, min_similarity: float = 0.8
) -> DataFrame:
    """Return the rows that ``find_near_duplicates`` keeps, with all columns, deduplicated by id and text."""
    n_kept_col = unique_column_name(docs, "_n_kept")
    key_col = unique_column_name(docs, "_key")
    results_by_doc = find_near_duplicates(docs, shingle_words, min_similarity).groupBy(
        "doc"
    )
    duplicates = Scratch(docs.sparkSession).keep(
        results_by_doc.agg(count_if("kept").alias(n_kept_col)).filter(
            f"{n_kept_col} != 1"
        )
    )

    unique_rows = (
        join_doc_results(docs, duplicates).filter(isnull(n_kept_col)).drop(n_kept_col)
    )
    deduped_rows = (
        join_doc_results(docs, duplicates)
        .filter(col(n_kept_col) > 1)
        .withColumn(key_col, doc_key())
        .dropDuplicates([key_col])
    )
    return unique_rows.union(deduped_rows.drop(n_kept_col, key_col))


def _compute_sketches(
    docs: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    """Compute each row's ``doc``, ``n_shingles``, ``weight``, ``buckets`` and shingle set ``fingerprint``.

    The fingerprint is null for rows that cannot match because they have no shingles or no id.
    """

    def sketch_batch(texts: list[bytes]) -> Iterator[tuple]:
        shingle_sets = build_shingle_sets(texts, shingle_words)
        for text, shingles, buckets in zip(
            texts, shingle_sets, minhash.buckets(shingle_sets)
        ):
            yield len(shingles), len(
                text
            ) + _BYTES_PER_DOCUMENT, xxhash.xxh3_128_digest(shingles), buckets

    schema = (
        "n_shingles bigint, weight bigint, fingerprint binary, buckets array<bigint>"
    )
    return (
        docs.select(
            doc_key(),
            map_texts(docs.sparkSession, sketch_batch, schema).alias("sketch"),
        )
        .select("doc", "sketch.*")
        .withColumn(
            "fingerprint",
            expr("IF(n_shingles > 0 AND doc.doc_id IS NOT NULL, fingerprint, NULL)"),
        )
    )


def _deduplicate_by_fingerprint(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per fingerprint: the document with the smallest id, plus the largest id as ``last_id``."""
    representative = F.min(
        struct(
            "doc.doc_id",
            xxhash64("doc").alias("node"),
            "n_shingles",
            "weight",
            "buckets",
        )
    )
    return (
        sketches.filter("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(representative.alias("first"), F.max("doc.doc_id").alias("last_id"))
        .select("fingerprint", "first.*", "last_id")
    )


def _find_shared_buckets(
    nodes: DataFrame, cell_bytes: int, scratch: Scratch
) -> DataFrame:
    """Return the members of multi-node buckets. ``is_busy`` flags hot buckets, which exceed ``cell_bytes``."""
    node_buckets = nodes.select(
        "node", "n_shingles", "weight", explode("buckets").alias("bucket")
    )
    bucket_stats = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"),
        count("*").alias("n_nodes"),
        F.min("n_shingles").alias("smallest"),
        (F.sum("weight") > cell_bytes).alias("is_busy"),
    )
    return scratch.keep(
        salted_join(
            node_buckets,
            scratch.keep(bucket_stats.filter("n_nodes > 1")),
            "bucket",
            spread_by="node",
        )
    )


def _build_candidates(members: DataFrame) -> DataFrame:
    """Return one row per node. ``smallest_rival`` is the minimum shingle count in its hot buckets, if any."""
    return members.groupBy("node", "n_shingles", "weight").agg(
        F.min("leader").alias("crowd"),
        F.sum("n_nodes").alias("centrality"),
        F.min(when(col("is_busy"), col("smallest"))).alias("smallest_rival"),
    )


def _find_prunable_nodes(
    hot_nodes: DataFrame, texts: DataFrame, shingle_words: int, similarity: Fraction
) -> DataFrame:
    """Return the hot-bucket nodes whose upper bound on Jaccard similarity is below the threshold.

    The bound assumes that the smallest set in a node's hot buckets contains every shingle that the node
    shares with any other hot-bucket node.
    """

    def compute_shingles(batch: list[bytes]) -> Iterator[np.ndarray]:
        return (
            shingles.view(np.int64)
            for shingles in build_shingle_sets(batch, shingle_words)
        )

    shingle = explode(
        map_texts(hot_nodes.sparkSession, compute_shingles, "array<bigint>")
    ).alias("shingle")
    node_shingles = texts.join(
        broadcast_if_small(hot_nodes.select("node")), "node", "left_semi"
    ).select("node", shingle)
    shingle_counts = node_shingles.groupBy("shingle").agg(
        F.min("node").alias("node"), count("*").alias("n_holders")
    )
    unshared_counts = (
        shingle_counts.filter("n_holders = 1")
        .groupBy("node")
        .agg(count("*").alias("n_unshared"))
    )

    max_intersection = col("n_shingles") - col("n_unshared")
    union_size = col("n_unshared") + greatest("smallest_rival", max_intersection)
    is_below_threshold = (
        max_intersection * similarity.denominator < union_size * similarity.numerator
    )
    return (
        hot_nodes.join(unshared_counts, "node")
        .filter(is_below_threshold)
        .select("node")
    )


def _verify_candidate_links(
    members: DataFrame,
    candidates: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    cell_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return edges (``doc_id``, ``linked_id``) that connect all similar nodes sharing a bucket."""
    n_blocks = least(ceil(F.sum("weight") / cell_bytes), count("*")).alias("n_cells")

    groups = candidates.groupBy("crowd").agg(
        n_blocks, F.max(struct("centrality", "node")).node.alias("centre")
    )
    large_group_nodes = salted_join(
        candidates, groups.filter("n_cells > 1"), "crowd", spread_by="node"
    )
    own_block = array(pmod("node", "n_cells"))
    all_blocks = expr("sequence(0, n_cells - 1)")
    assignments = large_group_nodes.withColumn(
        "cell", explode(when(expr("node = centre"), all_blocks).otherwise(own_block))
    )
    assignments = assignments.selectExpr(
        "node", "xxhash64(crowd, cell) AS tile", "node = centre AS is_left"
    )
    core_edges = scratch.keep(
        verify(assignments.withColumn("is_right", ~col("is_left")))
    )

    core_nodes = broadcast_if_small(
        core_edges.select("node", lit(True).alias("is_core")).distinct()
    )
    with_subgroup = candidates.join(core_nodes, "node", "left").withColumn(
        "side", xxhash64("crowd", isnull("is_core"))
    )
    with_block_count = salted_join(
        with_subgroup,
        with_subgroup.groupBy("side").agg(n_blocks),
        "side",
        spread_by="node",
    )
    node_subgroups = broadcast_if_small(
        scratch.keep(with_block_count.select("node", "side", "is_core", "n_cells"))
    )
    edges = verify(
        _assign_comparison_cells(
            members.select("bucket", "node").join(node_subgroups, "node")
        )
    )
    return edges.unionByName(core_edges).select("doc_id", "linked_id")


def _assign_comparison_cells(members: DataFrame) -> DataFrame:
    """Pair each node with every block of the subgroups that it shares a bucket with.

    A subgroup (``side``) holds either the core or the non-core nodes of a candidate group.
    """
    bucket_subgroups = members.selectExpr(
        "bucket", "side AS other_side", "n_cells AS other_cells"
    ).distinct()
    return (
        salted_join(members, bucket_subgroups, "bucket", spread_by="node")
        .filter("is_core IS NULL OR side != other_side")
        .selectExpr(
            "node",
            "xxhash64(side, pmod(node, n_cells)) AS own",
            "other_side",
            "other_cells",
        )
        .distinct()
        .selectExpr(
            "node",
            "own",
            "other_side",
            "explode(sequence(0, other_cells - 1)) AS other_cell",
        )
        .withColumn("other", xxhash64("other_side", "other_cell"))
        .selectExpr(
            "node",
            "xxhash64(least(own, other), greatest(own, other)) AS tile",
            "own <= other AS is_left",
            "own >= other AS is_right",
        )
    )


def _verify(
    texts: DataFrame, shingle_words: int, similarity: Fraction, seats: DataFrame
) -> DataFrame:
    """Compare the left and right nodes that ``seats`` assigns to each block pair.

    Each matched node gets an edge to the smallest id in its connected component within that pair.
    """

    def find_edges(block_pair: pa.Table) -> pa.Table:
        shingle_sets = [
            shingles
            for batch in text_blocks(block_pair["text"])
            for shingles in build_shingle_sets(batch, shingle_words)
        ]
        labels = link_similar(
            shingle_sets,
            np.flatnonzero(block_pair["is_left"]),
            np.flatnonzero(block_pair["is_right"]),
            similarity,
        )
        ids = block_pair["doc_id"].to_numpy()
        min_ids = ids.copy()
        np.minimum.at(min_ids, labels, ids)
        is_matched = np.bincount(labels)[labels] > 1
        return pa.table(
            {"node": block_pair["node"], "doc_id": ids, "linked_id": min_ids[labels]}
        ).filter(is_matched)

    return (
        seats.join(texts, "node")
        .groupBy("tile")
        .applyInArrow(find_edges, "node bigint, doc_id bigint, linked_id bigint")
    )
