"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
    split_words,
)
from tiffin.llm import near_dedup
from tiffin.llm.components import connected_components
from tiffin.llm.minhash import (
    DIMENSION,
    CirculantMinHash,
    permutation,
    build_shingle_sets,
)
from tiffin.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from tiffin.sources.scratch import Scratch


def brute_force_components(edges):
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_near_dedup(rows, shingle_size, threshold_pct):
    def get_shingles(text):
        words = split_words(ascii_lower(text))
        return {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }

    shingle_sets = [(row[0], get_shingles(row[1])) for row in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = brute_force_components(
        (i, j)
        for (i, a), (j, b) in combinations(candidates, 2)
        if 100 * len(a & b) >= threshold_pct * (len(a) + len(b) - len(a & b))
    )
    return [
        (i, len(shingles), roots.get(i, i), roots.get(i, i) == i)
        for i, shingles in shingle_sets
    ]


def make_near_duplicate_rows():
    variants = [
        apply_random_edits(generate_text("family", 120), n, 1 + n % 6)
        for n in range(150)
    ]
    edit_chain = [generate_text("drift", 100)]
    for step in range(25):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 2))
    distinct_words = [f"w{n}" for n in range(22)]
    boundary_texts = [
        " ".join(distinct_words),
        " ".join(distinct_words[:19]),
        " ".join(distinct_words[4:]),
    ]
    short_texts = ["Ab cd", "aB\tcd ", "cd ab", "É", "é", "a a a", "a a a a a", "a a"]
    unrelated = [generate_text(n, 40) for n in range(50)]
    all_texts = [
        *variants,
        *edit_chain,
        *boundary_texts,
        *short_texts,
        *unrelated,
        *[unrelated[0]] * 100,
        LONG_TEXT + " end",
    ]
    random.Random(0).shuffle(all_texts)
    return [
        *EDGE_CASE_ROWS,
        *enumerate(all_texts, 10),
        (None, unrelated[0]),
        (9_000, generate_text("two texts", 60, "south")),
    ]


@pytest.mark.parametrize(
    "size, percent, cell_bytes", [(3, 85, 100_000), (5, 80, 4 * 2**20)]
)
def test_groups_match_connected_components_of_similar_pairs(
    spark, as_if_large, size, percent, cell_bytes
):
    rows = make_near_duplicate_rows()
    docs = texts.with_conflicting_columns(create_documents_df(spark, rows))
    result_df = find_near_duplicates(
        docs, size, percent / 100, cell_bytes=cell_bytes
    ).drop("doc")
    assert sort_rows(result_df.collect()) == sort_rows(
        brute_force_near_dedup(rows, size, percent)
    )


def test_skips_verification_of_pages_sharing_only_a_template(spark, monkeypatch):
    def make_page(page_id, n_words):
        return " ".join(
            [
                generate_text("template", 180),
                *(f"page{page_id}word{n}" for n in range(n_words)),
            ]
        )

    def verify_spy(texts, shingle_words, similarity, candidates_df):
        candidate_counts.append(candidates_df.count())
        return original_verify(texts, shingle_words, similarity, candidates_df)

    candidate_counts = []
    original_verify = near_dedup._verify
    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    rows = [
        *((n, make_page(n, 20)) for n in range(400)),
        (400, make_page(7, 25)),
        (401, make_page(401, 14)),
        (402, make_page(402, 17)),
    ]
    actual = (
        find_near_duplicates(
            create_documents_df(spark, rows), 3, 0.85, cell_bytes=100_000
        )
        .drop("doc")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(brute_force_near_dedup(rows, 3, 85))
    assert {row.doc_id for row in actual if not row.kept} == {400, 402} and sum(
        candidate_counts
    ) < 20


def test_keeps_one_row_per_group(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, generate_text("twice", 60) + " end"),
        (8, generate_text("twice", 60) + " end"),
    ]
    deduplicated_df = drop_near_duplicates(
        texts.with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert sort_rows(
        deduplicated_df.select(texts.DOCUMENT_SCHEMA.names).collect()
    ) == sort_rows(set(EDGE_CASE_ROWS))
    texts.assert_other_columns_preserved(deduplicated_df)


def test_minhash_uses_circulant_shifts_and_estimates_jaccard_similarity():
    minhash = CirculantMinHash(n_bands=100, band_size=6)
    a, b = build_shingle_sets(
        [
            generate_text(1, 3_000).encode(),
            apply_random_edits(generate_text(1, 3_000), 0, 200).encode(),
        ],
        3,
    )
    permuted = permutation(0)[a % DIMENSION]
    for shift in (0, 1, 599):
        assert (
            minhash.signature(a)[shift]
            == np.roll(permutation(1), -shift)[permuted].min()
        )
    similarity = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert (minhash.signature(a) == minhash.signature(b)).mean() == pytest.approx(
        similarity, abs=0.06
    )


def test_connected_components_of_long_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(300), 300)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(500, 600)),
        (700, 700),
        (-5, 800),
        (800, -5),
    ]
    with Scratch(spark) as scratch:
        actual = dict(
            connected_components(
                spark.createDataFrame(edges, "a long, b long"), scratch
            ).collect()
        )
    assert actual == {
        node: root
        for node, root in brute_force_components(edges).items()
        if node != root
    }


def test_empty_input(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()
