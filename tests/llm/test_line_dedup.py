"""Test line deduplication against an in-memory, brute-force implementation."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    ascii_lower,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tiffin.llm.bloom import build_duplicate_filter
from tiffin.llm.line_dedup import drop_repeated_lines, find_candidate_duplicate_lines

SHARED_LINES = [generate_text(f"shared {n}", 10) for n in range(30)] + [
    "é" * 39,
    "é" * 40,
    "É" * 40,
    "\xa0" + "é" * 40,
    "",
    "short",
]


def brute_force_line_dedup(rows, min_chars, min_docs, choose):
    def normalize(line):
        return ascii_lower(line.strip(" \t\n\x0b\x0c\r"))

    doc_ids_by_line = defaultdict(set)
    for doc_id, text, *_ in rows:
        for line in (text or "").split("\n"):
            doc_ids_by_line[normalize(line)].add(doc_id)
    canonical_ids = {
        k: choose(ids - {None})
        for k, ids in doc_ids_by_line.items()
        if len(k) >= min_chars and len(ids) >= min_docs
    }
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line in lines
            if canonical_ids.get(normalize(line), doc_id) == doc_id
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )


def make_rows_with_shared_lines():
    rng = random.Random(0)

    def make_line():
        shared_line = rng.choice([str, str, str.title])(rng.choice(SHARED_LINES))
        return rng.choice(
            [
                generate_text(rng.random(), 9),
                rng.choice(["", " \t"]) + shared_line + rng.choice(["", "\r"]),
            ]
        )

    doc_ids = [*range(10, 80), None, None, 10, 11]
    rows = [
        (doc_id, "\n".join(make_line() for _ in range(rng.randint(1, 12))))
        for doc_id in doc_ids
    ]
    return [
        *EDGE_CASE_ROWS,
        *rows,
        *rows[:5],
        (44, "\n".join([SHARED_LINES[0]] * 20_000)),
    ]


@pytest.mark.parametrize(
    "keep, choose, bound",
    [("first", min, 2**20), ("last", max, 2**20), ("last", max, 2)],
)
def test_matches_brute_force_regardless_of_broadcast_limits(
    spark, as_if_large, keep, choose, bound
):
    rows = make_rows_with_shared_lines()
    docs = texts.with_conflicting_columns(create_documents_df(spark, rows))
    result_df = drop_repeated_lines(
        docs, 40, 5, keep, max_filter_bytes=bound, max_broadcast_lines=bound
    )
    expected = sort_rows(brute_force_line_dedup(rows, 40, 5, choose))
    assert (
        sort_rows(result_df.select("doc_id", "text", "n_lines", "n_dropped").collect())
        == expected
    )
    assert sum(row[-1] > 0 for row in expected) > 30
    texts.assert_other_columns_preserved(result_df, "n_lines")


def test_merged_bloom_filters_detect_duplicates_within_and_across_partitions(spark):
    hashes_expr = "array(id, IF(id < 10, id, id + 100000), IF(id < 4990, id + 200000, id - 4980)) AS hashes"
    hashes_df = spark.range(5_000, numPartitions=7).selectExpr(hashes_expr)
    duplicate_filter = build_duplicate_filter(
        hashes_df,
        lambda batch: batch["hashes"].flatten().to_numpy().view("u8"),
        n_bytes=200_000,
    )
    is_candidate = duplicate_filter.may_hold(np.arange(5_000, dtype=np.uint64))
    assert is_candidate[:20].all() and is_candidate[20:].sum() < 5


def test_few_unique_lines_are_shuffled(spark):
    rows = [
        (n, f"{generate_text(n, 12)}\n{SHARED_LINES[0] if n < 3 else ''}")
        for n in range(2_000)
    ]
    assert (
        3
        <= find_candidate_duplicate_lines(
            create_documents_df(spark, rows), 20, filter_bytes=8_000
        ).count()
        < 15
    )


def test_empty_input(spark):
    assert drop_repeated_lines(create_documents_df(spark, [])).isEmpty()
