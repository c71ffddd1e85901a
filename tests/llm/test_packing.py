"""Test bin packing against exhaustive search and per-item best fit, and round-trip tokens through sequences."""

from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.test_token_files import plain_ids
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tiffin.llm.bin_packing import best_fit_decreasing, fix_dominant_bins, pack
from tiffin.llm.packing import assemble_sequences, chunk_documents, pack_chunks

CAPACITY = 20
SIZES = st.lists(st.integers(1, CAPACITY) | st.integers(4, 11), max_size=9)


@cache
def fewest_bins(items):
    if not items:
        return 0
    first, others = items[0], Counter(items[1:])
    subsets = {
        subset for n in range(len(items)) for subset in combinations(items[1:], n)
    }
    remainders = (
        others - Counter(subset)
        for subset in subsets
        if first + sum(subset) <= CAPACITY
    )
    return 1 + min(
        fewest_bins(tuple(sorted(remaining.elements()))) for remaining in remainders
    )


@settings(deadline=None, max_examples=500)
@given(SIZES)
def test_fixed_bins_belong_to_an_optimal_packing(sizes):
    fixed_bins, remaining = fix_dominant_bins(Counter(sizes), CAPACITY)
    n_fixed = sum(bins.count for bins in fixed_bins)
    assert n_fixed + fewest_bins(
        tuple(sorted(Counter(remaining).elements()))
    ) == fewest_bins(tuple(sorted(sizes)))


def test_reduction_fixes_bins_of_one_to_three_items():
    fixed_bins, remaining = fix_dominant_bins(
        {95: 10**12, 60: 3, 38: 3, 35: 1, 33: 1, 31: 1}, 100
    )
    contents = [(bins.count, [size for size, _ in bins.content]) for bins in fixed_bins]
    assert (contents, remaining) == (
        [(10**12, [95]), (3, [60, 38]), (1, [35, 33, 31])],
        {},
    )


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, CAPACITY), st.integers(1, 25)))
def test_histogram_best_fit_matches_per_item_best_fit(histogram):
    free_capacities = []
    for size in sorted(Counter(histogram).elements(), reverse=True):
        best_capacity = min(
            (capacity for capacity in free_capacities if capacity >= size),
            default=CAPACITY,
        )
        if best_capacity < CAPACITY:
            free_capacities.remove(best_capacity)
        free_capacities.append(best_capacity - size)
    plan = best_fit_decreasing(histogram, CAPACITY)
    assert sorted(bins.room for bins in plan for _ in range(bins.count)) == sorted(
        free_capacities
    )

    packed_counts = Counter()
    for bins in pack(histogram, CAPACITY):
        assert (
            sum(size * n_per_bin for size, n_per_bin in bins.content)
            == CAPACITY - bins.room
            <= CAPACITY
        )
        for size, n_per_bin in bins.content:
            packed_counts[size] += n_per_bin * bins.count
    assert packed_counts == histogram


def test_sequences_contain_every_token_exactly_once(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (8, "a" + " a" * 254),
        (9, "a" + " a" * 255),
        *((10 + n, generate_text(n, n)) for n in range(150)),
    ]
    chunks_df = chunk_documents(
        with_conflicting_columns(create_documents_df(spark, rows)), 256, end_id=2
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS rank", "2 AS row", "3 AS offset"), 256
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }

    expected = []
    for doc_id, text, *_ in rows:
        ids = plain_ids(text)
        boundaries = sorted({0, *range(len(ids), 0, -256)})
        expected += [
            (doc_id, n, a, b - a, ids[a:b], 1, 2)
            for n, (a, b) in enumerate(zip(boundaries, boundaries[1:]))
        ]
    actual = [
        (
            *row[:4],
            sequences[row.sequence_id][row.offset :][: row.length].tolist(),
            row.rank,
            row.row,
        )
        for row in packed_df.collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)

    n_tokens = sum(chunk[3] for chunk in expected)
    assert (
        sum(map(len, sequences.values())) == n_tokens
        and max(map(len, sequences.values())) == 256
    )
    baseline_plan = best_fit_decreasing(Counter(chunk[3] for chunk in expected), 256)
    assert sorted(sequences) == list(range(len(sequences))) and len(sequences) <= sum(
        bins.count for bins in baseline_plan
    )


def test_chunk_assignments_do_not_depend_on_partitioning(spark, as_if_large):
    chunks_df = spark.range(3_000).selectExpr(
        "id % 2000 AS doc_id", "IF(id % 3 = 0, 7, 1 + id * id % 50) AS length"
    )
    first, second = (
        sort_rows(pack_chunks(chunks_df.repartition(n), 50).collect()) for n in (1, 5)
    )
    assert first == second and len({row[2:] for row in first}) == 3_000


def test_empty_input(spark):
    assert pack_chunks(
        chunk_documents(create_documents_df(spark, []), 8, end_id=2), 8
    ).isEmpty()


@pytest.mark.parametrize("length", ["0", "9", "int(NULL)"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_chunks(spark.sql(f"SELECT {length} AS length"), 8)
