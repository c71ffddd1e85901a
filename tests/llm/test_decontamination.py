"""Test q-gram search against brute-force edit distance, and detection of injected benchmark contamination."""

import random

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
)
from tiffin.llm import qgrams
from tiffin.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contaminated,
)
from tiffin.llm.qgrams import PassageIndex

BENCHMARK_ITEMS = [(n, generate_text(f"item {n}", 10 + 8 * n)) for n in range(6)]
EDGE_CASE_ITEMS = [
    (6, None),
    (7, ""),
    (8, "ka ri"),
    (None, generate_text("nameless", 12)),
    BENCHMARK_ITEMS[0],
    (9, BENCHMARK_ITEMS[0][1]),
]


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (passage_char != text_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def add_typos(chars, rng, n_typos, alphabet):
    chars = list(chars)
    for _ in range(n_typos):
        pos = rng.randrange(len(chars))
        chars[pos : pos + 1] = rng.choice(
            [[], [rng.choice(alphabet)], [chars[pos], rng.choice(alphabet)]]
        )
    return chars


def create_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("seed", range(12))
def test_qgram_search_finds_all_matches_within_edit_budget(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_MAX_HITS_AT_ONCE", 100 if seed % 2 else 10**6)
    rng = random.Random(seed)
    alphabet = range(1, 3 + seed % 3 * 4)
    passages = [rng.choices(alphabet, k=rng.randint(12, 40)) for _ in range(5)]

    def make_noise():
        return rng.choices(alphabet, k=rng.choice([0, 0, 30]))

    samples = [
        [],
        *(
            make_noise()
            + add_typos(rng.choice(passages), rng, n % 8, alphabet)
            + make_noise()
            for n in range(40)
        ),
    ]
    index = PassageIndex(
        [np.array(passage, np.uint32) for passage in passages],
        q=4,
        max_error=0.15 + seed // 6 / 4,
    )
    distances = [
        {n: min_edit_distance(passage, text) for n, passage in enumerate(passages)}
        for text in samples
    ]
    expected = [
        {n: edits for n, edits in row.items() if edits <= index.budgets[n]}
        for row in distances
    ]
    assert index.search([np.array(text, np.uint32) for text in samples]) == expected
    assert sum(map(len, expected)) > 10


def make_contaminated_rows():
    def embed_in_text(quote):
        return f"{generate_text(quote, 30)} {quote} {generate_text(quote[::-1], 30)}"

    return [
        (10, embed_in_text(BENCHMARK_ITEMS[0][1])),
        (10, embed_in_text(BENCHMARK_ITEMS[0][1])),
        (11, embed_in_text(BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n"))),
        (
            12,
            embed_in_text(
                "".join(add_typos(BENCHMARK_ITEMS[2][1], random.Random(0), 9, "xyz"))
            ),
        ),
        (13, embed_in_text(BENCHMARK_ITEMS[5][1][60:220])),
        (14, f"{LONG_TEXT} {BENCHMARK_ITEMS[3][1]}"),
        (None, BENCHMARK_ITEMS[4][1]),
        (5, embed_in_text(generate_text("nameless", 12))),
    ]


CLEAN_ROWS = [
    *EDGE_CASE_ROWS,
    (20, BENCHMARK_ITEMS[5][1][:70]),
    (21, BENCHMARK_ITEMS[5][1][70:140]),
    (22, " ".join(BENCHMARK_ITEMS[5][1].split()[::-1])),
]


@pytest.mark.parametrize("block_passages", [12, 20_000])
def test_finds_contamination_without_false_positives(
    spark, as_if_large, block_passages
):
    docs = create_documents_df(spark, CLEAN_ROWS + make_contaminated_rows())
    benchmark_df = texts.with_conflicting_columns(
        create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    matches_df = find_contamination(
        docs, benchmark_df, block_passages=block_passages
    ).selectExpr("doc.doc_id", "item_id", "n_edits > 0")
    expected_pairs = [
        (10, 0),
        (10, 9),
        (11, 1),
        (12, 2),
        (13, 5),
        (14, 3),
        (None, 4),
        (5, None),
    ]
    assert sort_rows(matches_df.collect()) == sort_rows(
        (*pair, pair[0] == 12) for pair in expected_pairs
    )


def test_flags_and_drops_rows_by_text_not_doc_id(spark):
    docs = texts.with_conflicting_columns(
        create_documents_df(spark, CLEAN_ROWS + make_contaminated_rows())
    )
    flagged_df = flag_contaminated(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    expected = [(*row[:2], False, 0) for row in CLEAN_ROWS] + [
        (*row, True, 1 + (row[0] == 10)) for row in make_contaminated_rows()
    ]
    assert sort_rows(
        flagged_df.select("doc_id", "text", "contaminated", "n_items").collect()
    ) == sort_rows(expected)
    texts.assert_other_columns_preserved(flagged_df, "n_items")

    clean_df = drop_contaminated(
        docs, create_benchmark_df(spark, BENCHMARK_ITEMS + EDGE_CASE_ITEMS)
    )
    assert clean_df.columns == docs.columns
    assert sort_rows(clean_df.select("doc_id", "text").collect()) == sort_rows(
        row[:2] for row in CLEAN_ROWS
    )


def test_empty_documents_or_benchmark(spark):
    assert flag_contaminated(
        create_documents_df(spark, []), create_benchmark_df(spark, BENCHMARK_ITEMS)
    ).isEmpty()
    assert drop_contaminated(
        create_documents_df(spark, BENCHMARK_ITEMS), create_benchmark_df(spark, [])
    ).count() == len(BENCHMARK_ITEMS)


def test_finds_quotes_at_any_offset_in_benchmark_item(spark):
    # The benchmark item and its typos are synthetic test data.
    item = "".join(random.Random(0).choices("abcdefghijklmnop", k=333))
    rows, expected = [], []
    for start in range(len(item) - 99):
        quote = item[start : start + 100]
        mistyped = "".join(
            "z" if pos % 10 == 5 else char for pos, char in enumerate(quote)
        )
        for text, n_edits in [
            (quote, 0),
            (mistyped, 10),
            (f"z{mistyped[1:]}", None),
            (quote[:89], None),
        ]:
            expected.append((len(rows), n_edits))
            rows.append((len(rows), f"{'x' * 40}{text}{'y' * 40}"))
    flagged_df = flag_contaminated(
        create_documents_df(spark, rows), create_benchmark_df(spark, [(0, item)])
    )
    assert sort_rows(flagged_df.select("doc_id", "n_edits").collect()) == sort_rows(
        expected
    )


@pytest.mark.parametrize("seed", range(6))
def test_qgram_search_finds_all_windows_within_edit_budget(seed, monkeypatch):
    monkeypatch.setattr(qgrams, "_BANDS_AT_ONCE", 50 if seed % 2 else 4096)
    rng = random.Random(seed)
    alphabet = range(1, 3 + seed % 3 * 4)
    passages = [rng.choices(alphabet, k=length) for length in (14, 20, 21, 39, 55)]
    windows = [
        [passage[start : start + 20] for start in range(max(len(passage) - 19, 1))]
        for passage in passages
    ]

    def make_noise():
        return rng.choices(alphabet, k=rng.choice([0, 10]))

    samples = [
        make_noise()
        + add_typos(rng.choice(windows[n % 5]), rng, n % 6, alphabet)
        + make_noise()
        for n in range(30)
    ]
    index = PassageIndex(
        [np.array(passage, np.uint32) for passage in passages],
        q=4,
        max_error=0.15,
        window=20,
    )
    distances = [
        [
            min(min_edit_distance(window, text) for window in passage_windows)
            for passage_windows in windows
        ]
        for text in samples
    ]
    expected = [
        {n: edits for n, edits in enumerate(row) if edits <= index.budgets[n]}
        for row in distances
    ]
    assert index.search([np.array(text, np.uint32) for text in samples]) == expected
    assert sum(map(len, expected)) > 10
