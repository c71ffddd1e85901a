"""Test text statistics against a pure-Python implementation, and IQR outlier thresholds against exact quartiles."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    split_words,
    generate_words,
)
from tiffin.llm.quality_rules import (
    fit_thresholds,
    evaluate_quality,
    filter_by_quality,
    sketch_ratios,
)
from tiffin.llm.text_statistics import count, add_text_counts


def brute_force(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + j
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for j in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def make_markup(seed):
    return " ".join(f"<{word}>" for word in generate_words(seed, 80))


TEXT_FRAGMENTS = [
    "a ",
    "A ",
    "a b c d ",
    "a a a a a ",
    "\n",
    "\r\n",
    " \n",
    "é#",
    "😀",
    "\xa0",
    "\x1c",
    "<|",
    "\x0b",
]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_brute_force(samples):
    assert [
        counts[:5] for counts in count([text.encode() for text in samples])
    ] == list(map(brute_force, samples))


def test_edge_cases_and_base_rule_boundaries(spark):
    phrase = generate_text("refrain", 15)
    boundary_texts = [
        generate_text(1, 19),
        generate_text(1, 20),
        *(f"{phrase} {' '.join(map(str, range(n)))} {phrase}" for n in (69, 70)),
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(boundary_texts, 10)]
    actual = evaluate_quality(
        texts.with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    assert sort_rows((row.doc_id, *row[3:8]) for row in actual) == sort_rows(
        (row[0], *brute_force(row[1])) for row in rows
    )
    assert {row.doc_id for row in actual if not row.base_failed} == {
        None,
        4,
        5,
        2**63 - 1,
        11,
        13,
    }
    assert all(row.kept is False for row in actual if row.base_failed)
    assert all(row.kept for row in actual if row.doc_id in (4, 5))


def test_thresholds_are_fitted_per_source(spark, as_if_large):
    rows = [(n, generate_text(n, 80), "north", "web") for n in range(400)]
    rows += [(400 + n, make_markup(n), "north", "markup") for n in range(60)]
    rows += [(500 + n, make_markup(n), None, None) for n in range(60)]
    rows += [
        (600, make_markup(0), None, "small"),
        (601, generate_text(0, 80), "north", "small"),
        (602, generate_text(0, 80), "rare", "web"),
    ]
    outliers = [
        (-1, make_markup(0), "north", "web"),
        (-2, make_markup(0), "north", "small"),
        (-3, make_markup(0), "rare", "web"),
    ]
    outliers += [
        (-4, generate_text(0, 80).upper(), "north", "web"),
        (-5, " ".join(generate_text(0, 80)), "north", "web"),
    ]
    docs = texts.with_conflicting_columns(create_documents_df(spark, rows + outliers))

    failed_rules = {
        row.doc_id: row.failed_rules
        for row in evaluate_quality(docs).filter("NOT kept").collect()
    }
    assert sorted(failed_rules) == [-5, -4, -3, -2, -1]
    assert (
        failed_rules[-4] == ["capital_share"]
        and "word_length" in failed_rules[-5]
        and "symbol_share" in failed_rules[-1]
    )

    filtered_df = filter_by_quality(
        docs, fit_thresholds(sketch_ratios(add_text_counts(docs)))
    )
    assert filtered_df.columns == docs.columns and filtered_df.count() == len(rows)


def test_thresholds_from_merged_sketches_match_exact_iqr_bounds(spark):
    rows = [
        (
            n,
            " ".join(word * (1 + n * n % 7) for word in generate_words(n, 30)),
            "north",
            "web",
        )
        for n in range(300)
    ]
    sketches = [
        sketch_ratios(add_text_counts(create_documents_df(spark, batch)))
        for batch in (rows[:70], rows[70:])
    ]
    bounds = (
        fit_thresholds(sketches[0].union(sketches[1]), spread=1.0)
        .first()
        .fences["word_length"]
    )
    log_lengths = [np.log(1 + np.mean(list(map(len, row[1].split())))) for row in rows]
    q1, q3 = np.quantile(log_lengths, [0.25, 0.75], method="inverted_cdf")
    assert np.log1p(bounds) == pytest.approx([2 * q1 - q3, 2 * q3 - q1], abs=0.015)


def test_empty_input(spark):
    assert evaluate_quality(create_documents_df(spark, [])).isEmpty()
