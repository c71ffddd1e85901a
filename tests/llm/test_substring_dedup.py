"""Test chaining and alignment against quadratic dynamic programming, and passages against all 50-word windows."""

import random
from array import array
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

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
    generate_words,
)
from tests.work import spark_work
from tiffin.llm import first_holders, substring_dedup
from tiffin.llm.chaining import (
    chain_scores,
    find_minimal_cover,
    edit_distance,
    find_chains,
)
from tiffin.llm.substring_dedup import drop_repeated_passages, find_repeated_passages
from tiffin.llm.widening import TextPairs

SHORT_LISTS = st.lists(st.integers(0, 2), max_size=12)


@settings(deadline=None)
@given(
    st.sets(st.tuples(st.integers(0, 25), st.integers(0, 25)), max_size=30).map(sorted)
)
def test_fenwick_tree_finds_optimal_chains(anchors):
    best_scores = []
    for x, y in anchors:
        gains = [
            score - (x - a) - (y - b)
            for (a, b), score in zip(anchors, best_scores)
            if a < x and b < y
        ]
        best_scores.append(11 + max([0, *gains]))
    assert chain_scores(anchors, reward=11)[0] == best_scores

    chains = list(find_chains(anchors, max_gap=5))
    assert sorted(anchor for chain in chains for anchor in chain) == anchors
    assert all(
        0 < x - a <= 5 and 0 < y - b <= 5
        for chain in chains
        for (a, b), (x, y) in zip(chain, chain[1:])
    )


@settings(deadline=None, max_examples=300)
@given(SHORT_LISTS, SHORT_LISTS)
def test_edit_distance(first, second):
    costs = list(range(len(second) + 1))
    for row, word in enumerate(first, 1):
        prev_costs, costs = costs, [row]
        for column, other in enumerate(second):
            costs.append(
                min(
                    prev_costs[column] + (word != other),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    assert edit_distance(first, second) == costs[-1]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.integers(0, 15), st.integers(1, 6)).map(
            lambda span: (span[0], sum(span))
        ),
        max_size=8,
    )
)
def test_span_cover_is_complete_and_minimal(spans):
    def get_covered_positions(subset):
        return {pos for span in subset for pos in range(*span)}

    cover = [spans[index] for index in find_minimal_cover(spans)]
    assert get_covered_positions(cover) == get_covered_positions(spans)
    assert not spans or all(
        get_covered_positions(subset) != get_covered_positions(spans)
        for subset in combinations(spans, len(cover) - 1)
    )


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(SHORT_LISTS, SHORT_LISTS, SHORT_LISTS, SHORT_LISTS),
        min_size=1,
        max_size=6,
    )
)
def test_cores_extend_to_valid_alignments_regardless_of_batching(contexts):
    pairs = [([*a, 7, 8, *b], [*c, 7, 8, *d]) for a, b, c, d in contexts]
    cores = [(len(a), len(a) + 2, len(c), len(c) + 2, 0) for a, _, c, _ in contexts]
    packed = [array("I", side).tobytes() for pair in pairs for side in pair]
    text_pairs = TextPairs(
        packed, min_words=6, seed_words=2, words_per_edit=3, max_gap_edits=2
    )
    for n, alignment in enumerate(text_pairs.widen(range(len(cores)), cores)):
        (doc_words, source_words), (start, _, source_start, _, _) = pairs[n], cores[n]
        assert [alignment] == list(text_pairs.widen([n], [cores[n]]))
        if alignment:
            doc_words = doc_words[alignment.start : alignment.end]
            source_words = source_words[alignment.source_start : alignment.source_end]
            assert len(doc_words) >= 6 and (doc_words[0], doc_words[-1]) == (
                source_words[0],
                source_words[-1],
            )
            assert (
                edit_distance(doc_words, source_words)
                <= alignment.n_edits
                <= len(doc_words) / 3
            )
        else:
            for offset in range(min(start, source_start, 4) + 1):
                window = doc_words[start - offset :][:6]
                assert (
                    len(window) < 6
                    or window != source_words[source_start - offset :][:6]
                )


def make_row_with_passage(doc_id, passage):
    """Build a row that embeds the passage among words unique to this document."""
    unique_words = [
        f"{word}{doc_id}" for word in generate_words(doc_id, 30 + doc_id % 40)
    ]
    return doc_id, " ".join([*unique_words[:30], passage, *unique_words[30:]])


def test_passages_are_valid_and_cover_all_exact_duplicates(spark, as_if_large):
    rng = random.Random(0)
    pool = generate_words("pool", 1_500)
    scattered = generate_words("scattered", 60)
    fuzzy = generate_words("fuzzy", 200)
    every_thirtieth_changed = [
        "changed" if pos % 30 == 29 else word for pos, word in enumerate(fuzzy)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(
            make_row_with_passage(
                100 + n,
                (
                    generate_text("popular", 50).title()
                    if n % 2
                    else generate_text("popular", 50)
                ),
            )
            for n in range(60)
        ),
        *(
            make_row_with_passage(200 + n, generate_text("too short", 49))
            for n in range(5)
        ),
        make_row_with_passage(300, " ".join(fuzzy)),
        make_row_with_passage(301, " ".join(every_thirtieth_changed)),
        make_row_with_passage(302, apply_random_edits(" ".join(fuzzy), 0, 8)),
        make_row_with_passage(303, " ".join(fuzzy[100:] + fuzzy[:100])),
        *(
            make_row_with_passage(400 + start, " ".join(scattered[start : start + 45]))
            for start in range(0, 20, 5)
        ),
        *(
            (440 + start, " ".join(scattered[start : start + 26]))
            for start in range(35)
        ),
        *((500 + n, " ".join(scattered)) for n in range(2)),
        *(
            make_row_with_passage(
                600 + n, " ".join(pool[rng.randrange(1_400) :][: rng.randint(20, 90)])
            )
            for n in range(80)
        ),
        *((700 + n, "la " * (300 + n) + "di da " * 100) for n in range(3)),
        *(
            make_row_with_passage(710 + n, "ha " * length)
            for n, length in enumerate([50, 137, 51, 400])
        ),
        (800, LONG_TEXT[-2_000:]),
        (None, generate_text("popular", 50)),
    ]
    passages = find_repeated_passages(
        texts.with_conflicting_columns(create_documents_df(spark, rows))
    ).collect()
    words_by_doc = {
        row[0]: split_words(ascii_lower(row[1])) for row in rows if row[0] is not None
    }
    covered = {doc_id: set() for doc_id in words_by_doc}
    for doc, source, start, end, source_start, source_end, n_edits in passages:
        doc_words, source_words = (
            words_by_doc[doc.doc_id][start:end],
            words_by_doc[source.doc_id][source_start:source_end],
        )
        assert source.doc_id < doc.doc_id and len(doc_words) == end - start >= 50
        assert edit_distance(doc_words, source_words) <= n_edits <= len(doc_words) / 5
        covered[doc.doc_id] |= set(range(start, end))

    seen = set()
    for doc_id, doc_words in sorted(words_by_doc.items()):
        window_hashes = [
            hash(tuple(doc_words[start : start + 50]))
            for start in range(len(doc_words) - 49)
        ]
        repeated = {
            start + n
            for start, window_hash in enumerate(window_hashes)
            if window_hash in seen
            for n in range(50)
        }
        assert repeated <= covered[doc_id], doc_id
        seen.update(window_hashes)

    assert covered[159] == set(range(30, 80)) and covered[501] == set(range(60))
    assert (
        covered[301] == covered[303] == set(range(30, 230)) and len(covered[302]) > 180
    )
    assert not any(covered[doc_id] for doc_id in (4, 5, 100, 201, 204, 300, 800))


def make_edited_pairs(n_pairs):
    """Yield passages of 50 to 100 distinct words, each paired with a synthetically edited copy."""
    rng = random.Random(0)
    for n in range(n_pairs):
        original = [
            f"{word}-{n}-{pos}"
            for pos, word in enumerate(generate_words(n, 50 + n % 51))
        ]
        if n % 5:
            yield original, apply_random_edits(
                " ".join(original), n, rng.randint(1, len(original) // 4)
            ).split()
        else:
            yield original, [
                "changed" if pos % 5 == 1 + n % 3 else word
                for pos, word in enumerate(original)
            ]


def longest_passage_length(original, edited):
    """Brute-force the length of the longest 50+ word span with unedited endpoints within the edit budget, or 0."""
    anchors = [
        (pos, original.index(word))
        for pos, word in enumerate(edited)
        if word in original
    ]
    for (a, b), (x, y) in sorted(
        combinations(anchors, 2),
        key=lambda endpoints: endpoints[0][0] - endpoints[1][0],
    ):
        if (
            x + 1 - a >= 50
            and 5 * edit_distance(edited[a : x + 1], original[b : y + 1]) <= x + 1 - a
        ):
            return x + 1 - a
    return 0


def test_short_edited_passages_match_brute_force(spark):
    pairs = list(make_edited_pairs(400))
    rows = [
        make_row_with_passage(2 * n + side, " ".join(pair[side]))
        for n, pair in enumerate(pairs)
        for side in (0, 1)
    ]
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    for doc, source, start, end, source_start, source_end, n_edits in passages:
        doc_words = rows[doc.doc_id][1].split()[start:end]
        source_words = rows[source.doc_id][1].split()[source_start:source_end]
        assert (
            len(doc_words) >= 50
            and edit_distance(doc_words, source_words) <= n_edits <= len(doc_words) / 5
        )

    expected = {
        (2 * n + 1, 2 * n)
        for n, pair in enumerate(pairs)
        if longest_passage_length(*pair)
    }
    assert {(row.doc.doc_id, row.source.doc_id) for row in passages} == expected
    assert 300 < len(expected) < len(pairs)


def test_finds_edited_copy_despite_earlier_fragments(spark):
    passage_words = generate_words("scattered", 60)
    rows = [
        *((start, " ".join(passage_words[start : start + 26])) for start in range(35)),
        (500, " ".join(passage_words)),
        # Copy with a synthetic one-word edit.
        (501, " ".join([*passage_words[:30], "changed", *passage_words[31:]])),
    ]
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    assert [(doc.doc_id, source.doc_id, *rest) for doc, source, *rest in passages] == [
        (501, 500, 0, 60, 0, 60, 1)
    ]


def test_seeds_are_packed_for_shuffle_and_multiple_passes_give_same_result(
    spark, monkeypatch
):
    passage = generate_text("shared", 60)
    rows = [(n, generate_text(n, 2_000)) for n in range(20)] + [
        make_row_with_passage(100 + 7 * n, passage) for n in range(30)
    ]
    monkeypatch.setattr(first_holders, "_STRIPE_BITS", 10)
    monkeypatch.setattr(first_holders, "_SEEDS_PER_PART", 2_000)
    with spark_work(spark) as metrics:
        passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    expected = [(100 + 7 * n, 100, 30, 90, 30, 90, 0) for n in range(1, 30)]
    assert (
        sorted((doc.doc_id, source.doc_id, *rest) for doc, source, *rest in passages)
        == expected
    )
    assert sum(stage.rows_fetched for stage in metrics.stages) < 10_000


def test_source_words_are_not_refetched_for_each_phrase_repeat(spark, monkeypatch):
    rows = [make_row_with_passage(n, "tick tock " * 200) for n in range(10)]
    original_align = substring_dedup._align
    fetch_counts = []

    def align_spy(chains_df, *args):
        fetch_counts.append(chains_df.count())
        return original_align(chains_df, *args)

    monkeypatch.setattr(substring_dedup, "_align", align_spy)
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    covered = {
        (row.doc.doc_id, row.source.doc_id, pos)
        for row in passages
        for pos in range(row.start, row.end)
    }
    assert covered == {(n, 0, pos) for n in range(1, 10) for pos in range(30, 430)}
    assert sum(fetch_counts) <= 3 * len(rows)


def test_repeated_phrase_is_fully_covered_without_one_passage_per_repeat(spark):
    rows = [make_row_with_passage(n, "tick tock " * 300) for n in range(4)]
    passages = find_repeated_passages(create_documents_df(spark, rows)).collect()
    window_starts = {
        (row.doc.doc_id, row.source.doc_id, pos)
        for row in passages
        for pos in range(row.start, row.end - 49)
    }
    assert window_starts == {
        (n, 0, pos) for n in range(1, 4) for pos in range(30, 630 - 49)
    }
    assert len(passages) <= 3 * 600 // 50


@settings(deadline=None, max_examples=300)
@given(
    st.sets(
        st.tuples(st.integers(0, 15), st.integers(4, 9), st.integers(0, 2)), max_size=12
    )
)
def test_minimal_cover_preserves_windows_and_picks_fewest_edits_per_span(passage_specs):
    def get_window_starts(passages):
        return {pos for start, end, *_ in passages for pos in range(start, end - 3)}

    passages = {
        (start, start + size, 0, size, n_edits)
        for start, size, n_edits in passage_specs
    }
    cover = substring_dedup._select_minimal_cover(passages, min_words=4)
    assert get_window_starts(cover) == get_window_starts(passages)
    assert all(
        selected == min(other for other in passages if other[:2] == selected[:2])
        for selected in cover
    )


@settings(deadline=None, max_examples=300)
@given(
    st.dictionaries(
        st.tuples(st.integers(0, 1), st.integers(0, 15)), st.integers(0, 2), min_size=1
    )
)
def test_self_repeats_match_earlier_seeds_in_same_row(seeds):
    seed_by_pos = {
        row * first_holders.ROW_SPACING + pos: seed
        for (row, pos), seed in sorted(seeds.items())
    }
    ends = substring_dedup._find_self_repeat_ends(
        np.array(list(seed_by_pos)), np.array(list(seed_by_pos.values()))
    )
    for start, end in zip(seed_by_pos, ends.tolist()):
        sequence, *earlier_sequences = (
            [seed_by_pos.get(pos - lag) for pos in range(start, end)]
            for lag in range(16)
        )
        assert sequence in earlier_sequences
    assert substring_dedup._find_self_repeat_ends(
        np.arange(6), np.arange(6) % 2
    ).tolist() == [0, 1, 6, 6, 6, 6]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([0, 1, 2, 2**62, 2**63, 2**63 + 1, 2**64 - 1]),
            st.integers(0, 99),
        )
    )
)
def test_min_per_key_distinguishes_seeds_differing_only_in_high_bits(seeds):
    keys = np.array([key for key, _ in seeds], np.uint64)
    positions = np.array([pos for _, pos in seeds], np.int64)
    expected = [
        min(pos for other_key, pos in seeds if other_key == key) for key, _ in seeds
    ]
    assert first_holders._min_per_key(keys, positions).tolist() == expected


def test_excludes_only_positions_whose_window_fits_inside_a_passage(spark):
    spans = [(0, 50), (3, 55), (64, 177), (130, 241), (300, 700), (300, 700)]
    passages_df = spark.createDataFrame(
        [(0, *span) for span in spans], "doc bigint, start int, end int"
    )
    matches_df = spark.range(-63, 750).selectExpr(
        "explode(array(0L, 1024L)) AS doc", "id AS place", "-1L AS mask"
    )
    covered = {(0, pos) for start, end in spans for pos in range(start, end - 49)}
    remaining = substring_dedup._exclude_covered_positions(
        matches_df, passages_df, 50
    ).collect()
    bits = {
        (doc, pos, bit)
        for doc in (0, 1024)
        for pos in range(-63, 750)
        for bit in range(64)
    }
    expected = {
        (doc, pos, bit) for doc, pos, bit in bits if (doc, pos + bit) not in covered
    }
    assert {
        (doc, pos, bit)
        for doc, pos, mask in remaining
        for bit in range(64)
        if mask >> bit & 1
    } == expected


def test_removes_duplicate_passages_from_later_documents(spark):
    passage = generate_text("cut", 55)
    rows = [
        *EDGE_CASE_ROWS,
        (10, f"é {passage}"),
        (11, f"«One»\t{passage}\nand\n{passage} two"),
        (12, passage),
        (12, passage),
    ]
    result_df = drop_repeated_passages(
        texts.with_conflicting_columns(create_documents_df(spark, rows))
    )
    expected = [(*row[:2], 0) for row in rows[:-3]] + [
        (11, "«One»\t\nand\n two", 110),
        (12, "", 55),
        (12, "", 55),
    ]
    assert sort_rows(
        result_df.select("doc_id", "text", "n_dropped_words").collect()
    ) == sort_rows(expected)
    texts.assert_other_columns_preserved(result_df)


def test_empty_input(spark):
    assert find_repeated_passages(create_documents_df(spark, [])).isEmpty()
