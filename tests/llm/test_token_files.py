"""Test cached encoding against the tokenizers library, and round trips through grammar compression and token files."""

import json

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from tests.llm.texts import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    sort_rows,
    generate_text,
    with_conflicting_columns,
)
from tiffin.llm import tokenizing
from tiffin.llm.grammar import compress
from tiffin.llm.token_files import (
    read_documents,
    read_shards,
    read_token_range,
    write_token_files,
)
from tiffin.llm.tokenizing import Encoder, read_tokenizer

TOKENIZER_DEFINITION = read_tokenizer()
TOKENIZER = Tokenizer.from_str(TOKENIZER_DEFINITION)
ENCODER = Encoder(TOKENIZER_DEFINITION, end_id=2)
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\t",
    "\r",
    *"asZ'1.@`{é。😀\x00\x1f\x85\xa0 　",
    "re",
    "x" * 22,
    "<|endoftext|>",
]


def plain_ids(text):
    return [*TOKENIZER.encode(text or "", add_special_tokens=False).ids, 2]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join) | st.text(),
        min_size=1,
        max_size=8,
    )
)
def test_cached_encoding_matches_full_text_encoding(texts):
    assert [
        ids.tolist() for ids in ENCODER.encode([text.encode() for text in texts])
    ] == list(map(plain_ids, texts))


def test_cache_resets_when_full(monkeypatch):
    monkeypatch.setattr(tokenizing, "_PIECES_AT_ONCE", 64)
    texts = [generate_text(seed, 63 + seed) for seed in range(70)]
    encoded = Encoder(TOKENIZER_DEFINITION, end_id=2, slot_bits=5).encode(
        [text.encode() for text in texts]
    )
    assert [ids.tolist() for ids in encoded] == list(map(plain_ids, texts))


def test_other_tokenizers_fall_back_to_full_text_encoding():
    lowercase_definition = json.dumps(
        json.loads(TOKENIZER_DEFINITION) | {"normalizer": {"type": "Lowercase"}}
    )
    assert Encoder(lowercase_definition, end_id=2).encode(["İ A. B".encode()])[
        0
    ].tolist() == plain_ids("İ A. B".lower())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(0, 3), max_size=5), st.integers(1, 30)),
        max_size=8,
    ),
    st.sampled_from([(4, 0), (4, 3), (4, 100), (2**16 - 2, 100)]),
    st.integers(-5, 300),
    st.integers(0, 300),
)
def test_grammar_decodes_full_sequence_and_slices(runs, grammar_sizes, start, length):
    ids = np.array(
        [token for pattern, n_repeats in runs for token in pattern * n_repeats],
        np.uint32,
    )
    grammar = compress(ids, *grammar_sizes)
    assert len(grammar.rules) <= grammar_sizes[1]
    assert grammar.decode().tolist() == ids.tolist()
    assert (
        grammar.extract(start, start + length).tolist()
        == ids[max(start, 0) : max(start + length, 0)].tolist()
    )


def test_compression_builds_nested_rules():
    grammar = compress(
        np.tile(np.arange(1_000), 64), n_terminals=1_000, max_rules=5_000
    )
    assert grammar.rule_lengths.max() >= 1_000
    assert len(grammar.symbols) + grammar.rules.size < 2_200
    assert len(compress(np.zeros(2**16), n_terminals=1, max_rules=100).symbols) <= 5


def test_token_files_contain_all_rows_in_doc_id_order(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *((1000 - n, generate_text(n, 30)) for n in range(200))]
    write_token_files(
        with_conflicting_columns(create_documents_df(spark, rows)),
        str(tmp_path),
        end_id=2,
        shard_tokens=2_000,
    )

    expected, stream = [], []
    for doc_id, text, *_ in sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    ):
        ids = plain_ids(text)
        expected.append((doc_id, len(stream), len(ids), np.array(ids, "<u4").tobytes()))
        stream += ids
    assert sort_rows(read_documents(spark, str(tmp_path)).collect()) == sort_rows(
        expected
    )

    shard_stats_df = read_shards(spark, str(tmp_path)).selectExpr(
        "count(*)", "sum(length(symbols) + 2 * length(rules))"
    )
    n_shards, n_bytes = shard_stats_df.first()
    assert (
        n_shards > 5
        and n_bytes < 1.3 * len(stream)
        and len(stream) > len(LONG_TEXT) / 3
    )

    slices = sorted(read_token_range(spark, str(tmp_path), 1_234, 9_876).collect())
    assert slices[0].start == 1_234 and len(slices) < n_shards
    assert (
        np.frombuffer(b"".join(row.ids for row in slices), "<u4").tolist()
        == stream[1_234:9_876]
    )


def test_token_offsets_are_contiguous_across_partitions(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    write_token_files(
        create_documents_df(session, [(n * 37 % 101, "a b") for n in range(101)]),
        str(tmp_path),
        end_id=2,
    )
    assert read_shards(session, str(tmp_path)).select("part").distinct().count() > 1
    offsets = read_documents(session, str(tmp_path)).select("doc_id", "start").collect()
    assert sorted(offsets) == [(n, 3 * n) for n in range(101)]


def test_empty_input_writes_empty_stream_that_cannot_be_overwritten(spark, tmp_path):
    write_token_files(create_documents_df(spark, []), str(tmp_path), end_id=2)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    with pytest.raises(AnalysisException):
        write_token_files(
            create_documents_df(spark, [(1, "a")]), str(tmp_path), end_id=2
        )
