"""Test the jobs on the sample corpus, and the pipeline on documents that exercise every stage."""

import hashlib
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import assert_matches_sql
from tests.llm import test_quality_rules, test_secret_scan, texts
from tests.llm.test_token_files import plain_ids
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tiffin.llm import duckdb_sql, jobs
from tiffin.llm.__main__ import main


@pytest.fixture(scope="module")
def corpus(generated):
    table = pq.read_table(f"{generated}/documents.parquet")
    return sorted(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def checksum(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4").tobytes())


def expected_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def test_token_file_contents(spark, generated, corpus):
    encoded = [(doc_id, plain_ids(text)) for doc_id, text in corpus]
    offsets = np.cumsum([0, *(len(ids) for _, ids in encoded)]).tolist()
    expected = [
        (doc_id, offset, len(ids), checksum(ids))
        for (doc_id, ids), offset in zip(encoded, offsets)
    ]
    assert sorted(jobs.token_file_contents(spark, generated).collect()) == expected


def test_secret_spans(spark, generated, corpus):
    def build_expected_row(doc_id, text):
        matches = test_secret_scan.brute_force_secret_scan(text, reach=200)
        spans = {
            f"{kind}:{start}:{end}": is_weak for kind, _, start, end, is_weak in matches
        }
        strong_spans = [span for span, is_weak in spans.items() if not is_weak]
        counts = (
            sum(span.startswith(kind) for span in strong_spans)
            for kind in ("assign", "access", "hex")
        )
        return doc_id, *counts, sha256(",".join(strong_spans)), ",".join(spans)

    assert sorted(jobs.secret_spans(spark, generated).collect()) == [
        build_expected_row(*row) for row in corpus
    ]


def test_deduplicated_lines(spark, generated):
    assert_matches_sql(
        jobs.deduplicated_lines(spark, generated),
        generated,
        duckdb_sql.DEDUPLICATED_LINES_SQL,
    )


def test_near_duplicate_groups(spark, generated):
    assert_matches_sql(
        jobs.near_duplicate_groups(spark, generated),
        generated,
        duckdb_sql.NEAR_DUPLICATE_GROUPS_SQL,
    )


def test_held_out_language_accuracy(spark, generated):
    docs = spark.read.parquet(f"{generated}/documents.parquet")
    predictions = (
        jobs.language_predictions(spark, generated).join(docs, "doc_id").collect()
    )
    assert all(
        row.held_out == (expected_fold(row.doc_id, 3) == 1) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == row.lang and not row.rejected
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )


def test_held_out_quality_accuracy(spark, generated):
    labels_df = spark.read.parquet(f"{generated}/labels.parquet")
    predictions = (
        jobs.quality_scores(spark, generated).join(labels_df, "doc_id").collect()
    )
    assert all(
        row.held_out == (expected_fold(row.doc_id, 5) == 0)
        and row.predicted == (row.score >= 0.3)
        for row in predictions
    )
    assert (
        np.mean([row.predicted == row.quality for row in predictions if row.held_out])
        > 0.95
    )


def test_quality_verdicts_match_labels(spark, generated, corpus):
    actual = sorted(jobs.quality_verdicts(spark, generated).collect())
    assert [row[:6] for row in actual] == [
        (i, *test_quality_rules.brute_force(text)) for i, text in corpus
    ]
    labels = dict(
        spark.read.parquet(f"{generated}/labels.parquet")
        .select("doc_id", "quality")
        .collect()
    )
    eval_rows = [row for row in actual if row.doc_id in labels and not row.base_failed]
    assert np.mean([row.kept == labels[row.doc_id] for row in eval_rows]) > 0.98


def test_cli_flags_all_exact_benchmark_matches(spark, generated, corpus, tmp_path):
    main(["benchmark-contamination", generated, str(tmp_path / "report")])
    flagged_ids = {
        row.doc_id
        for row in spark.read.parquet(str(tmp_path / "report"))
        .filter("contaminated")
        .collect()
    }
    items = pq.read_table(f"{generated}/benchmark.parquet")["text"].to_pylist()
    exact_match_ids = {
        doc_id for doc_id, text in corpus if any(item in text for item in items)
    }
    assert exact_match_ids <= flagged_ids and len(flagged_ids) < 1.2 * len(
        exact_match_ids
    )


def write_tables(spark, data_dir, rows, benchmark_items):
    docs = create_documents_df(spark, rows).selectExpr(
        "*", "bigint(length(text)) AS n_chars"
    )
    texts.with_conflicting_columns(docs).write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(benchmark_items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    boilerplate = generate_text("notice", 12)
    question = generate_text("question", 30)
    clean_rows = [
        (n, generate_text(n, 70, lang), lang)
        for n, lang in zip(range(100, 160), ["north", "south"] * 30)
    ]
    boilerplate_rows = [
        (n, f"{generate_text(n, 70)}\n{boilerplate}", "north") for n in range(200, 205)
    ]
    near_duplicates = [
        (300, generate_text("copy", 200), "north"),
        (301, apply_random_edits(generate_text("copy", 200), 0, 2), "north"),
    ]
    rows_to_drop = [
        (10, "Καλημέρα σας"),
        (11, boilerplate, "north"),
        (12, f"{generate_text(12, 50)} {question}", "north"),
    ]
    edge_cases = [row for row in EDGE_CASE_ROWS if row[0] not in (6, -(2**63))]
    data_dir = write_tables(
        spark,
        tmp_path,
        edge_cases + clean_rows + boilerplate_rows + near_duplicates + rows_to_drop,
        [(0, question)],
    )

    docs, dropped_ids = spark.read.parquet(f"{data_dir}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        input_df, docs = docs, spark.read.parquet(f"{data_dir}/{name}")
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in input_df.select("doc_id")
            .exceptAll(docs.select("doc_id"))
            .collect()
        }
    assert list(dropped_ids.values()) == [{None, 1, 2, 3, 7, 10}, {11}, {4, 301}, {12}]
    output_rows = docs.select("doc_id", "text", "n_chars").collect()
    assert [row.doc_id for row in output_rows if boilerplate in row.text] == [204]
    assert all(row.n_chars == len(row.text) for row in output_rows)
    texts.assert_other_columns_preserved(docs)

    first_chunks = (
        corpus_pipeline.run(spark, data_dir)
        .filter("piece = 0")
        .select("doc_id", "ids_crc32")
        .collect()
    )
    encoded = [(row.doc_id, plain_ids(row.text)) for row in output_rows]
    expected = [
        (doc_id, checksum(ids[: len(ids) % 1024 or 1024])) for doc_id, ids in encoded
    ]
    assert sort_rows(first_chunks) == sort_rows(expected)


def test_pipeline_handles_empty_input(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], [])).isEmpty()
