"""Test language identification accuracy and calibration on held-out texts."""

import numpy as np
import pytest

from tests.llm import texts
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    SYLLABLES,
    create_documents_df,
    generate_text,
)
from tiffin.llm import subword_model
from tiffin.llm.language_id import fit_language_model, identify_languages
from tiffin.llm.subword_model import hash_subwords

LANGUAGES = ["north"] * 17 + ["south"] * 2 + ["east"]
LABELLED_ROWS = [
    (10 + n, generate_text(n, 5 + n % 90, LANGUAGES[n % 20]), LANGUAGES[n % 20])
    for n in range(800)
]


@pytest.fixture(scope="module")
def model(spark):
    docs = texts.with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + LABELLED_ROWS)
    )
    return fit_language_model(docs, max_docs=120, n_steps=5_000)


def test_subwords_respect_word_boundaries_and_ignore_chunk_size(monkeypatch):
    def get_buckets(text):
        return np.concatenate(list(hash_subwords(text.encode()))).tolist()

    assert len(get_buckets("Ab")) == len(
        [" a", " ab", " ab ", "a", "ab", "ab ", "b", "b "]
    )
    assert get_buckets("ab, 12 CDE!") == get_buckets("ab") + get_buckets("cde")
    expected = get_buckets(generate_text(0, 50))
    monkeypatch.setattr(subword_model, "_CHARS_AT_ONCE", 7)
    assert get_buckets(generate_text(0, 50)) == expected


def test_rare_languages_are_learned_from_a_small_sample(spark, model):
    held_out_rows = [
        (n, generate_text(-n, 12, language), language)
        for n in range(1, 100)
        for language in SYLLABLES
    ]
    predictions = identify_languages(
        create_documents_df(spark, held_out_rows), model
    ).collect()
    assert all(row.lang_pred == row.lang and not row.rejected for row in predictions)


def test_confidence_scores_are_calibrated(model):
    single_words = [
        (language, generate_text(-n, 1, language))
        for n in range(1, 500)
        for language in SYLLABLES
    ]
    predictions = [
        (model.classify(text.encode()), language) for language, text in single_words
    ]
    scores = np.array([score for (_, score, _), _ in predictions])
    is_correct = np.array(
        [predicted == language for (predicted, _, _), language in predictions]
    )
    assert scores.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert scores[~is_correct].mean() < scores[is_correct].mean() - 0.1


def test_classification_uses_full_text(model):
    assert (
        model.classify(
            f"{generate_text(1, 3_000, 'south')} {generate_text(2, 30_000, 'north')}".encode()
        )[0]
        == "north"
    )


def test_edge_cases_and_unknown_scripts(spark, model):
    rows = [*EDGE_CASE_ROWS, (8, "Καλημέρα σας, φίλοι μου"), (9, "今天天气很好")]
    result_df = identify_languages(
        texts.with_conflicting_columns(create_documents_df(spark, rows)), model
    )
    predictions = result_df.collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES
        else:
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
    assert {row.doc_id for row in predictions if row.rejected} >= {8, 9}
    assert not any(
        row.rejected for row in predictions if row.doc_id in (4, 5, 2**63 - 1)
    )
    texts.assert_other_columns_preserved(result_df, "score", "rejected")


def test_model_does_not_depend_on_row_order(spark, model):
    docs = create_documents_df(
        spark, (EDGE_CASE_ROWS + LABELLED_ROWS)[::-1]
    ).repartition(5)
    assert (
        fit_language_model(docs, max_docs=120, n_steps=5_000).embeddings
        == model.embeddings
    ).all()


def test_no_usable_training_data(spark, model):
    docs = create_documents_df(spark, [(1, "kari", None), (2, "12", "north")])
    assert (
        fit_language_model(docs)
        is fit_language_model(create_documents_df(spark, []))
        is None
    )
    assert sorted(row[-3:] for row in identify_languages(docs, None).collect()) == [
        ("und", 0, False),
        ("und", 0, True),
    ]
    assert identify_languages(create_documents_df(spark, []), model).isEmpty()
