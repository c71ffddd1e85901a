"""Test the lasso solver against its optimality conditions, and the quality classifier on held-out documents."""

import numpy as np
import pandas as pd
import pytest

from tests.llm import texts
from tests.llm.texts import EDGE_CASE_ROWS, create_documents_df, generate_words
from tiffin.llm.quality_classifier import fit_quality_model, score_quality
from tiffin.llm.rule_ensemble import fit_lasso_logistic, fit_rule_ensemble, holds

# Transformations that deliberately turn synthetic text into low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(words).upper(),
    lambda words: " ".join(words[:3] * (len(words) // 3)),
]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_lasso_weights_are_optimal_and_sparse():
    rng = np.random.default_rng(0)
    design = np.column_stack([np.ones(5_000, bool), rng.random((5_000, 30)) < 0.4])
    labels = (
        rng.random(5_000)
        < 1 / (1 + np.exp(1 - 2.0 * design[:, 1] + 1.5 * design[:, 2]))
    ).astype(float)
    weights = fit_lasso_logistic(design, labels, penalty=0.01)
    gradient = design.T @ (1 / (1 + np.exp(-(design @ weights))) - labels) / len(labels)
    assert np.flatnonzero(weights).tolist() == [0, 1, 2]
    assert gradient[:3] == pytest.approx([0, -0.01, 0.01], abs=2e-4)
    assert np.abs(gradient[3:]).max() <= 0.01


def test_rules_capture_feature_interaction_and_compile_to_columns(spark):
    rng = np.random.default_rng(0)
    train, test = (
        pd.DataFrame(rng.random((n, 3)), columns=["x", "y", "noise"])
        for n in (4_000, 500)
    )
    labels = ((train.x > 0.3) & (train.y <= 0.6)) ^ (rng.random(len(train)) < 0.05)
    model = fit_rule_ensemble(
        {name: train[name].to_numpy() for name in train},
        labels.to_numpy(float),
        40,
        3,
        0.005,
    )
    assert len(model.weights) < 15
    assert {condition.feature for condition in next(iter(model.weights))} == {"x", "y"}

    test_df = spark.createDataFrame(test)
    scores = np.array(
        test_df.select(
            model.probability({name: test_df[name] for name in test})
        ).collect()
    )[:, 0]
    log_odds = model.intercept + sum(
        weight * holds(rule, test) for rule, weight in model.weights.items()
    )
    np.testing.assert_allclose(scores, 1 / (1 + np.exp(-log_odds)))
    assert ((scores > 0.5) == ((test.x > 0.3) & (test.y <= 0.6))).mean() > 0.97


def test_held_out_corrupted_documents_score_low(spark, as_if_large):
    rows = [
        (
            n,
            (TEXT_CORRUPTIONS[n % 10] if n % 10 < 3 else " ".join)(
                generate_words(n, 30 + n % 70)
            ),
        )
        for n in range(10, 900)
    ]
    train_labels = [(n, int(n % 10 >= 3)) for n in range(10, 600)]
    edge_case_labels = [
        (None, 1),
        (1, 0),
        (2, None),
        (4, 0),
        (4, 1),
        (13, 1),
        (10**6, 0),
    ]
    docs = texts.with_conflicting_columns(
        create_documents_df(spark, EDGE_CASE_ROWS + rows)
    )
    scored_df = score_quality(
        docs,
        fit_quality_model(
            docs, create_labels_df(spark, train_labels + edge_case_labels), max_docs=400
        ),
    )

    actual = scored_df.select("doc_id", "score").collect()
    assert len(actual) == len(EDGE_CASE_ROWS + rows) and all(
        0 < score < 1 for _, score in actual
    )
    assert dict(actual)[1] == dict(actual)[2]
    assert all((dict(actual)[n] > 0.5) == (n % 10 >= 3) for n in range(600, 900))
    texts.assert_other_columns_preserved(scored_df, "score")


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(4, 1), (6, 1)], 3.5 / 4), ([(6, 0), (6, 1)], 0.5)]
)
def test_score_is_constant_with_too_few_labels(spark, labels, score):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    scores_df = (
        score_quality(docs, fit_quality_model(docs, create_labels_df(spark, labels)))
        .select("score")
        .distinct()
    )
    assert [row.score for row in scores_df.collect()] == [
        pytest.approx(score, abs=1e-3)
    ]


def test_empty_input(spark):
    docs = create_documents_df(spark, [])
    assert score_quality(
        docs, fit_quality_model(docs, create_labels_df(spark, [(1, 1)]))
    ).isEmpty()
