"""Score document quality with a sparse rule ensemble over text statistics, trained on labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from tiffin.llm.corpus import doc_id
from tiffin.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from tiffin.llm.text_statistics import RATIOS, add_text_counts, ratio
from tiffin.operators.broadcasting import broadcast_if_small


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_docs: int = 20_000,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 5e-4,
) -> RuleEnsemble:
    """Fit a rule ensemble to ``labels`` (``doc_id``, and ``quality`` 0 or 1). Print the model to inspect its rules.

    At most ``max_docs`` labelled rows, sampled by a hash of their id, are featurized and collected to the
    driver. A larger ``penalty`` keeps fewer rules. Null labels and labels without a matching document are
    ignored, and multiple labels for one id are averaged. With no labels, the model scores everything 0.5.
    """
    mean_labels = (
        labels.filter("quality IS NOT NULL")
        .groupBy(doc_id())
        .agg(expr("avg(double(quality)) AS label"))
    )
    matched_labels = (
        docs.select(doc_id()).join(broadcast_if_small(mean_labels), "doc_id").distinct()
    )
    sampled_labels = broadcast(
        matched_labels.orderBy(xxhash64("doc_id")).limit(max_docs)
    )

    features = _feature_columns()
    sample = (
        add_text_counts(docs.select(doc_id(), "text").join(sampled_labels, "doc_id"))
        .select(
            xxhash64("doc_id").alias("lot"),
            "label",
            *(column.alias(name) for name, column in features.items()),
        )
        .orderBy("lot", *features)
        .limit(max_docs)
        .toArrow()
    )
    feature_values = {name: sample[name].to_numpy() for name in features}
    return fit_rule_ensemble(
        feature_values, sample["label"].to_numpy(), n_trees, depth, penalty
    )


def score_quality(docs: DataFrame, model: RuleEnsemble) -> DataFrame:
    """Add ``score``, the probability of good quality, computed from the full text only and without a shuffle.

    Every row is returned. A null or empty text is scored as if all its counts were 0.
    """
    rows = docs.drop("score").select(struct("*").alias("row"), "text")
    return add_text_counts(rows).select(
        "row.*", model.probability(_feature_columns()).alias("score")
    )


def _feature_columns() -> dict[str, Column]:
    return {
        "n_words": col("n_words").cast("double"),
        **{name: ratio(name) for name in RATIOS},
    }
