"""Language identification: train on labelled documents, classify texts and reject low-confidence predictions."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from tiffin.llm.arrays import concat_ranges
from tiffin.llm.corpus import sanitized_text, expand_struct
from tiffin.llm.subword_model import SubwordModel, hash_subwords, train
from tiffin.llm.workers import map_texts
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.sources.scratch import Scratch

UNDETERMINED = "und"

_SPANS_PER_EXAMPLE = 16


def fit_language_model(
    labelled_docs: DataFrame,
    *,
    max_docs: int = 8_000,
    subwords_per_doc: int = 1_024,
    n_steps: int = 20_000,
) -> SubwordModel | None:
    """Train on a sample of ``text`` and ``lang``, or return None if no sampled, labelled text contains a letter.

    The sample is stratified evenly by language and has at most ``max_docs`` rows. Each row contributes at most
    ``subwords_per_doc`` subwords, taken from spans spread across its text. These limits bound the data collected
    to the driver. Sampling is deterministic and independent of row order and partitioning.
    """
    spark = labelled_docs.sparkSession
    sample_key = pmod(xxhash64("doc_id"), lit(2**52)) / 2**52
    keyed_docs = labelled_docs.filter("lang IS NOT NULL").select(
        col("lang").cast("string"), sample_key.alias("lot"), "text"
    )

    def sample_subwords(texts: list[bytes]) -> Iterator[bytes]:
        return (
            _sample_spans(
                np.concatenate(list(hash_subwords(text))), subwords_per_doc
            ).tobytes()
            for text in texts
        )

    with Scratch(spark) as scratch:
        lang_counts = broadcast_if_small(
            scratch.keep(keyed_docs.groupBy("lang").count())
        )
        # The "turn" column approximates a row's rank within its language, avoiding a per-language sort.
        ranked_docs = keyed_docs.join(lang_counts, "lang").selectExpr(
            "lot * count AS turn", "lang", "text"
        )
        max_rank = (
            ranked_docs.select("turn")
            .orderBy("turn")
            .limit(max_docs)
            .agg(F.max("turn"))
            .first()[0]
        )
        sampled_docs = ranked_docs.filter(col("turn") <= max_rank).withColumn(
            "buckets", map_texts(spark, sample_subwords, "binary")
        )
        sample_rows = (
            scratch.keep(sampled_docs.drop("text"))
            .orderBy("turn", "lang", "buckets")
            .take(max_docs)
        )

    examples = [
        (row.lang, np.frombuffer(row.buckets, np.uint32))
        for row in sample_rows
        if row.buckets
    ]
    return train(examples, n_steps) if examples else None


def identify_languages(
    docs: DataFrame,
    model: SubwordModel | None,
    *,
    min_score: float = 0.65,
    min_known_ratio: float = 0.5,
) -> DataFrame:
    """Add ``lang_pred``, its calibrated probability ``score``, and ``rejected``, using only each row's full text.

    A text is rejected if its score is below ``min_score``, or if the fraction of its subwords seen in training
    is below ``min_known_ratio`` (for example, an unseen script). Rejected texts still get the most likely
    language, with ties resolved to the first.

    All rows are returned. Null texts and texts without letters are labelled ``und`` with score 0 and rejected.
    If ``model`` is None, all texts are labelled ``und`` and only those without letters are rejected.
    """
    if model is None:
        has_letter = sanitized_text().rlike(r"\p{L}")
        return docs.withColumns(
            {"lang_pred": lit(UNDETERMINED), "score": lit(0.0), "rejected": ~has_letter}
        )
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_languages(texts: list[bytes]) -> Iterator[tuple[str, float, bool]]:
        for prediction in map(broadcast_model.value.classify, texts):
            language, score, known_ratio = prediction or (UNDETERMINED, 0.0, 0.0)
            yield language, score, prediction is None or score < min_score or known_ratio < min_known_ratio

    return expand_struct(
        docs,
        map_texts(
            docs.sparkSession,
            predict_languages,
            "lang_pred string, score double, rejected boolean",
        ),
    )


def _sample_spans(buckets: np.ndarray, max_subwords: int) -> np.ndarray:
    if len(buckets) <= max_subwords:
        return buckets
    span_size = max(max_subwords // _SPANS_PER_EXAMPLE, 1)
    starts = np.linspace(0, len(buckets) - span_size, max_subwords // span_size).astype(
        np.int64
    )
    return buckets[concat_ranges(starts, np.full(len(starts), span_size))]
