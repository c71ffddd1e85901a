"""Quality rules with adaptive thresholds for each language and source.

Each ratio is summarized per group in a quantile sketch: counts per logarithmic bin, as in DDSketch
(Masson et al., 2019). The sketches merge by addition, so they are pre-aggregated before the shuffle,
don't depend on partitioning, and roll up to the language or corpus level. A document fails if a ratio
is outside the outlier thresholds (Tukey fences) derived from its group's quartiles, so almost nothing
is dropped from a clean group.
"""

from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    expr,
    floor,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    when,
)

from tiffin.llm.corpus import doc_id, unique_column_name
from tiffin.llm.text_statistics import TextCounts, add_text_counts, ratio
from tiffin.operators.skew import salted_join
from tiffin.sources.scratch import Scratch

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
BIN_WIDTH = 0.01


class OutlierRule(NamedTuple):
    """Outlier threshold settings for a ratio, on the scale ``log(ratio + offset)``.

    The offset dampens differences between values near zero. Each threshold is at least a factor of
    ``min_factor`` from its quartile, even if a group has very little variance.
    """

    ratio: str
    offset: float
    min_factor: float
    has_low: bool
    has_high: bool


RULES = (
    OutlierRule("word_length", offset=1.0, min_factor=1.4, has_low=True, has_high=True),
    OutlierRule(
        "letter_share", offset=0.1, min_factor=1.2, has_low=True, has_high=False
    ),
    OutlierRule(
        "symbol_share", offset=0.02, min_factor=2.5, has_low=False, has_high=True
    ),
    OutlierRule(
        "capital_share", offset=0.1, min_factor=2.5, has_low=False, has_high=True
    ),
    OutlierRule(
        "top_word_share", offset=0.1, min_factor=2.2, has_low=False, has_high=True
    ),
    OutlierRule(
        "dup_line_share", offset=0.5, min_factor=2.0, has_low=False, has_high=True
    ),
)


def evaluate_quality(
    docs: DataFrame, *, min_docs: int = 50, spread: float = 3.0
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, the ``TextCounts`` and the ``apply_thresholds`` result for each row.

    Texts are read once and never shuffled. A null or empty text has no words and fails. A null language
    or source forms its own group, duplicate rows are each counted, and other columns are ignored.
    """
    scratch = Scratch(docs.sparkSession)
    doc_stats = scratch.keep(
        add_text_counts(docs).select(doc_id(), *_group_columns(), *TextCounts._fields)
    )
    return apply_thresholds(
        doc_stats,
        scratch.keep(fit_thresholds(sketch_ratios(doc_stats), min_docs, spread)),
    )


def filter_by_quality(docs: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Return the rows that pass the base rules and the precomputed thresholds, with all their columns."""
    rows = docs.select(struct("*").alias("row"), "doc_id", "lang", "source", "text")
    return (
        apply_thresholds(add_text_counts(rows), thresholds)
        .filter("kept")
        .select("row.*")
    )


def sketch_ratios(doc_stats: DataFrame) -> DataFrame:
    """Build quantile sketches over the documents that pass the base rules.

    Returns ``lang``, ``source``, ``ratio``, ``bin`` and ``n_docs``. To merge the sketches of several
    batches, union their rows.
    """
    bins = [
        floor(F.log(ratio(rule.ratio) + rule.offset) / BIN_WIDTH).alias(rule.ratio)
        for rule in RULES
    ]
    return (
        doc_stats.filter(~_fails_base_rules())
        .select(*_group_columns(), *bins)
        .unpivot(["lang", "source"], None, "ratio", "bin")
        .groupBy("lang", "source", "ratio", "bin")
        .agg(count("*").alias("n_docs"))
    )


def fit_thresholds(
    sketches: DataFrame, min_docs: int = 50, spread: float = 3.0
) -> DataFrame:
    """Return one row per ``lang`` and ``source``, where ``fences`` maps each ratio to ``low`` and ``high`` thresholds.

    Thresholds lie ``spread`` interquartile ranges beyond the quartiles. A group with fewer than ``min_docs``
    documents falls back to its language's quartiles, or to the corpus's if the language is also too small.
    """
    by_group = _compute_quartiles(sketches, "own", "lang", "source")
    by_language = _compute_quartiles(sketches, "language", "lang")
    join_condition = by_group.lang.eqNullSafe(col("of_lang")) & (
        by_group.ratio == col("of_ratio")
    )
    quartiles = (
        by_group.join(
            by_language.toDF("of_lang", "of_ratio", "language"), join_condition
        )
        .join(broadcast(_compute_quartiles(sketches, "corpus")), "ratio")
        .withColumn(
            "usual",
            when(col("own.n_docs") >= min_docs, col("own"))
            .when(col("language.n_docs") >= min_docs, col("language"))
            .otherwise(col("corpus")),
        )
    )
    bounds = coalesce(
        *(
            when(col("ratio") == rule.ratio, _compute_thresholds(rule, spread))
            for rule in RULES
        )
    )
    thresholds = map_from_entries(sort_array(collect_list(struct("ratio", bounds))))
    return quartiles.groupBy("lang", "source").agg(thresholds.alias("fences"))


def apply_thresholds(doc_stats: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``failed_rules`` and ``kept``, which is true if no rule failed.

    The base rules apply to all groups: at least 20 words, and at most 30% of them in repeated spans. A
    ratio exactly at a threshold passes, as do all ratios in a group without thresholds.
    """
    group_col = unique_column_name(doc_stats, "_group")
    thresholds_col = unique_column_name(doc_stats, "_fences")
    join_key = to_json(array(*_group_columns()))
    group_thresholds = thresholds.select(
        join_key.alias(group_col), col("fences").alias(thresholds_col)
    )

    def flag_violation(name: str) -> Column:
        return when(
            (ratio(name) < col(thresholds_col)[name].low)
            | (ratio(name) > col(thresholds_col)[name].high),
            name,
        )

    failed_rules = array_compact(array(*(flag_violation(rule.ratio) for rule in RULES)))
    return (
        salted_join(
            doc_stats.withColumn(group_col, join_key),
            group_thresholds,
            group_col,
            "left",
            spread_by="doc_id",
        )
        .withColumns({"base_failed": _fails_base_rules(), "failed_rules": failed_rules})
        .withColumn("kept", expr("NOT base_failed AND size(failed_rules) = 0"))
        .drop(group_col, thresholds_col)
    )


def _group_columns() -> list[Column]:
    return [col(name).cast("string").alias(name) for name in ("lang", "source")]


def _fails_base_rules() -> Column:
    return (col("n_words") < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    )


def _compute_quartiles(sketches: DataFrame, output_col: str, *keys: str) -> DataFrame:
    """Merge sketches by ``keys`` and ratio, and return the document count and quartiles in the struct ``output_col``."""
    merged = sketches.groupBy(*keys, "ratio", "bin").agg(
        F.sum("n_docs").alias("n_docs")
    )
    window = Window.partitionBy(*keys, "ratio")
    cdf = merged.withColumn(
        "share",
        F.sum("n_docs").over(window.orderBy("bin")) / F.sum("n_docs").over(window),
    )

    def quantile(probability: float) -> Column:
        return (F.min(when(col("share") >= probability, col("bin"))) + 0.5) * BIN_WIDTH

    summary = struct(
        F.sum("n_docs").alias("n_docs"),
        quantile(0.25).alias("lower"),
        quantile(0.75).alias("upper"),
    )
    return cdf.groupBy(*keys, "ratio").agg(summary.alias(output_col))


def _compute_thresholds(rule: OutlierRule, spread: float) -> Column:
    lower = col("usual.lower")
    upper = col("usual.upper")
    margin = greatest(spread * (upper - lower), lit(log(rule.min_factor)))
    return struct(
        when(lit(rule.has_low), exp(lower - margin) - rule.offset).alias("low"),
        when(lit(rule.has_high), exp(upper + margin) - rule.offset).alias("high"),
    )
