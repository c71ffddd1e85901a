"""Estimate the effect of each food quality attribute on satisfaction, controlling for the others."""

from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from tiffin.functions.labels import label_key
from tiffin.operators.grouping import get_canonical_labels
from tiffin.operators.rows import literal_frame
from tiffin.schema import FEEDBACK
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Source, open_tables

# Aliases for the two predictors and the target, used to name their sum columns: ``f`` is the sum of
# freshness, and ``fy`` is the sum of freshness times satisfaction.
_VARIABLES = {
    "f": "food_freshness",
    "p": "packaging_quality",
    "y": "customer_satisfaction",
}
_PAIRS = [a + b for a, b in combinations_with_replacement(_VARIABLES, 2)]

_RESULT_SCHEMA = (
    "term string, level string, coefficient double, r2 double, n_rows bigint"
)


def satisfaction_regression(spark: SparkSession, source: Source) -> DataFrame:
    """Regress satisfaction on freshness, packaging and temperature using ordinary least squares.

    Temperature is categorical, with the most frequent value as the reference level. The two slopes come
    from the within-temperature scatter matrix, so one pass suffices for any number of temperatures.
    Incomplete feedback is excluded. Singularity is checked exactly; the result is empty if the fit is not unique.
    """
    level_sums = Scratch(spark).keep(
        _sums_per_temperature(open_tables(spark, source)[FEEDBACK])
    )
    # Temperatures with equal row counts share a denominator, and N rows have fewer than sqrt(2N) distinct counts.
    sums_by_count = (
        level_sums.groupBy("n")
        .agg(
            F.sum("n").alias("n_rows"),
            F.sum("y").alias("y"),
            *(F.sum(pair).alias(pair) for pair in _PAIRS),
            *(expr(f"sum({a} * {b}) AS {a}_times_{b}") for a, b in _PAIRS),
            F.min(struct("food_temperature", *_VARIABLES)).alias("first"),
        )
        .collect()
    )
    ff, fp, fy, pp, py, yy = (
        sum(
            Fraction(row[a + b]) - Fraction(row[f"{a}_times_{b}"]) / row.n
            for row in sums_by_count
        )
        for a, b in _PAIRS
    )
    if not (determinant := ff * pp - fp * fp):
        return literal_frame(spark, [], _RESULT_SCHEMA)
    slopes = {
        "f": (fy * pp - py * fp) / determinant,
        "p": (py * ff - fy * fp) / determinant,
    }

    n_rows, sum_y, sum_yy = (
        sum(int(row[name]) for row in sums_by_count) for name in ("n_rows", "y", "yy")
    )
    ss_total = sum_yy - Fraction(sum_y * sum_y, n_rows)
    r2 = (
        float(1 - (yy - slopes["f"] * fy - slopes["p"] * py) / ss_total)
        if ss_total
        else None
    )

    most_frequent = max(sums_by_count, key=lambda row: row.n)
    reference = most_frequent.first
    intercept = float(
        (
            int(reference.y)
            - sum(slope * int(reference[alias]) for alias, slope in slopes.items())
        )
        / most_frequent.n
    )
    level_intercept = (
        col("y") - sum(float(slope) * col(alias) for alias, slope in slopes.items())
    ) / col("n")
    temperature_effects = level_sums.filter(
        col("food_temperature") != reference.food_temperature
    ).select(
        lit("food_temperature"),
        "food_temperature",
        level_intercept - intercept,
        lit(r2),
        lit(n_rows),
    )
    terms = {"intercept": intercept} | {
        _VARIABLES[alias]: float(slope) for alias, slope in slopes.items()
    }
    term_rows = [
        (term, None, coefficient, r2, n_rows) for term, coefficient in terms.items()
    ]
    return literal_frame(spark, term_rows, _RESULT_SCHEMA).union(temperature_effects)


def _sums_per_temperature(feedback: DataFrame) -> DataFrame:
    """Aggregate complete rows by temperature into a count ``n`` and exact sums of the variables and their products."""
    decimal_cols = {
        alias: col(name).cast("decimal(18)") for alias, name in _VARIABLES.items()
    }
    return (
        feedback.dropna(subset=[*_VARIABLES.values(), "food_temperature"])
        .groupBy(label_key("food_temperature").alias("label_key"))
        .agg(
            count("*").alias("n"),
            *(F.sum(decimal_cols[alias]).alias(alias) for alias in _VARIABLES),
            *(F.sum(decimal_cols[a] * decimal_cols[b]).alias(a + b) for a, b in _PAIRS),
        )
        .join(get_canonical_labels(feedback, "food_temperature"), "label_key")
    )
