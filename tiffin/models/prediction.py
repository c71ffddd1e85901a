"""Predict delivery delay and late-delivery risk for new orders from historical deliveries.

A ridge regression covers the conditions, method, route, distance and efficiency score, plus a
per-restaurant effect, such as a slow kitchen. Every level gets an effect, regardless of cardinality.
Only delays of orders before the cutoff are used for training.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    rint,
    when,
)

from tiffin.analytics.common import get_delivered_orders, is_late
from tiffin.functions.labels import label_key
from tiffin.functions.times import truncate_to_day
from tiffin.models.additive import AdditiveModel
from tiffin.models.regression import fit_probability
from tiffin.operators.skew import build_hot_keys_subquery, salted_join
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Source, open_tables

DEFAULT_CUTOFF = date(2023, 10, 1)

# Categorical features and interactions. Each level gets its own coefficient.
_CATEGORIES = (
    ("traffic_condition",),
    ("weather_condition",),
    ("delivery_method",),
    ("route_id",),
    ("traffic_condition", "traffic_avoidance"),
)
_MEASURES = ("delivery_distance", "route_efficiency")

_RIDGE_PENALTY = 0.02

# The fit has converged when no term, updated on its own, would change by more than this many minutes.
_TOLERANCE = 1e-3

# A restaurant's effect is shrunk as if it had this many extra deliveries with zero residual.
_RESTAURANT_PRIOR = 10


def delay_prediction(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the actual and predicted delay of each delivered order placed on or after the cutoff."""
    predictions = predict_delays(
        get_delivered_orders(open_tables(spark, source)), cutoff
    )
    return predictions.filter("NOT is_past").select(
        "order_id", "delivery_delay", "predicted_delay"
    )


def late_risk_prediction(
    spark: SparkSession, source: Source, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Return the late flag and its predicted probability for each delivered order placed on or after the cutoff.

    A logistic regression, fitted on the training orders, converts the predicted delay to a probability.
    """
    predictions = predict_delays(
        get_delivered_orders(open_tables(spark, source)), cutoff
    ).withColumns(
        {"is_late": is_late(), "minutes": rint(col("predicted_delay") * 10) / 10}
    )
    train_df = predictions.filter("is_past")
    risk = (
        lit(0.0)
        if train_df.isEmpty()
        else fit_probability(train_df, "is_late", ["minutes"])
    )
    return predictions.filter("NOT is_past").select(
        "order_id", "is_late", risk.alias("p_late")
    )


def predict_delays(deliveries: DataFrame, cutoff: date) -> DataFrame:
    """Return the ``predicted_delay`` of delivered orders, with ``is_past`` marking the training rows.

    Training rows use a leave-one-out restaurant effect, so their predictions are about as accurate
    as those for new orders. The result is empty if there is no training data.
    """
    scratch = Scratch(deliveries.sparkSession)
    output_cols = ["order_id", "is_past", "delivery_delay"]
    label_keys = {
        column: label_key(f"string({column})")
        for columns in _CATEGORIES
        for column in columns
    }
    examples = scratch.keep(
        deliveries.withColumns(
            {"is_past": truncate_to_day("order_time") < cutoff, **label_keys}
        )
        .filter("NOT is_past OR delivery_delay IS NOT NULL")
        .select(*output_cols, "restaurant_id", *label_keys, *_MEASURES)
    )
    train_df = examples.filter("is_past")
    n_train, *means = train_df.agg(
        count("*"), *(avg(col(name).cast("double")) for name in _MEASURES)
    ).first()
    if not n_train:
        return examples.limit(0).select(*output_cols, lit(0.0).alias("predicted_delay"))

    # Impute missing numeric features with the training mean.
    centred = {
        name: coalesce(col(name) - lit(mean), lit(0.0))
        for name, mean in zip(_MEASURES, means)
    }
    levels = array(
        [
            concat_ws(":", lit(str(index)), *columns)
            for index, columns in enumerate(_CATEGORIES)
        ]
    )
    examples = examples.withColumns(
        {**centred, "levels": levels, "target": col("delivery_delay").cast("double")}
    )
    examples = examples.selectExpr(
        *output_cols, "restaurant_id AS group", "levels", *_MEASURES, "target"
    )
    with Scratch(deliveries.sparkSession) as fit_scratch:
        model = AdditiveModel(
            examples.filter("is_past"),
            fit_scratch,
            _RIDGE_PENALTY,
            _RESTAURANT_PRIOR,
            _MEASURES,
        )
        effects = scratch.keep(
            model.level_effects(F.max(F.abs("residual") / col("diagonal")) < _TOLERANCE)
        )
        restaurant_effects = scratch.keep(model.group_effects(effects))

    scored_df = _add_expected_delay(examples, model.mean, effects)
    weight = col("n") + _RESTAURANT_PRIOR
    residual = col("target") - col("expected")
    effect = when(
        col("is_past"), (col("effect") * weight - residual) / (weight - 1)
    ).otherwise(col("effect"))
    return salted_join(
        scored_df, restaurant_effects, "group", "left", spread_by="order_id"
    ).select(
        *output_cols,
        (col("expected") + coalesce(effect, lit(0.0))).alias("predicted_delay"),
    )


def _add_expected_delay(
    examples: DataFrame, mean: float, effects: DataFrame
) -> DataFrame:
    """Add the ``expected`` delay at an average restaurant. Levels unseen in training contribute zero."""
    slopes = effects.filter(col("level").isin(*_MEASURES)).collect()
    scored_df = examples.withColumn(
        "expected", sum((col(row.level) * row.effect for row in slopes), lit(mean))
    )
    for index in range(len(_CATEGORIES)):
        level = col("levels")[index]
        hot_keys = build_hot_keys_subquery(
            examples.withColumn("level", level), "level", spread_by="order_id"
        )
        scored_df = salted_join(
            scored_df.withColumn("level", level),
            effects,
            "level",
            "left",
            spread_by="order_id",
            hot=hot_keys,
        ).selectExpr(*examples.columns, "expected + coalesce(effect, 0) AS expected")
    return scored_df
