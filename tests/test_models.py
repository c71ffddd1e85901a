"""Validate the models against single-node NumPy and pandas references and holdout data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from tests.compare import assert_same_rows, collect_rows, run_duckdb
from tests.samples import to_frame
from tiffin.functions.duckdb_sql import key, canonicalize_labels
from tiffin.models.customers import customer_segments, loyalty_propensity
from tiffin.models.effects import adjusted_delay_effects, adjusted_restaurant_ratings
from tiffin.models.prediction import delay_prediction, late_risk_prediction
from tiffin.models.satisfaction import satisfaction_regression
from tiffin.schema import CUSTOMERS, DELIVERIES, FEEDBACK, ORDERS
from tiffin.sources.warehouse import open_tables

DELAY_FACTORS = [
    "traffic_condition",
    "weather_condition",
    "delivery_method",
    "route_id",
    "restaurant_id",
]


def read(folder, sql):
    return run_duckdb(folder, sql).to_pandas()


def test_delay_effects_match_least_squares_fit(spark, folder):
    levels = ", ".join(
        f"coalesce({factor}::VARCHAR, 'null') AS {factor}" for factor in DELAY_FACTORS
    )
    data = read(
        folder,
        f"""SELECT {levels}, delivery_delay::DOUBLE AS y FROM {canonicalize_labels('wh_orders', 'delivery_method')}
            JOIN {canonicalize_labels('wh_deliveries', *DELAY_FACTORS[:2])} USING (order_id) WHERE y IS NOT NULL""",
    )
    actual = adjusted_delay_effects(spark, folder).toPandas().fillna({"level": "null"})
    assert len(actual) == data[DELAY_FACTORS].nunique().sum()
    if data.empty:
        return

    fitted = data.y.mean()
    for factor, rows in actual.set_index("level").groupby("factor"):
        raw_stats = data.groupby(factor).y.agg(["size", "mean"]).loc[rows.index]
        np.testing.assert_allclose(
            rows[["n_deliveries", "raw_avg_delay"]], raw_stats, atol=1e-9
        )
        effects = data[factor].map(rows.effect)
        assert effects.mean() == pytest.approx(0, abs=1e-6)
        fitted = fitted + effects
    design = pd.get_dummies(data[DELAY_FACTORS]).to_numpy(float)
    np.testing.assert_allclose(
        fitted, design @ np.linalg.lstsq(design, data.y)[0], atol=1e-4
    )


def test_adjusted_ratings_match_ridge_solution(spark, folder):
    data = read(
        folder,
        """SELECT customer_id, restaurant_id, customer_rating::DOUBLE AS y
           FROM wh_orders JOIN wh_feedback USING (order_id) WHERE y IS NOT NULL""",
    )
    effect = 0 * data.y
    for factor in ["customer_id", "restaurant_id"] * 100:
        residuals = (data.y - data.y.mean() - effect).groupby(data[factor])
        effect = residuals.transform("sum") / (residuals.transform("size") + 5)
    expected = data.assign(adjusted=data.y.mean() + effect).groupby("restaurant_id")

    actual = (
        adjusted_restaurant_ratings(spark, folder)
        .toPandas()
        .set_index("restaurant_id")
        .sort_index()
    )
    assert actual.n_ratings.to_dict() == expected.size().to_dict()
    np.testing.assert_allclose(actual.raw_rating, expected.y.mean())
    np.testing.assert_allclose(
        actual.adjusted_rating, expected.adjusted.mean(), rtol=5e-4
    )


def test_satisfaction_coefficients_match_ols(spark, generated):
    score_columns = ["food_freshness", "packaging_quality"]
    data = read(
        generated, f"FROM {canonicalize_labels('wh_feedback', 'food_temperature')}"
    )
    data = data[[*score_columns, "food_temperature", "customer_satisfaction"]].dropna()
    dummies = pd.get_dummies(data.food_temperature).drop(
        columns=data.food_temperature.mode()[0]
    )
    design = np.c_[np.ones(len(data)), data[score_columns], dummies]
    y = data.customer_satisfaction
    coefficients = np.linalg.lstsq(design, y)[0]
    r2 = float(1 - np.var(y - design @ coefficients) / np.var(y))
    terms = [(term, None) for term in ("intercept", *score_columns)] + [
        ("food_temperature", t) for t in dummies
    ]
    expected = [
        (*term, float(b), r2, len(data)) for term, b in zip(terms, coefficients)
    ]
    assert_same_rows(satisfaction_regression(spark, generated), expected)


def fit_satisfaction_regression(spark, scores, n_partitions):
    rows = [
        (str(n), None, y, temp, freshness, packaging, None)
        for n, (y, temp, freshness, packaging) in enumerate(scores)
    ]
    return satisfaction_regression(
        spark, {FEEDBACK: to_frame(spark, FEEDBACK, rows).repartition(n_partitions)}
    )


@pytest.mark.parametrize("n_rows, n_partitions", [(0, 1), (49, 1), (147, 3), (300, 4)])
@pytest.mark.parametrize(
    "scores_of",
    [
        lambda n: (n % 4, "Hot", n % 5, 3 * (n % 5) + 1),
        lambda n: (n % 4, "Hot", 1, n % 5),
        lambda n: (n % 4, "Hot", n % 5, 3),
        lambda n: (n % 4, f"T{n % 2}", 1 + n % 2, n % 5),
        lambda n: (n % 4, f"T{n % 11}", n % 5, n % 11 - 7 * (n % 5)),
    ],
)
def test_rank_deficient_design_returns_no_coefficients(
    spark, scores_of, n_rows, n_partitions
):
    assert fit_satisfaction_regression(
        spark, map(scores_of, range(n_rows)), n_partitions
    ).isEmpty()


@pytest.mark.parametrize("n_rows, n_partitions", [(98, 1), (147, 3), (300, 4)])
def test_constant_satisfaction_has_null_r2(spark, n_rows, n_partitions):
    fit = fit_satisfaction_regression(
        spark,
        [(1, "hot" if n % 2 else "Cold", n % 3, n % 5) for n in range(n_rows)],
        n_partitions,
    )
    terms = [
        ("intercept", None, 1.0),
        ("food_freshness", None, 0.0),
        ("packaging_quality", None, 0.0),
    ]
    assert_same_rows(
        fit,
        [(*term, None, n_rows) for term in [*terms, ("food_temperature", "hot", 0.0)]],
    )


def test_ill_conditioned_fit_with_large_scores_is_exact(spark):
    int_max = 2**31 - 1
    fit = fit_satisfaction_regression(
        spark,
        [
            (3, "Hot", -int_max, -int_max),
            (3, "Hot", int_max, int_max),
            (4, "Hot", int_max, int_max - 1),
        ],
        2,
    )
    terms = [("intercept", 3.0), ("food_freshness", 1.0), ("packaging_quality", -1.0)]
    assert_same_rows(
        fit, [(term, None, coefficient, 1.0, 3) for term, coefficient in terms]
    )


def test_propensity_gaps_match_maximum_likelihood_fit(spark, generated):
    data = read(
        generated,
        """SELECT customer_id, loyalty_program, age, order_history, avg(order_value) AS order_value,
                  count(*) AS order_count
           FROM wh_customers JOIN wh_orders USING (customer_id) GROUP BY ALL""",
    ).dropna()
    design = np.c_[np.ones(len(data)), data.age, data.order_history]
    is_member = data.loyalty_program.to_numpy()
    coefficients = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-design @ coefficients))
        coefficients += np.linalg.solve(
            design.T * (p * (1 - p)) @ design, design.T @ (is_member - p)
        )

    def mean_diff(values, weights):
        return float(
            np.average(values, weights=weights * is_member)
            - np.average(values, weights=weights * ~is_member)
        )

    expected = [
        (m, len(data), mean_diff(data[m], 1), mean_diff(data[m], abs(is_member - p)))
        for m in data.columns[-2:]
    ]
    assert_same_rows(loyalty_propensity(spark, generated), expected)


@pytest.mark.parametrize("kept", ["false", "loyalty_program", "true"])
def test_propensity_handles_empty_group_or_no_finite_fit(spark, awkward, kept):
    tables = dict(open_tables(spark, awkward))
    rows = loyalty_propensity(
        spark, tables | {CUSTOMERS: tables[CUSTOMERS].where(kept)}
    ).collect()
    assert [row.raw_gap is None for row in rows] == [kept != "true"] * 2


def held_out(folder, predictions):
    """Return holdout predictions with known delays, joined to the training means for the same traffic and weather."""
    baselines = read(
        folder,
        f"""SELECT order_id, delivery_delay::DOUBLE AS y, avg(y) FILTER (is_past) OVER pair AS mean_delay,
                   avg((y >= 15)::INT) FILTER (is_past) OVER pair AS late_share
            FROM wh_deliveries JOIN (SELECT order_id, order_time < '2023-10-01' AS is_past FROM wh_orders)
                 USING (order_id)
            WINDOW pair AS (PARTITION BY {key('traffic_condition')}, {key('weather_condition')})
            QUALIFY NOT is_past""",
    )
    predictions_pdf = predictions.toPandas()
    assert sorted(predictions_pdf.order_id) == sorted(baselines.order_id)
    assert np.isfinite(predictions_pdf.iloc[:, -1]).all()
    return predictions_pdf.merge(baselines).dropna()


def test_delay_predictions_beat_baseline_mae(spark, generated):
    holdout = held_out(generated, delay_prediction(spark, generated))
    assert (holdout.delivery_delay.astype(float) == holdout.y).all()
    assert (
        abs(holdout.predicted_delay - holdout.y).mean()
        <= 0.9 * abs(holdout.mean_delay - holdout.y).mean()
    )


def test_late_risk_is_calibrated_and_beats_baseline_brier_score(spark, generated):
    holdout = held_out(generated, late_risk_prediction(spark, generated))
    is_late = holdout.y >= 15
    assert (holdout.is_late == is_late).all() and holdout.p_late.between(0, 1).all()
    assert holdout.p_late.mean() == pytest.approx(is_late.mean(), abs=0.02)
    assert ((holdout.p_late - is_late) ** 2).mean() <= 0.95 * (
        (holdout.late_share - is_late) ** 2
    ).mean()


@pytest.mark.parametrize("predict", [delay_prediction, late_risk_prediction])
def test_holdout_delays_do_not_leak_into_predictions(spark, awkward, predict):
    tables = dict(open_tables(spark, awkward))
    masked_delay = expr("IF(order_id IN ('O6', 'O7'), NULL, delivery_delay)")
    masked_tables = tables | {
        DELIVERIES: tables[DELIVERIES].withColumn("delivery_delay", masked_delay)
    }
    original, masked = (
        predict(spark, source).drop("delivery_delay", "is_late")
        for source in (tables, masked_tables)
    )
    held_out(awkward, original)
    assert_same_rows(original, masked)


@pytest.mark.parametrize("predict", [delay_prediction, late_risk_prediction])
@pytest.mark.parametrize(
    "past, n_rows", [("false", 0), ("order_id = 'O3'", 2), ("order_id = 'O1'", 2)]
)
def test_predictions_with_zero_or_one_training_row(
    spark, awkward, predict, past, n_rows
):
    tables = dict(open_tables(spark, awkward))
    orders = tables[ORDERS].where(f"{past} OR month(order_time) >= 10")
    predictions = [
        row[-1] for row in collect_rows(predict(spark, tables | {ORDERS: orders}))
    ]
    assert len(predictions) == n_rows and np.isfinite(predictions).all()


def test_delay_prediction_fits_high_cardinality_methods_without_clipping(
    spark, as_if_large
):
    df = spark.range(1_500 * 8).selectExpr(
        "string(id) AS order_id",
        "id % 7 AS restaurant_id",
        "IF(id < 1500 * 7, TIMESTAMP_NTZ '2023-01-01', TIMESTAMP_NTZ '2023-12-01') AS order_time",
        "'method ' || id % 1500 AS delivery_method",
        "IF(id % 1501 = 7, 400, pmod(hash(id), 10)) AS delivery_distance",
        "IF(id % 1500 = 0, 900, id % 1500 % 40) + 2 * delivery_distance AS delivery_delay",
    )
    constants = (
        "'Low' AS traffic_condition",
        "'Dry' AS weather_condition",
        "1 AS route_id",
        "false AS traffic_avoidance",
    )
    deliveries = df.selectExpr(
        "order_id",
        "delivery_distance",
        "delivery_delay",
        "0.5 AS route_efficiency",
        *constants,
    )
    tables = {
        ORDERS: df.drop("delivery_distance", "delivery_delay"),
        DELIVERIES: deliveries,
    }
    errors = [
        abs(row.predicted_delay - row.delivery_delay)
        for row in delay_prediction(spark, tables).collect()
    ]
    assert len(errors) == 1_500 and max(errors) < 3


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, size):
    folder = str(data_root / size)
    segments = customer_segments(spark, folder)
    features_sql = """SELECT customer_id, loyalty_program, count(*), avg(order_value),
                       (SELECT max(order_time)::DATE FROM wh_orders) - max(order_time)::DATE
                FROM wh_customers JOIN wh_orders USING (customer_id) GROUP BY 1, 2"""
    assert_same_rows(segments.drop("segment"), run_duckdb(folder, features_sql))

    data = segments.toPandas()
    features = np.c_[
        np.log(data.n_orders), np.log1p(data.avg_order_value.clip(0)), data.idle_days
    ]
    features = (features - features.mean(0)) / features.std(0)
    assert set(data.segment) == set(range(5))
    centroids = pd.DataFrame(features).groupby(data.segment).mean().to_numpy()
    nearest = ((features[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest == data.segment).mean() >= 0.97
    assert ((features - centroids[data.segment]) ** 2).sum() <= 0.45 * (
        features**2
    ).sum()


def test_fewer_customers_than_segments(spark, awkward, empty):
    assert sorted(
        row.segment for row in customer_segments(spark, awkward).collect()
    ) == [0, 1, 2]
    assert customer_segments(spark, empty).isEmpty()


def test_single_outlier_does_not_collapse_other_segments(spark):
    values = [f"{20 + cents / 100:.2f}" for cents in range(200)] + ["99999999.99"]
    orders = [
        (f"O{n}", f"C{n}", 1, "2023-05-05", value, "Bike")
        for n, value in enumerate(values)
    ]
    customers = [
        (f"C{n}", None, None, None, None, None, False, None) for n in range(len(values))
    ]
    tables = {
        ORDERS: to_frame(spark, ORDERS, orders),
        CUSTOMERS: to_frame(spark, CUSTOMERS, customers),
    }
    sizes = customer_segments(spark, tables).groupBy("segment").count().collect()
    assert (
        sorted(segment for segment, _ in sizes) == list(range(5))
        and min(size for _, size in sizes) == 1
    )
