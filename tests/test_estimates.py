"""Tests that sketch-based estimates match the exact results within their stated error bounds."""

import pytest

from tests.compare import assert_matches_sql, collect_rows, run_duckdb
from tiffin.analytics import estimates
from tiffin.functions.duckdb_sql import canonicalize_labels


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root):
    """Return the dataset path, using the largest generated dataset because sketches are exact on small inputs."""
    return (
        str(data_root / "sf0.1")
        if request.param == "large"
        else request.getfixturevalue(request.param)
    )


def test_approx_percentiles_are_within_rank_error_bound(spark, folder):
    sql = f"""SELECT traffic_condition, weather_condition, list(delivery_delay)
              FROM {canonicalize_labels('wh_deliveries', 'traffic_condition', 'weather_condition')}
              WHERE delivery_delay IS NOT NULL GROUP BY ALL"""
    delays_by_group = {row[:2]: row[2] for row in collect_rows(run_duckdb(folder, sql))}
    for traffic, weather, n, *percentiles in collect_rows(
        estimates.approx_delay_percentiles(spark, folder)
    ):
        delays = delays_by_group.pop((traffic, weather))
        assert n == len(delays) and percentiles == sorted(percentiles)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays) <= (quantile + 0.002) * n + 1
            )
            assert (
                sum(delay <= estimate for delay in delays) >= (quantile - 0.002) * n - 1
            )
    assert not delays_by_group


def test_approx_distinct_customer_counts_are_within_five_percent(spark, folder):
    sql = """SELECT restaurant_id, date_trunc('month', order_time)::DATE AS month, count(*),
                    count(DISTINCT customer_id)
             FROM wh_orders GROUP BY CUBE (restaurant_id, month) HAVING count(*) > 0"""
    exact_counts = {row[:3]: row[3] for row in collect_rows(run_duckdb(folder, sql))}
    for *group, estimate in collect_rows(
        estimates.approx_active_customers(spark, folder)
    ):
        assert estimate == pytest.approx(
            exact_counts.pop(tuple(group)), rel=0.05, abs=2
        )
    assert not exact_counts


def test_approx_frequent_food_items_match_exact_counts(spark, folder):
    sql = f"""SELECT food_item, count(*) AS approx_count, (SELECT count(*) FROM wh_order_items) AS n_total
              FROM {canonicalize_labels('wh_order_items', 'food_item')} GROUP BY 1 HAVING count(*) >= 0.005 * n_total"""
    assert_matches_sql(estimates.approx_frequent_food_items(spark, folder), folder, sql)
