"""Tests that each replayed stream returns the same rows as its reference SQL."""

import pytest

from tests.compare import assert_matches_sql
from tiffin.streaming import duckdb_sql, replays

REFERENCE_SQL = {
    replays.feed_load: duckdb_sql.LOADED_ORDERS,
    replays.delay_figures: duckdb_sql.FEED_DELAY_DRIVERS,
    replays.late_alerts: duckdb_sql.LATE_ALERTS,
    replays.order_completion: duckdb_sql.ORDER_STATUS,
    replays.daily_revenue: duckdb_sql.CITY_DAILY_REVENUE,
}


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_sql(results, query, sample):
    assert_matches_sql(results[query, sample].result(), sample, REFERENCE_SQL[query])
