"""Check that physical plans scale: few shuffles, pruned scans and no execution outside the JVM."""

import re

import pytest

from tests.compare import get_physical_plan
from tiffin.analytics import analysis, reports, views
from tiffin.operators.broadcasting import BROADCAST_BYTES
from tiffin.plans import cleaning, feed_quality

UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def get_scanned_columns(df):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_physical_plan(df, "formatted")
    )
    return {column for schema in schemas for column in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    "query", dict.fromkeys([*views.VIEWS.values(), *analysis.RESULT_QUERIES.values()])
)
def test_reports_use_only_equi_joins_and_built_in_functions(
    spark, awkward, as_if_large, query
):
    plan = get_physical_plan(query(spark, awkward))
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


@pytest.mark.parametrize("view", views.VIEWS.values())
def test_views_do_not_broadcast_above_threshold(spark, awkward, as_if_large, view):
    assert "Broadcast" not in get_physical_plan(view(spark, awkward))


@pytest.mark.parametrize("view", views.VIEWS.values())
def test_order_tables_are_not_auto_broadcast(spark, generated, view):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES, "5000")
    assert "BroadcastHashJoin [order_id#" not in get_physical_plan(
        view(session, generated)
    )


def test_lookup_tables_are_explicitly_broadcast(spark, generated, as_if_large):
    spark.conf.set(BROADCAST_BYTES, "5000")
    join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)#",
        get_physical_plan(views.order_summary(spark, generated)),
    )
    assert sorted(join_keys) == ["cuisine_id", "location_id", "route_id"]


@pytest.mark.parametrize(
    "query, n_shuffles",
    [
        (cleaning.clean_feed, 1),
        (feed_quality.ignored_corrections, 1),
        (feed_quality.coercion_report, 1),
        (feed_quality.audit_not_null, 1),
        (feed_quality.audit_type_limits, 0),
    ],
)
def test_feed_is_shuffled_at_most_once(spark, awkward, query, n_shuffles):
    assert get_physical_plan(query(spark, awkward)).count("Exchange") == n_shuffles


def test_duplicate_orders_are_dropped_before_shuffle(spark, awkward):
    pre_shuffle_plan = get_physical_plan(cleaning.clean_feed(spark, awkward)).partition(
        "Exchange"
    )[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_report_parameter_is_pushed_down_to_scan(spark, awkward):
    assert "EqualTo(restaurant_id,2)" in get_physical_plan(
        reports.restaurant_report(spark, awkward, 2), "formatted"
    )


def test_stored_customer_id_variants_are_pushed_down_to_orders_scan(spark, awkward):
    plan = get_physical_plan(
        reports.customer_profile(spark, awkward, "Cust000001"), "formatted"
    )
    filters = re.findall(r"wh_orders.*\nPushedFilters: (.*)", plan)
    assert filters and all(
        "In(customer_id, [CUST000001,cust000001])" in pushed for pushed in filters
    )
