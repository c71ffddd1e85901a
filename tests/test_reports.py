"""Test the sort orders, parameters and entry points of the analytics layer."""

from decimal import Decimal

import pytest
from pyspark.errors import ParseException

from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
)
from tests.samples import (
    EDGE_CASE_TABLES,
    make_feed_row,
    to_frame,
    write_warehouse_export,
)
from tests.work import spark_work
from tiffin.analytics import (
    analysis,
    catalog,
    charts,
    common,
    delay,
    duckdb_sql,
    loyalty,
    questions,
    reports,
    satisfaction,
    views,
)
from tiffin.analytics.procedures import call_report
from tiffin.errors import MissingTableError, ReportCallError
from tiffin.plans.loading import load_feed
from tiffin.schema import CUSTOMERS, DELIVERIES, ORDERS, RESTAURANTS
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import open_tables, create_shallow_clone


def make_delivery_row(order_id, delay_minutes, efficiency=None):
    return (order_id, None, None, delay_minutes, None, None, None, efficiency, None)


@pytest.mark.parametrize(
    "query, column",
    [
        (views.delay_drivers, "avg_delay_min"),
        (views.route_performance, "avg_delay_min"),
        (views.satisfaction_drivers, "avg_satisfaction"),
        (views.city_metrics, "total_revenue"),
        (reports.late_deliveries, "delivery_delay"),
        (reports.delivery_stats_by_method, "avg_delay_min"),
        (reports.top_food_items, "n_orders"),
        (satisfaction.best_quality_combination, "avg_satisfaction"),
    ],
)
def test_rows_are_sorted_descending(spark, generated, query, column):
    values = [row[column] for row in query(spark, generated).collect()]
    assert len(values) > 1
    assert values == sorted(
        values, key=lambda value: (value is not None, value), reverse=True
    )


def test_late_deliveries_returns_valid_rows_when_top_candidates_are_orphans(
    spark, tmp_path
):
    orphans = [make_delivery_row(f"LOST{number}", "500.00") for number in range(3000)]
    folder = write_warehouse_export(
        tmp_path,
        EDGE_CASE_TABLES | {DELIVERIES: EDGE_CASE_TABLES[DELIVERIES] + orphans},
    )
    assert [
        row.order_id for row in reports.late_deliveries(spark, folder).collect()
    ] == ["O1", "O5"]


@pytest.mark.parametrize(
    "query, sql",
    [
        (loyalty.loyalty_roi, duckdb_sql.LOYALTY_ROI),
        (loyalty.loyalty_gap_intervals, duckdb_sql.LOYALTY_GAP_INTERVALS),
        (loyalty.loyalty_reorder_gaps, duckdb_sql.LOYALTY_REORDER_GAPS),
        (questions.loyalty_spend_gap, duckdb_sql.LOYALTY_SPEND_GAP),
        (charts.chart_series, duckdb_sql.CHART_SERIES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_loyalty_group_without_orders(spark, tmp_path, query, sql):
    folder = write_warehouse_export(
        tmp_path,
        EDGE_CASE_TABLES
        | {
            CUSTOMERS: [EDGE_CASE_TABLES[CUSTOMERS][0], EDGE_CASE_TABLES[CUSTOMERS][-1]]
        },
    )
    assert_matches_sql(query(spark, folder), folder, sql)


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([("0.1", "3.30")], (1, None, None, None, None)),
        (
            [("0.1", "1.00"), ("0.1", "2.00"), ("0.1", "7.00")],
            (3, None, None, None, None),
        ),
        (
            [("0.1", "3.30"), ("0.2", "3.30"), ("0.7", "3.30")],
            (3, None, 0.0, 3.3, None),
        ),
        ([("0.1", "9.00"), ("0.2", "8.00")], (2, -1.0, -10.0, 10.0, 1.0)),
        ([("0.1", str(n % 17)) for n in range(300)], (300, None, None, None, None)),
        ([(f"0.{n % 9}", "3.30") for n in range(147)], (147, None, 0.0, 3.3, None)),
    ],
)
@pytest.mark.parametrize("n_partitions", [1, 3, 4])
def test_linear_fit_handles_degenerate_inputs(spark, pairs, expected, n_partitions):
    rows = [
        make_delivery_row(str(number), minutes, efficiency)
        for number, (efficiency, minutes) in enumerate(pairs)
    ]
    tables = {DELIVERIES: to_frame(spark, DELIVERIES, rows).repartition(n_partitions)}
    assert_same_rows(delay.efficiency_delay_fit(spark, tables), [expected])


def test_pivot_infers_columns(spark, awkward):
    pivot = charts.delay_pivot(spark, awkward, weather=None)
    assert pivot.columns == ["traffic_condition", "hail", "rainy", "sleet", "sunny"]
    assert ("HIGH", None, 16.66, None, None) in collect_rows(pivot)


def test_report_arguments_are_treated_as_literals(spark, awkward):
    assert (
        call_report(spark, awkward, "sp_restaurant_report", "2").first().n_orders == 3
    )
    assert call_report(spark, awkward, "sp_restaurant_report", 3).isEmpty()
    late_df = call_report(spark, awkward, "sp_late_deliveries", Decimal("14.99"))
    assert [row.order_id for row in late_df.collect()] == ["O1", "O5", "O6"]
    assert (
        call_report(spark, awkward, "sp_customer_profile", "ç4").first().n_orders == 0
    )
    assert call_report(
        spark, awkward, "sp_customer_profile", "x' OR '1' = '1"
    ).isEmpty()
    assert call_report(spark, awkward, "sp_top_food_items", 0).isEmpty()


@pytest.mark.parametrize(
    "name, argument",
    [
        ("sp_other", 1),
        ("sp_restaurant_report", None),
        ("sp_restaurant_report", "1 OR true"),
        ("sp_restaurant_report", True),
        ("sp_restaurant_report", 1.5),
        ("sp_late_deliveries", float("nan")),
        ("sp_customer_profile", 7),
        ("sp_delivery_stats_by_method", 1),
        ("sp_top_food_items", -1),
    ],
)
def test_invalid_report_calls_are_rejected(spark, awkward, name, argument):
    with pytest.raises(ReportCallError):
        call_report(spark, awkward, name, argument)


def test_views_reflect_subsequent_load(spark, awkward):
    location = create_shallow_clone(spark, awkward)
    count_sql = "WITH o AS (SELECT DISTINCT order_id FROM vw_order_summary) SELECT count(*) FROM o;"
    assert catalog.run_sql(spark, location, count_sql).first()[0] == 8
    load_feed(to_frame(spark, "order_feed", [make_feed_row(1, "NEW")]), location)
    assert spark.sql(count_sql).first()[0] == spark.table(ORDERS).count() == 9
    label_count_sql = "SELECT count(*) FROM wh_orders WHERE label_key(delivery_method) = :method -- any spelling"
    assert catalog.query_views(spark, label_count_sql, method="velo").first()[0] == 3


def test_views_reflect_commits_from_another_application(spark, awkward):
    location = create_shallow_clone(spark, awkward)
    catalog.register_views(spark, location)
    n_before = catalog.read_view(spark, "vw_order_summary").count()
    # A plain TableStore does not notify sessions of its commits, so it simulates a writer in another process.
    with TableStore(spark, location).draft() as txn:
        txn.append(
            ORDERS, to_frame(spark, ORDERS, [("NEW", *EDGE_CASE_TABLES[ORDERS][0][1:])])
        )
    assert catalog.read_view(spark, "vw_order_summary").count() == n_before + 1


def test_registering_views_and_building_query_trigger_no_jobs(
    spark, generated, as_if_large
):
    with spark_work(spark) as metrics:
        catalog.register_views(spark, generated)
        catalog.run_sql(spark, generated, "SELECT * FROM vw_order_summary")
    assert metrics.stages == []


@pytest.mark.parametrize(
    "report", [reports.restaurant_report, reports.customer_profile]
)
def test_report_skips_broadcast_above_order_threshold(
    spark, generated, as_if_large, monkeypatch, report
):
    expected = collect_rows(report(spark, generated))
    monkeypatch.setattr(common, "_FEW_ORDERS", 0)
    assert "Broadcast" not in get_physical_plan(report(spark, generated))
    assert collect_rows(report(spark, generated)) == expected


def test_sql_supports_report_calls_and_short_table_names(spark, awkward):
    assert (
        catalog.run_sql(spark, awkward, "CALL sp_restaurant_report(2);")
        .first()
        .n_orders
        == 3
    )
    assert (
        catalog.run_sql(spark, awkward, "call sp_customer_profile ('C4')").first().age
        == 20
    )
    assert catalog.run_sql(
        spark, awkward, "CALL sp_customer_profile('x'' OR ''1'' = ''1')"
    ).isEmpty()
    assert (
        catalog.run_sql(spark, awkward, "CALL sp_delivery_stats_by_method()").count()
        == 4
    )
    cities_sql = "SELECT l.city FROM customers c JOIN wh_locations l ON c.location_id = l.location_id ORDER BY "
    by_label = f"{cities_sql} 1 DESC, string(city)"
    by_code_point = f"{cities_sql} string(city) DESC"
    assert collect_rows(catalog.run_sql(spark, awkward, by_label)) == [
        ("Birch",),
        ("alder",),
        ("Álder",),
    ]
    assert collect_rows(catalog.run_sql(spark, awkward, by_code_point)) == [
        ("Álder",),
        ("alder",),
        ("Birch",),
    ]


@pytest.mark.parametrize(
    "text", ["DROP VIEW wh_orders", "INSERT INTO wh_restaurants VALUES (5)", "SET a=b"]
)
def test_non_query_statements_are_rejected(spark, text):
    with pytest.raises(ParseException):
        catalog.query_views(spark, text)


def test_analysis_requires_all_nine_tables(spark, awkward, tmp_path):
    tables = {
        name: df
        for name, df in open_tables(spark, awkward).items()
        if name != RESTAURANTS
    }
    with pytest.raises(MissingTableError, match=RESTAURANTS):
        analysis.run_analysis(spark, tables, str(tmp_path))
    assert not any(tmp_path.iterdir())
