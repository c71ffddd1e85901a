"""Tests that compaction preserves all rows and eliminates shuffles from joins on order_id."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, get_physical_plan
from tests.samples import make_feed_row, to_frame
from tiffin.analytics import duckdb_sql, views
from tiffin.plans import duckdb_sql as plans_sql
from tiffin.plans.deleting import count_rows_per_order, delete_orders
from tiffin.plans.loading import load_feed
from tiffin.plans.maintenance import compact_tables
from tiffin.schema import DELIVERIES, FEEDBACK, ORDERS, TABLES
from tiffin.sources.feeds import read_key_changes, read_order_feed
from tiffin.sources.warehouse import open_tables, create_shallow_clone

ORDER_SHUFFLE = "Exchange hashpartitioning(order_id"


@pytest.fixture(scope="module")
def compacted(spark, generated, tmp_path_factory):
    location = create_shallow_clone(
        spark, generated, str(tmp_path_factory.mktemp("compacted") / "it's here, 100%")
    )
    compact_tables(spark, location, rows_per_bucket=2_000)
    return location


def test_compaction_preserves_all_rows(spark, folder):
    location = create_shallow_clone(spark, folder)
    layout = {
        row.table_name: row
        for row in compact_tables(spark, location, rows_per_bucket=4_000).collect()
    }
    before = open_tables(spark, folder)
    after = open_tables(spark, location)
    for table in TABLES:
        assert_same_rows(after[table], before[table])
        assert layout[table].n_rows == before[table].count()
    assert (
        len({layout[table].n_buckets for table in (ORDERS, DELIVERIES, FEEDBACK)}) == 1
    )
    assert not [table for table in spark.catalog.listTables() if not table.isTemporary]


@pytest.mark.parametrize(
    "view, sql",
    [
        (views.delay_drivers, duckdb_sql.DELAY_DRIVERS),
        (views.city_metrics, duckdb_sql.CITY_METRICS),
    ],
    ids=["delay_drivers", "city_metrics"],
)
def test_reports_on_compacted_tables_avoid_order_id_shuffle(
    spark, generated, compacted, as_if_large, view, sql
):
    assert get_physical_plan(view(spark, generated)).count(ORDER_SHUFFLE) == 3
    assert ORDER_SHUFFLE not in get_physical_plan(view(spark, compacted))
    assert_matches_sql(view(spark, compacted), generated, sql)


def test_incremental_load_preserves_bucketing(spark, compacted, as_if_large):
    location = create_shallow_clone(spark, compacted)
    load_feed(
        to_frame(
            spark, "order_feed", [make_feed_row(1, "NEW", delivery_method="Kite")]
        ),
        location,
    )
    delay_drivers_df = views.delay_drivers(spark, location)
    assert ORDER_SHUFFLE not in get_physical_plan(delay_drivers_df)
    assert delay_drivers_df.where("delivery_method = 'Kite'").first().avg_rating == 5


@pytest.mark.parametrize("is_large", [False, True])
def test_load_into_compacted_tables_matches_reference_sql(
    spark, generated, compacted, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    location = create_shallow_clone(spark, compacted)
    report = load_feed(read_order_feed(spark, generated), location)
    assert_matches_sql(
        report.to_frame(spark), generated, plans_sql.INCREMENTAL_LOAD_COUNTS
    )
    metrics_sql = (
        f"SELECT * EXCLUDE (n_new_orders) FROM ({plans_sql.CITY_METRICS_AFTER_LOAD})"
    )
    assert_matches_sql(views.city_metrics(spark, location), generated, metrics_sql)
    assert not any(
        load_feed(read_order_feed(spark, generated), location).n_inserted.values()
    )
    counts_per_order = count_rows_per_order(open_tables(spark, location)).toPandas()
    assert (
        counts_per_order.order_id.is_unique
        and counts_per_order.n_orders.sum() == report.n_after[ORDERS]
    )


def test_table_rewrite_preserves_bucketing(spark, generated, compacted, as_if_large):
    location = create_shallow_clone(spark, compacted)
    delete_orders(read_key_changes(spark, generated), location)
    remaining_df = count_rows_per_order(open_tables(spark, location))
    assert_matches_sql(remaining_df, generated, plans_sql.ROWS_AFTER_ORDER_DELETION)
    assert ORDER_SHUFFLE not in get_physical_plan(views.delay_drivers(spark, location))
