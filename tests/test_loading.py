"""Tests for load output and atomic commits."""

from datetime import datetime

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_TABLES, make_feed_row, to_frame
from tests.work import spark_work
from tiffin.errors import FeedLayoutError, IntegrityError, MissingTableError
from tiffin.plans import duckdb_sql, loading, rehearsals
from tiffin.plans.cleaning import clean_rows, valid_rows
from tiffin.plans.inserting import append_rows, insert_if_absent
from tiffin.plans.key_audits import audit_foreign_keys
from tiffin.plans.normalizing import Normalizer
from tiffin.plans.rehearsals import COMMON_TIME_FORMATS
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    ITEMS,
    LOCATIONS,
    ORDERS,
    ROUTES,
    TABLES,
)
from tiffin.sources.feeds import read_order_feed
from tiffin.sources.warehouse import Warehouse, open_tables, create_shallow_clone


def test_load_writes_merged_tables_and_is_idempotent(spark, awkward):
    feed_df = read_order_feed(spark, awkward)
    location = create_shallow_clone(spark, awkward)
    report = loading.load_feed(feed_df, location)
    assert (report.n_in, report.n_missing_key, report.n_duplicate) == (14, 2, 3)
    loaded_tables = open_tables(spark, location)
    for table in TABLES:
        merged_sql = getattr(duckdb_sql, table.replace("wh_", "merged_").upper())
        assert_matches_sql(
            loaded_tables[table],
            awkward,
            f"SELECT * EXCLUDE (is_new) FROM ({merged_sql})",
        )

    assert not any(
        loading.load_feed(feed_df.repartition(3), location).n_inserted.values()
    )
    assert open_tables(spark, location).version == loaded_tables.version


def test_initial_load_starts_surrogate_keys_at_one_and_leaves_no_orphans(
    spark, awkward, tmp_path
):
    loading.load_feed(read_order_feed(spark, awkward), str(tmp_path))
    tables = open_tables(spark, str(tmp_path))
    assert_same_rows(tables[LOCATIONS], [(1, "Alder"), (2, "Elm")])
    assert_same_rows(
        tables[ROUTES],
        [(1, "Loop", "Urban", True, False), (2, "RAMP", "unknown", True, False)],
    )
    items = sorted(collect_rows(tables[ITEMS].select("order_item_id", "order_id")))
    assert items == list(
        enumerate(["N1", "n1", "O1", "o1", "GONE", "L" * 20, "N2", "N3", "N4"], 1)
    )
    assert audit_foreign_keys(spark, tables).isEmpty()


def test_small_feed_merges_into_large_warehouse(spark, generated):
    location = create_shallow_clone(spark, generated)
    before = open_tables(spark, location)
    existing = (
        before[ORDERS]
        .join(before[ITEMS], "order_id")
        .join(before[CUSTOMERS], "customer_id")
        .first()
    )
    rows = [
        make_feed_row(
            1,
            existing.order_id,
            customer_id=existing.customer_id,
            food_item=existing.food_item.upper(),
        ),
        make_feed_row(2, "NEW", customer_id=existing.customer_id),
    ]
    n_inserted = loading.load_feed(
        to_frame(spark, "order_feed", rows), location
    ).n_inserted
    assert (n_inserted[ORDERS], n_inserted[ITEMS], n_inserted[CUSTOMERS]) == (1, 1, 0)


@pytest.mark.parametrize("rows", [[], [make_feed_row(1, None)]])
def test_feed_without_valid_rows_creates_empty_tables(spark, tmp_path, rows):
    report = loading.load_feed(to_frame(spark, "order_feed", rows), str(tmp_path))
    assert (report.n_in, report.n_missing_key, report.n_duplicate) == (
        len(rows),
        len(rows),
        0,
    )
    assert list(open_tables(spark, str(tmp_path))) == list(TABLES)


def test_load_rejects_feed_with_missing_column(spark, awkward, tmp_path):
    with pytest.raises(FeedLayoutError, match="gender"):
        loading.load_feed(read_order_feed(spark, awkward).drop("gender"), str(tmp_path))
    assert not any(tmp_path.iterdir())


def test_load_rejects_warehouse_with_missing_tables(spark, awkward, tmp_path):
    with Warehouse(spark, str(tmp_path)).draft() as draft:
        draft.declare(ORDERS, TABLES[ORDERS].schema)
    with pytest.raises(MissingTableError):
        loading.load_feed(read_order_feed(spark, awkward), str(tmp_path))


def test_uncommitted_files_from_crashed_load_are_invisible_and_do_not_block_retry(
    spark, awkward, tmp_path
):
    def simulate_crash(table):
        raise SystemExit

    feed_df = read_order_feed(spark, awkward)
    location = create_shallow_clone(spark, awkward, str(tmp_path))
    with pytest.raises(SystemExit):
        loading.load_feed(feed_df, location, on_written=simulate_crash)
    assert any(tmp_path.rglob("*.parquet"))
    assert open_tables(spark, location)[ORDERS].count() == len(EDGE_CASE_TABLES[ORDERS])
    report = loading.load_feed(feed_df, location)
    assert_matches_sql(
        report.to_frame(spark), awkward, duckdb_sql.INCREMENTAL_LOAD_COUNTS
    )


def test_load_commits_nothing_when_validation_fails(
    spark, awkward, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        Normalizer, "may_add_to", lambda self, table: table != CUSTOMERS
    )
    with pytest.raises(IntegrityError, match="missing parent in wh_customers"):
        loading.load_feed(read_order_feed(spark, awkward), str(tmp_path))
    assert not open_tables(spark, str(tmp_path))


@pytest.mark.parametrize(
    "table, row",
    [
        (ORDERS, ("O1", "C1", 1, "2024-01-01 10:00:00", "10.00", "Bike")),
        (ITEMS, (90, "N1", "Soup")),
    ],
)
def test_load_rejects_duplicate_of_existing_key(
    spark, awkward, monkeypatch, table, row
):
    original_new_rows = Normalizer.new_rows

    def new_rows_with_duplicate_key(self, name, added):
        df = original_new_rows(self, name, added)
        return df.union(to_frame(spark, name, [row])) if name == table else df

    monkeypatch.setattr(Normalizer, "new_rows", new_rows_with_duplicate_key)
    with pytest.raises(IntegrityError, match=f"^1 x repeated key in {table}$"):
        loading.load_feed(
            read_order_feed(spark, awkward), create_shallow_clone(spark, awkward)
        )


def test_insert_if_absent_is_idempotent(spark, awkward):
    warehouse = Warehouse(spark, create_shallow_clone(spark, awkward))
    orders_df = valid_rows(read_order_feed(spark, awkward), TABLES[ORDERS].columns)
    assert (
        insert_if_absent(orders_df, warehouse, ORDERS, "order_id", "src_pos").count()
        == 7
    )
    version = warehouse.snapshot().version
    assert insert_if_absent(
        orders_df, warehouse, ORDERS, "order_id", "src_pos"
    ).isEmpty()
    assert append_rows(orders_df.limit(0), warehouse, ORDERS) == 0
    assert warehouse.snapshot().version == version


def test_completed_batches_are_not_reloaded(spark, tmp_path):
    feed_df = to_frame(spark, "order_feed", [make_feed_row(1, "A")])
    batch_log = collect_rows(loading.load_batches(feed_df, str(tmp_path)))
    assert_same_rows(loading.load_batches(feed_df, str(tmp_path)), batch_log)
    assert open_tables(spark, str(tmp_path)).version == 1


def test_reset_leaves_exactly_nine_empty_tables(spark, awkward, tmp_path):
    catalog = collect_rows(rehearsals.rehearse_reset(spark, awkward))
    assert len(catalog) == 43
    assert (
        ORDERS,
        "customer_id",
        2,
        "string",
        20,
        True,
        False,
        CUSTOMERS,
        0,
    ) in catalog
    assert (
        "wh_deliveries",
        "order_id",
        1,
        "string",
        20,
        True,
        True,
        ORDERS,
        0,
    ) in catalog
    assert (
        "wh_deliveries",
        "route_efficiency",
        8,
        "decimal(8,4)",
        None,
        False,
        False,
        None,
        0,
    ) in catalog

    location = str(tmp_path)
    with Warehouse(spark, location).draft() as draft:
        draft.append("other", spark.range(1))
    for _ in range(2):
        loading.create_tables(spark, location)
        assert list(open_tables(spark, location)) == list(TABLES)
        assert_same_rows(loading.describe_tables(spark, location), catalog)


def test_load_scans_feed_once(spark, tmp_path):
    feed_df = to_frame(
        spark,
        "order_feed",
        [make_feed_row(n, f"O{n % 3}" if n % 10 else None) for n in range(5_000)],
    )
    feed_df.write.parquet(str(tmp_path / "feed"))
    with spark_work(spark) as metrics:
        report = loading.load_feed(
            spark.read.parquet(str(tmp_path / "feed")), str(tmp_path / "warehouse")
        )
    assert (report.n_in, report.n_missing_key, report.n_duplicate) == (
        5_000,
        500,
        4_497,
    )
    assert 5_000 <= metrics.rows_read < 6_000


def test_small_merge_reports_source_count_and_avoids_single_partition_shuffle_of_target(
    spark, generated
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    feed_df = read_order_feed(session, generated).filter("src_pos % 15 = 0")
    location = create_shallow_clone(session, generated)
    with spark_work(session) as metrics:
        merge_result = loading.merge_tables(feed_df, location, ITEMS)[ITEMS]
    assert merge_result.n_offered == clean_rows(feed_df).count()
    assert all(
        stage.rows_fetched <= merge_result.n_offered
        for stage in metrics.stages
        if stage.n_tasks == 1
    )


def test_load_parses_custom_time_formats(spark, tmp_path):
    times = [
        " 03/10/2024 02:30 ",
        "2024-01-02 10:00:59.987",
        "2024-01-03",
        "31/12/2024 10:00",
        None,
    ]
    feed_df = to_frame(
        spark,
        "order_feed",
        [make_feed_row(n, f"O{n}", order_time=time) for n, time in enumerate(times)],
    )
    loading.load_feed(
        feed_df,
        str(tmp_path),
        time_formats=["MM/dd/yyyy HH:mm", "yyyy-MM-dd' 'HH:mm:ss.SSS"],
    )
    assert sorted(
        collect_rows(open_tables(spark, str(tmp_path))[ORDERS].select("order_time"))
    ) == [
        (datetime(2024, 1, 2, 10, 1),),
        (datetime(2024, 1, 3),),
        (datetime(2024, 3, 10, 2, 30),),
    ]


def test_load_uses_first_format_that_yields_valid_timestamp(spark, tmp_path):
    cases = {
        "01/02/2024 10:00": datetime(2024, 2, 1, 10),
        "02/13/2024 10:00": datetime(2024, 2, 13, 10),
        "10/10/1582 10:00": datetime(1582, 10, 10, 10),
        "2024-12-31 23:59:59.5": datetime(2025, 1, 1),
        "1969-12-31 23:59:58.499999": datetime(1969, 12, 31, 23, 59, 58),
        **dict.fromkeys(
            [
                "1/2/2024 10:00",
                "30/02/2024 10:00",
                "01/02/2024 24:00",
                "01/02/2024 10:00:00",
            ]
        ),
        **dict.fromkeys(
            ["01/02/+2024 10:00", "01/02/0000 10:00", "2024-01-01T10:00:00.5"]
        ),
        **dict.fromkeys(["2024-01-01 10:00:00.", "2024-01-01 10:00:00.1234567"]),
    }
    rows = [
        make_feed_row(n, f"O{n}", order_time="13/01/2024 09:00", delivery_time=time)
        for n, time in enumerate(cases)
    ]
    feed_df = to_frame(
        spark,
        "order_feed",
        [*rows, make_feed_row(98, "O0"), make_feed_row(99, "X", order_time="soon")],
    )
    report = loading.load_feed(feed_df, str(tmp_path), time_formats=COMMON_TIME_FORMATS)
    assert (report.n_missing_key, report.n_duplicate) == (1, 1)
    parsed_times = dict(
        collect_rows(
            open_tables(spark, str(tmp_path))[DELIVERIES].select(
                "order_id", "delivery_time"
            )
        )
    )
    assert {time: parsed_times[f"O{n}"] for n, time in enumerate(cases)} == cases
