"""Tests that streaming jobs recover from crashes and give results independent of micro-batch boundaries."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import EDGE_CASE_TABLES, make_feed_row, to_frame
from tests.work import spark_work
from tiffin.plans.key_audits import audit_foreign_keys
from tiffin.schema import DELIVERIES, ITEMS, LOCATIONS, ORDERS
from tiffin.sources.feeds import read_order_feed
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import open_tables
from tiffin.streaming import duckdb_sql, feed_jobs, order_jobs, replays, sinks
from tiffin.streaming.inputs import read_feed_stream, read_table_stream
from tiffin.streaming.sinks import write_batches


def write_and_stream_table(spark, directory, table, rows):
    to_frame(spark, table, rows).write.parquet(str(directory), mode="append")
    return read_table_stream(spark, str(directory), table)


@pytest.mark.parametrize("is_published", [False, True])
def test_batch_is_written_exactly_once_after_crash(spark, tmp_path, is_published):
    class CrashingStore(TableStore):
        def _publish(self, draft):
            if is_published:
                super()._publish(draft)
            raise OSError("a crash made up for the test")

    def run_stream(store):
        write_batches(
            orders, store, "copy", lambda batch, draft, _: draft.append("t", batch)
        ).awaitTermination()

    orders = write_and_stream_table(
        spark, tmp_path / "in", ORDERS, EDGE_CASE_TABLES[ORDERS]
    )
    location = str(tmp_path / "out")
    with pytest.raises(StreamingQueryException):
        run_stream(CrashingStore(spark, location))
    run_stream(TableStore(spark, location))
    assert TableStore(spark, location).snapshot()["t"].count() == len(
        EDGE_CASE_TABLES[ORDERS]
    )


def test_order_stays_open_until_delivery_arrives(spark, tmp_path):
    def process_batch(order_ids, delivered_order_ids):
        streams = [
            write_and_stream_table(
                spark,
                tmp_path / table,
                table,
                [row for row in EDGE_CASE_TABLES[table] if row[0] in ids],
            )
            for table, ids in ((ORDERS, order_ids), (DELIVERIES, delivered_order_ids))
        ]
        order_jobs.start_order_completion(
            *streams, str(tmp_path / "out")
        ).awaitTermination()
        status_df = TableStore(spark, str(tmp_path / "out")).snapshot()[
            order_jobs.ORDER_STATUS
        ]
        return status_df.select("order_id", "status")

    assert_same_rows(process_batch(["O1"], ["O2", "O5"]), [("O1", "open")])
    assert_same_rows(process_batch(["O2"], []), [("O1", "open"), ("O2", "overdue")])
    assert_same_rows(
        process_batch(["O5"], ["O1"]),
        [("O1", "in_time"), ("O2", "overdue"), ("O5", "bad_time")],
    )


def test_streaming_load_preserves_ids_from_earlier_batches(spark, awkward, tmp_path):
    feed = read_order_feed(spark, awkward)
    location = str(tmp_path)
    replays.replay_batches(
        lambda landing_dir: feed_jobs.start_feed_load(
            read_feed_stream(spark, landing_dir), location
        ),
        feed.selectExpr("*", "int(src_pos > 3) AS drop"),
    )
    tables = open_tables(spark, location)
    assert_same_rows(tables[LOCATIONS], [(1, "élm"), (2, "Alder")])
    assert_same_rows(tables[ITEMS].select("order_item_id"), list(zip(range(1, 10))))
    assert audit_foreign_keys(spark, tables).isEmpty()


@pytest.mark.parametrize("drops", [1, 6])
def test_results_are_independent_of_batch_boundaries(spark, awkward, drops):
    assert_matches_sql(
        replays.delay_figures(spark, awkward, drops),
        awkward,
        duckdb_sql.FEED_DELAY_DRIVERS,
    )
    assert_matches_sql(
        replays.daily_revenue(spark, awkward, drops),
        awkward,
        duckdb_sql.CITY_DAILY_REVENUE,
    )


def test_sink_compacts_small_parts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 3)
    store = TableStore(spark, str(tmp_path / "out"))
    for row in EDGE_CASE_TABLES[ORDERS][:7]:
        orders = write_and_stream_table(spark, tmp_path / "in", ORDERS, [row])
        write_batches(
            orders, store, "copy", lambda batch, draft, _: draft.append("t", batch)
        ).awaitTermination()
    assert len(store.snapshot().paths("t")) == 3
    assert_same_rows(
        store.snapshot()["t"], to_frame(spark, ORDERS, EDGE_CASE_TABLES[ORDERS][:7])
    )


def test_compaction_preserves_results(spark, hostile, monkeypatch):
    monkeypatch.setattr(sinks, "PARTS_PER_MERGE", 2)
    assert_matches_sql(
        replays.delay_figures(spark, hostile), hostile, duckdb_sql.FEED_DELAY_DRIVERS
    )
    assert_matches_sql(
        replays.order_completion(spark, hostile), hostile, duckdb_sql.ORDER_STATUS
    )


@pytest.mark.parametrize(
    "start, table",
    [
        (feed_jobs.start_feed_load, ORDERS),
        (feed_jobs.start_delay_figures, "counted_orders"),
    ],
)
def test_small_batch_drops_late_duplicate_without_full_scan(
    spark, tmp_path, start, table
):
    def process_batch(order_numbers):
        rows = [
            make_feed_row(n, f"O{n:06}", customer_id=f"C{n:06}") for n in order_numbers
        ]
        to_frame(spark, "order_feed", rows).write.parquet(
            str(tmp_path / "in"), mode="append"
        )
        with spark_work(spark) as metrics:
            start(
                read_feed_stream(spark, str(tmp_path / "in")), str(tmp_path / "out")
            ).awaitTermination()
        return metrics

    process_batch(range(500))
    baseline = process_batch([7, *range(500, 510)])
    process_batch(range(1_000, 6_000))
    after_growth = process_batch([7, *range(6_000, 6_010)])
    assert (
        after_growth.rows_read < 1.2 * baseline.rows_read
        and after_growth.rows_written < 1.2 * baseline.rows_written
    )
    assert TableStore(spark, str(tmp_path / "out")).snapshot()[table].count() == 5_520


def test_unchanged_open_orders_are_not_read_or_rewritten(spark, tmp_path):
    def process_batch(order_numbers, day, delivered_numbers):
        orders = [(f"O{n:06}", "C1", 1, day, "1", "Bike") for n in order_numbers]
        deliveries = [(f"O{n:06}", day, *[None] * 7) for n in delivered_numbers]
        streams = write_and_stream_table(
            spark, tmp_path / "orders", ORDERS, orders
        ), write_and_stream_table(spark, tmp_path / "in", DELIVERIES, deliveries)
        with spark_work(spark) as metrics:
            order_jobs.start_order_completion(
                *streams, str(tmp_path / "out")
            ).awaitTermination()
        return metrics

    process_batch(range(5_000), "2023-01-05", delivered_numbers=range(5_000, 7_000))
    process_batch(range(8_000, 8_010), "2023-02-05", delivered_numbers=[])
    metrics = process_batch(
        range(8_010, 8_020), "2023-02-05", delivered_numbers=range(8_000, 8_020)
    )
    assert metrics.rows_read < 1_000 and metrics.rows_written < 100
    status_df = TableStore(spark, str(tmp_path / "out")).snapshot()[
        order_jobs.ORDER_STATUS
    ]
    assert_same_rows(
        status_df.groupBy("status").count(), [("open", 5_000), ("in_time", 20)]
    )
