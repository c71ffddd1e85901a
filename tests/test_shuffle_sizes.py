"""Check that jobs on large feeds shuffle only keys, except where full rows are required."""

import pytest
from pyspark.sql.functions import broadcast, expr

from tests.samples import make_feed_row, to_frame
from tests.work import spark_work
from tiffin.operators import key_filter
from tiffin.operators.key_filter import KeyFilter
from tiffin.plans import loading
from tiffin.plans.cleaning import clean_rows
from tiffin.plans.feed_quality import quarantine_rejected_rows
from tiffin.schema import ORDERS, TABLES
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import open_tables
from tiffin.streaming.feed_jobs import start_feed_load
from tiffin.streaming.inputs import read_feed_stream

N_ORDERS, N_REPEATS = 10_000, 100
NOISY_COLUMNS = (
    "delivery_method",
    "traffic_condition",
    "weather_condition",
    "food_temperature",
    "food_condition",
)
NOISE_BYTES = N_ORDERS * len(NOISY_COLUMNS) * 50


def make_wide_feed(spark, folder, first=0):
    """Build a feed with some duplicate orders. Labels are synthetic hashes so that they don't compress."""
    column_exprs = {
        "src_pos": f"id + {2 * first}",
        "order_id": f"'O' || (id % {N_ORDERS} + {first})",
        **{
            column: f"left(sha2('{column}' || id, 256), 50)" for column in NOISY_COLUMNS
        },
    }
    df = spark.range(N_ORDERS + N_REPEATS).crossJoin(
        broadcast(to_frame(spark, "order_feed", [make_feed_row(0, "O")]))
    )
    df.withColumns(
        {column: expr(sql) for column, sql in column_exprs.items()}
    ).write.parquet(str(folder))
    return spark.read.parquet(str(folder))


def assert_first_orders_stored(location, feed):
    stored = open_tables(feed.sparkSession, location)[ORDERS]
    assert sorted(stored.collect()) == sorted(
        clean_rows(feed, TABLES[ORDERS].columns).drop("src_pos").collect()
    )


@pytest.mark.parametrize("max_blocks, most_hits", [(2**17, 2_500), (1, 19_000)])
def test_key_filter_splits_all_rows_without_false_negatives(
    spark, monkeypatch, max_blocks, most_hits
):
    monkeypatch.setattr(key_filter, "_MAX_BLOCKS", max_blocks)
    df = spark.range(20_000).selectExpr("id", "'K' || nullif(id, 0) AS key")
    with Scratch(spark) as scratch:
        subset_filter = KeyFilter.of(df.filter("id % 10 = 0"), "key", scratch)
        hits, misses = (
            [row.id for row in filter_fn(df).collect()]
            for filter_fn in (subset_filter.hits, subset_filter.misses)
        )
    assert sorted(hits + misses) == list(range(20_000))
    assert set(range(0, 20_000, 10)) <= set(hits) and len(hits) < most_hits


def test_quarantine_does_not_shuffle_accepted_rows(spark, as_if_large, tmp_path):
    feed = make_wide_feed(spark, tmp_path / "feed")
    with spark_work(spark) as metrics:
        rejected = quarantine_rejected_rows(feed, str(tmp_path / "quarantine"))
    actual = sorted(
        (row.src_pos, row.kept_src_pos, row.raw.order_id) for row in rejected.collect()
    )
    assert actual == [(N_ORDERS + n, n, f"O{n}") for n in range(N_REPEATS)]
    assert metrics.bytes_shuffled < NOISE_BYTES / 2


def test_load_shuffles_full_rows_only_for_duplicate_orders(
    spark, as_if_large, tmp_path
):
    feed = make_wide_feed(spark, tmp_path / "feed")
    location = str(tmp_path / "warehouse")
    with spark_work(spark) as metrics:
        report = loading.load_feed(feed, location)
    assert (report.n_in, report.n_missing_key, report.n_duplicate) == (
        N_ORDERS + N_REPEATS,
        0,
        N_REPEATS,
    )
    assert_first_orders_stored(location, feed)
    assert metrics.bytes_shuffled < NOISE_BYTES


def test_incremental_load_skips_existing_orders_without_shuffling_new_rows(
    spark, as_if_large, tmp_path
):
    initial_feed = make_wide_feed(spark, tmp_path / "earlier")
    location = str(tmp_path / "warehouse")
    incremental_feed = make_wide_feed(spark, tmp_path / "later", first=N_ORDERS - 200)
    loading.load_feed(initial_feed, location)
    with spark_work(spark) as metrics:
        report = loading.load_feed(incremental_feed, location)
    assert report.n_inserted[ORDERS] == N_ORDERS - 200
    assert_first_orders_stored(location, initial_feed.union(incremental_feed))
    assert metrics.bytes_shuffled < NOISE_BYTES


def test_stored_keys_absent_from_feed_are_not_shuffled(spark, as_if_large, tmp_path):
    feed = make_wide_feed(spark, tmp_path / "feed")
    location = str(tmp_path / "warehouse")
    loading.load_feed(feed, location)
    with spark_work(spark) as metrics:
        report = loading.load_feed(feed.filter("src_pos % 37 = 0"), location)
    assert not any(report.n_inserted.values())
    assert sum(stage.rows_fetched for stage in metrics.stages) < N_ORDERS


def test_backlog_load_avoids_full_shuffle(spark, as_if_large, tmp_path):
    feed = make_wide_feed(spark, tmp_path / "feed").withColumn(
        "batch_no", expr("IF(src_pos < 50, 1, 2)")
    )
    location = str(tmp_path / "warehouse")
    with spark_work(spark) as metrics:
        log = loading.load_batches(feed, location)
    inserted = {
        row.batch_no: row.n_inserted
        for row in log.collect()
        if row.table_name == ORDERS
    }
    assert inserted == {1: 50, 2: N_ORDERS - 50}
    assert_first_orders_stored(location, feed)
    assert metrics.bytes_shuffled < NOISE_BYTES


def test_stream_drops_late_duplicates_without_shuffling_micro_batch(
    spark, as_if_large, tmp_path
):
    landing = tmp_path / "landing"
    location = str(tmp_path / "warehouse")
    feeds = []
    for offset in (0, N_ORDERS - 200):
        feeds.append(make_wide_feed(spark, landing / str(offset), offset))
        with spark_work(spark) as metrics:
            start_feed_load(
                read_feed_stream(spark, str(landing)), location
            ).awaitTermination()
        assert metrics.bytes_shuffled < NOISE_BYTES
    assert_first_orders_stored(location, feeds[0].union(feeds[1]))
