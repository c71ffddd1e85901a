"""Replay stored tables through the streaming jobs to backfill a result or test a job.

A replay splits a table into batches and moves them to a landing directory one at a time. The job is
started for each batch and stops once it has processed all available data, so every batch after the
first resumes from a checkpoint.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx, pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tiffin.analytics.views import order_summary
from tiffin.operators.concurrency import map_concurrently
from tiffin.schema import DELIVERIES, ORDERS
from tiffin.sources.feeds import read_order_feed, require_feed_columns
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import open_tables
from tiffin.streaming import feed_jobs, order_jobs
from tiffin.streaming.inputs import read_feed_stream, read_table_stream

DEFAULT_NUM_BATCHES = 3


def replay_batches(
    start_query: Callable[..., StreamingQuery], *input_dfs: DataFrame
) -> None:
    """Replay each input in batches, ordered by the batch id in its ``drop`` column.

    ``start_query`` receives one landing directory per input. An empty input is written as an empty file.
    """
    spark = input_dfs[0].sparkSession
    with Scratch(spark) as scratch:
        dfs_by_staging_dir = {scratch.child("waiting"): df for df in input_dfs}
        landing_dirs = {
            staging_dir: scratch.child("landing") for staging_dir in dfs_by_staging_dir
        }

        def stage_batches(staging_dir: str) -> set[int]:
            scratch.make_folder(landing_dirs[staging_dir])
            dfs_by_staging_dir[staging_dir].write.parquet(
                staging_dir, partitionBy="drop"
            )
            if not scratch.partitions(staging_dir, "drop"):
                dfs_by_staging_dir[staging_dir].drop("drop").write.parquet(
                    f"{staging_dir}/drop=0"
                )
            return set(map(int, scratch.partitions(staging_dir, "drop")))

        batch_ids_by_dir = map_concurrently(spark, stage_batches, dfs_by_staging_dir)
        for batch_id in sorted(set().union(*batch_ids_by_dir.values())):
            for staging_dir in (
                staging_dir
                for staging_dir in dfs_by_staging_dir
                if batch_id in batch_ids_by_dir[staging_dir]
            ):
                scratch.move(
                    f"{staging_dir}/drop={batch_id}",
                    f"{landing_dirs[staging_dir]}/drop-{batch_id}",
                )
            start_query(*landing_dirs.values()).awaitTermination()


def assign_batches_by_position(feed: DataFrame, drops: int) -> DataFrame:
    """Assign feed rows to ``drops`` batches of roughly equal size, each a contiguous ``src_pos`` range."""
    quantiles = [(batch_id + 1) / drops for batch_id in range(drops)]
    bounds = (
        feed.agg(percentile_approx("src_pos", quantiles, accuracy=100)).first()[0] or []
    )
    bounds_exceeded = ((col("src_pos") > bound).cast("int") for bound in bounds[:-1])
    return feed.withColumn("drop", sum(bounds_exceeded, lit(0)))


def assign_batches_by_hash(df: DataFrame, drops: int, seed: int = 0) -> DataFrame:
    """Assign rows to ``drops`` batches by a hash of ``order_id``, regardless of event time."""
    return df.withColumn("drop", pmod(xxhash64("order_id", lit(seed)), drops))


def feed_load(
    spark: SparkSession, folder: str, drops: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a folder's feed into a new warehouse and return one row per order written."""
    feed = read_order_feed(spark, folder)
    location = Scratch(spark).path
    require_feed_columns(feed)
    replay_batches(
        lambda landing_dir: feed_jobs.start_feed_load(
            read_feed_stream(spark, landing_dir), location
        ),
        assign_batches_by_position(feed, drops),
    )
    return order_summary(spark, location).select(
        "order_id",
        "customer_id",
        "restaurant_id",
        "order_time",
        "order_value",
        "delivery_method",
        "food_item",
        "delivery_delay",
        "customer_rating",
        "loyalty_program",
    )


def delay_figures(
    spark: SparkSession, folder: str, drops: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a folder's feed and return the final delay metrics by delivery method, traffic and weather."""
    location = Scratch(spark).path
    replay_batches(
        lambda landing_dir: feed_jobs.start_delay_figures(
            read_feed_stream(spark, landing_dir), location
        ),
        assign_batches_by_position(
            read_order_feed(spark, folder).select(*feed_jobs.DELAY_INPUT_COLUMNS), drops
        ),
    )
    return TableStore(spark, location).snapshot()[feed_jobs.DELAY_DRIVERS]


def late_alerts(
    spark: SparkSession, folder: str, drops: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a warehouse's deliveries and return all alerts raised."""
    tables = open_tables(spark, folder)
    location = Scratch(spark).path

    def start_query(landing_dir: str) -> StreamingQuery:
        return order_jobs.start_late_alerts(
            read_table_stream(spark, landing_dir, DELIVERIES), tables, location
        )

    replay_batches(start_query, assign_batches_by_hash(tables[DELIVERIES], drops))
    return TableStore(spark, location).snapshot()[order_jobs.LATE_ALERTS]


def order_completion(
    spark: SparkSession, folder: str, drops: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a warehouse's orders and deliveries independently and return each order's status."""
    tables = open_tables(spark, folder)
    location = Scratch(spark).path

    def start_query(orders_dir: str, deliveries_dir: str) -> StreamingQuery:
        return order_jobs.start_order_completion(
            read_table_stream(spark, orders_dir, ORDERS),
            read_table_stream(spark, deliveries_dir, DELIVERIES),
            location,
        )

    replay_batches(
        start_query,
        assign_batches_by_hash(tables[ORDERS], drops),
        assign_batches_by_hash(tables[DELIVERIES], drops, seed=1),
    )
    return TableStore(spark, location).snapshot()[order_jobs.ORDER_STATUS]


def daily_revenue(
    spark: SparkSession, folder: str, drops: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream a warehouse's orders and return the final daily revenue of each city."""
    tables = open_tables(spark, folder)
    location = Scratch(spark).path

    def start_query(landing_dir: str) -> StreamingQuery:
        return order_jobs.start_daily_revenue(
            read_table_stream(spark, landing_dir, ORDERS), tables, location
        )

    replay_batches(start_query, assign_batches_by_hash(tables[ORDERS], drops))
    return TableStore(spark, location).snapshot()[order_jobs.DAILY_REVENUE]
