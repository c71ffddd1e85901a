"""Table maintenance: compaction for faster joins and deduplication of order items."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, xxhash64

from tiffin.errors import IntegrityError
from tiffin.functions.labels import label_key
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import count_rows, literal_frame
from tiffin.schema import ITEMS, TABLES_BY_PRIMARY_KEY, TABLES
from tiffin.sources.buckets import BucketSpec
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Warehouse

ROWS_PER_BUCKET = 20_000_000

_BUCKET_COLUMNS = ("order_id", "customer_id")

# Add buckets for parallelism only while each bucket still has at least this many rows.
_MIN_ROWS_PER_BUCKET = 5_000


def compact_tables(
    spark: SparkSession, location: str, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Compact each of the nine tables into one part, bucketing the large joined tables by primary key.

    Bucketing serves the same purpose as a database key index. Orders, deliveries and feedback share
    a bucket spec, so reports join them without a shuffle, and all later jobs preserve it. Primary keys
    are unique, which avoids bucket skew. Rerun this when parts have accumulated over many loads.
    Returns each table's row count, previous part count and new bucket spec.
    """
    with Warehouse(spark, location).draft() as txn:
        existing_tables = {table: txn[table] for table in TABLES}
        n_rows = dict(count_rows(existing_tables).collect())
        bucket_specs = {}
        for key in _BUCKET_COLUMNS:
            n_buckets = _count_buckets(
                spark,
                max(n_rows[table] for table in TABLES_BY_PRIMARY_KEY[key]),
                rows_per_bucket,
            )
            bucket_specs |= dict.fromkeys(
                TABLES_BY_PRIMARY_KEY[key], BucketSpec(key, n_buckets)
            )

        def rewrite_table(table: str) -> DataFrame:
            df = (
                existing_tables[table]
                if table in bucket_specs
                else existing_tables[table].hint("rebalance")
            )
            return txn.replace(table, df, bucket_specs.get(table))

        if (
            dict(count_rows(map_concurrently(spark, rewrite_table, TABLES)).collect())
            != n_rows
        ):
            raise IntegrityError(
                "the compacted tables do not have the rows of the stored ones"
            )
    layouts = dict.fromkeys(TABLES, (None, None)) | bucket_specs
    return literal_frame(
        spark,
        [
            (table, n_rows[table], len(txn.base.paths(table)), *layouts[table])
            for table in TABLES
        ],
        "table_name string, n_rows bigint, n_parts_before int, bucket_column string, n_buckets int",
    )


def deduplicate_items(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate items by order and dish, keeping the row with the lowest id.

    Duplicates come from loads that were rerun without a uniqueness check. Returns the retained rows
    with ``n_removed``, the number of duplicates removed for each.
    """
    with Warehouse(spark, location).draft() as txn:
        deduplicated_df = Scratch(spark).keep(
            txn[ITEMS]
            .groupBy(xxhash64("order_id"), "order_id", label_key("food_item"))
            .agg(
                F.min("order_item_id").alias("order_item_id"),
                min_by("food_item", "order_item_id").alias("food_item"),
                (count("*") - 1).alias("n_removed"),
            )
            .select(*TABLES[ITEMS].columns, "n_removed")
        )
        txn.replace(ITEMS, deduplicated_df.drop("n_removed"))
    return deduplicated_df


def _count_buckets(spark: SparkSession, n_rows: int, rows_per_bucket: int) -> int:
    parallelism = min(
        spark.sparkContext.defaultParallelism, n_rows // _MIN_ROWS_PER_BUCKET
    )
    n_buckets = max(1, parallelism, math.ceil(n_rows / rows_per_bucket))
    return min(n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets")))
