"""Streaming jobs on the raw order feed. Orders are deduplicated, keeping the first valid row of each."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tiffin.analytics.common import DELAY_CONDITIONS
from tiffin.analytics.views import DELAY_METRICS
from tiffin.operators.broadcasting import is_small
from tiffin.operators.concurrency import run_concurrently
from tiffin.operators.grouping import merge_label_variants
from tiffin.operators.key_filter import KeyFilter
from tiffin.operators.pruning import build_pruning_predicate
from tiffin.plans.cleaning import IS_VALID, KEY_COLUMNS, write_clean_rows
from tiffin.plans.loading import insert_batch, load_targets, record_table_sizes
from tiffin.plans.normalizing import Normalizer
from tiffin.schema import FEED_COLUMNS, ORDERS
from tiffin.sources.buckets import BucketSpec
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction, TableStore
from tiffin.sources.warehouse import Warehouse
from tiffin.streaming.sinks import write_batches

DELAY_DRIVERS = "delay_drivers"
_DELAY_PARTIAL_AGGREGATES = "delay_parts"
_COUNTED_ORDERS = "counted_orders"

_DELAY_COLUMNS = (*DELAY_CONDITIONS, "delivery_delay", "customer_rating")

# Feed columns required to compute the delay metrics.
DELAY_INPUT_COLUMNS = ("src_pos", *KEY_COLUMNS, *_DELAY_COLUMNS)


def start_feed_load(
    feed: DataFrame, location: str, every: str | None = None
) -> StreamingQuery:
    """Load a feed stream into the nine tables of a warehouse, one validated commit per batch.

    Rows for orders that are already stored are dropped entirely, no matter how late they arrive.
    """

    def load_batch(
        batch_df: DataFrame, txn: StoreTransaction, scratch: Scratch
    ) -> None:
        targets = load_targets(txn)
        new_orders_df = _get_new_orders(batch_df, FEED_COLUMNS, txn, ORDERS, scratch)
        record_table_sizes(
            txn, targets, insert_batch(Normalizer(new_orders_df, targets, scratch), txn)
        )

    return write_batches(
        feed, Warehouse(feed.sparkSession, location), "feed_load", load_batch, every
    )


def start_delay_figures(
    feed: DataFrame,
    location: str,
    every: str | None = None,
    n_buckets: int | None = None,
) -> StreamingQuery:
    """Incrementally update a store's ``delay_drivers`` table directly from a feed stream.

    Sums and counts are stored per label variant, so a variant that sorts first can arrive in any
    batch and become the canonical label. Processed order ids are bucketed, so they are never
    shuffled regardless of batch size. ``n_buckets`` is fixed by the first batch and defaults to one
    per core.
    """
    bucket_spec = BucketSpec(
        "order_id", n_buckets or feed.sparkSession.sparkContext.defaultParallelism
    )

    def update_metrics(orders_df: DataFrame, txn: StoreTransaction) -> None:
        partials_df = DELAY_METRICS.partial(orders_df, *DELAY_CONDITIONS)
        if _DELAY_PARTIAL_AGGREGATES in txn:
            partials_df = DELAY_METRICS.merge(
                partials_df.unionByName(txn[_DELAY_PARTIAL_AGGREGATES]),
                *DELAY_CONDITIONS,
            )
        merged_df = merge_label_variants(
            txn.replace(_DELAY_PARTIAL_AGGREGATES, partials_df),
            DELAY_CONDITIONS,
            DELAY_METRICS,
        )
        txn.replace(DELAY_DRIVERS, DELAY_METRICS.finish(merged_df, *DELAY_CONDITIONS))

    def process_batch(
        batch_df: DataFrame, txn: StoreTransaction, scratch: Scratch
    ) -> None:
        txn.declare(_COUNTED_ORDERS, batch_df.select("order_id").schema, bucket_spec)
        new_orders_df = _get_new_orders(
            batch_df, ["order_id", *_DELAY_COLUMNS], txn, _COUNTED_ORDERS, scratch
        )
        run_concurrently(
            feed.sparkSession,
            lambda: update_metrics(new_orders_df, txn),
            lambda: txn.append(_COUNTED_ORDERS, new_orders_df.select("order_id")),
        )

    store = TableStore(feed.sparkSession, location)
    return write_batches(
        feed.select(*DELAY_INPUT_COLUMNS), store, DELAY_DRIVERS, process_batch, every
    )


def _get_new_orders(
    batch_df: DataFrame,
    columns: Sequence[str],
    txn: StoreTransaction,
    seen_table: str,
    scratch: Scratch,
) -> DataFrame:
    """Return the batch's cleaned rows whose order is not in ``seen_table``, materialized in scratch space.

    The scan of ``seen_table`` is pruned using the batch's order ids.
    """
    clean_df = write_clean_rows(batch_df.filter(IS_VALID), scratch, columns)
    if not txn.paths(seen_table):
        return clean_df
    order_ids_df = clean_df.select("order_id")
    seen_ids_df = (
        txn[seen_table]
        .select("order_id")
        .filter(build_pruning_predicate(order_ids_df, "order_id"))
    )
    if bucket_spec := txn.buckets(seen_table):
        order_ids_df = order_ids_df.repartition(bucket_spec.number, bucket_spec.column)
    duplicates_df = scratch.keep(
        seen_ids_df.join(order_ids_df, "order_id", "left_semi")
    )
    if duplicates_df.isEmpty():
        return clean_df
    if is_small(clean_df):
        return scratch.keep(clean_df.join(duplicates_df, "order_id", "left_anti"))
    key_filter = KeyFilter.of(duplicates_df, "order_id", scratch)
    return key_filter.misses(clean_df).unionByName(
        scratch.keep(
            key_filter.hits(clean_df).join(duplicates_df, "order_id", "left_anti")
        )
    )
