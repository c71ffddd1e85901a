"""Streaming jobs on typed orders and deliveries, which may arrive out of order and arbitrarily late."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, expr, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from tiffin.analytics.common import (
    LATE_MINUTES,
    prefilter_tables_by_orders,
    join_customer_city,
)
from tiffin.analytics.exploration import REVENUE_FIGURES
from tiffin.analytics.reports import enrich_deliveries
from tiffin.functions.times import truncate_to_day, truncate_to_month
from tiffin.operators.concurrency import run_concurrently
from tiffin.operators.pruning import build_pruning_predicate
from tiffin.operators.rows import union_all
from tiffin.operators.skew import find_hot_keys
from tiffin.schema import ORDERS
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction, TableStore
from tiffin.sources.warehouse import Tables
from tiffin.streaming.sinks import write_batches

LATE_ALERTS = "late_alerts"
ORDER_STATUS = "order_status"
DAILY_REVENUE = "city_daily_revenue"
_UNMATCHED_DELIVERIES = "deliveries_without_order"
_PENDING_PART_PREFIX = "waiting-"
_REVENUE_PARTIAL_AGGREGATES = "city_daily_revenue_parts"


def start_late_alerts(
    deliveries_df: DataFrame,
    tables: Tables,
    location: str,
    min_delay: Decimal | int = LATE_MINUTES,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per late delivery, enriched with its order and city, to the ``late_alerts`` table."""
    hot_customers = find_hot_keys(tables[ORDERS], "customer_id")

    def append_alerts(
        batch_df: DataFrame, txn: StoreTransaction, scratch: Scratch
    ) -> None:
        filtered_tables = prefilter_tables_by_orders(tables, batch_df, batch_df.count())
        txn.append(
            LATE_ALERTS, enrich_deliveries(batch_df, filtered_tables, hot_customers)
        )

    late_df = deliveries_df.filter(col("delivery_delay") >= min_delay).select(
        "order_id", "delivery_delay", "traffic_condition", "weather_condition"
    )
    return write_batches(
        late_df,
        TableStore(late_df.sparkSession, location),
        LATE_ALERTS,
        append_alerts,
        every,
    )


def start_order_completion(
    orders_df: DataFrame,
    deliveries_df: DataFrame,
    location: str,
    deadline: timedelta = timedelta(hours=2),
    every: str | None = None,
) -> StreamingQuery:
    """Match orders to deliveries and incrementally update the ``order_status`` table, with one row per order.

    An order is ``open`` until its delivery arrives, and then ``in_time``, ``overdue`` or, if the
    delivery time is null or before the order time, ``bad_time``. These statuses are final, so their
    rows are append-only. Unmatched orders and deliveries are buffered in monthly partitions, and a
    batch rewrites only the partitions in which it adds or removes rows.
    """
    status = (
        when(~col("is_delivered"), "open")
        .when(expr("delivery_time IS NULL OR delivery_time < order_time"), "bad_time")
        .when(expr("delivery_time - order_time") <= lit(deadline), "in_time")
        .otherwise("overdue")
    )

    def match_batch(
        batch_df: DataFrame, txn: StoreTransaction, scratch: Scratch
    ) -> None:
        txn.declare(ORDER_STATUS, compute_status(batch_df).schema)
        txn.declare(_UNMATCHED_DELIVERIES, batch_df.schema)
        pruning_predicate = build_pruning_predicate(batch_df, "order_id")
        order_ids_df = batch_df.select("order_id")
        pending_df = union_all(
            _read_pending_rows(txn, table).filter(pruning_predicate)
            for table in (ORDER_STATUS, _UNMATCHED_DELIVERIES)
        )
        matched_pending_df = pending_df.join(
            order_ids_df, "order_id", "left_semi"
        ).withColumn("left_part", _build_pending_part_column())
        merged_df = scratch.keep(
            union_all([batch_df, matched_pending_df])
            .groupBy("order_id")
            .agg(
                expr("min(order_time) AS order_time"),
                expr("min(delivery_time) AS delivery_time"),
                expr("count(is_delivered) > 0 AS is_delivered"),
                expr("min(left_part) AS left_part"),
            )
        )
        unmatched_df = merged_df.filter("order_time IS NULL OR NOT is_delivered")
        affected_parts_df = (
            merged_df.select("left_part")
            .union(unmatched_df.select(_build_pending_part_column()))
            .dropna()
            .distinct()
        )
        affected_parts = [part for (part,) in affected_parts_df.collect()]

        def rewrite_pending_parts(table: str, new_rows_df: DataFrame) -> None:
            retained_df = txn.read_parts(table, affected_parts).join(
                merged_df, "order_id", "left_anti"
            )
            txn.drop_parts(table, affected_parts)
            updated_df = union_all([retained_df, new_rows_df]).withColumn(
                "part", _build_pending_part_column()
            )
            txn.replace_parts(table, updated_df.hint("rebalance", "part"), "part")

        run_concurrently(
            orders_df.sparkSession,
            lambda: rewrite_pending_parts(ORDER_STATUS, compute_status(unmatched_df)),
            lambda: rewrite_pending_parts(
                _UNMATCHED_DELIVERIES, unmatched_df.filter("order_time IS NULL")
            ),
        )
        txn.append(ORDER_STATUS, compute_status(merged_df.filter("is_delivered")))

    def compute_status(df: DataFrame) -> DataFrame:
        known_orders_df = df.filter("order_time IS NOT NULL")
        return known_orders_df.select(
            "order_id", "order_time", "delivery_time", status.alias("status")
        )

    events_df = union_all(
        [
            orders_df.select("order_id", "order_time"),
            deliveries_df.selectExpr(
                "order_id", "delivery_time", "true AS is_delivered"
            ),
        ]
    )
    return write_batches(
        events_df,
        TableStore(events_df.sparkSession, location),
        ORDER_STATUS,
        match_batch,
        every,
    )


def start_daily_revenue(
    orders_df: DataFrame, tables: Tables, location: str, every: str | None = None
) -> StreamingQuery:
    """Incrementally update daily order counts and revenue per city in the ``city_daily_revenue`` table.

    An order is attributed to its order date no matter how late it arrives. The table is partitioned
    by month, and a batch rewrites only the affected partitions.
    """
    group_keys = ["city", "order_date"]
    month = truncate_to_month("order_date").cast("string").alias("month")

    def upsert_revenue(
        batch_df: DataFrame, txn: StoreTransaction, scratch: Scratch
    ) -> None:
        customer_partials_df = REVENUE_FIGURES.partial(
            batch_df, "customer_id", "order_date"
        )
        partial_dfs = [join_customer_city(customer_partials_df, tables)]
        if _REVENUE_PARTIAL_AGGREGATES in txn:
            affected_months = [
                row.month for row in batch_df.select(month).distinct().collect()
            ]
            partial_dfs.append(
                txn.read_parts(_REVENUE_PARTIAL_AGGREGATES, affected_months)
            )
        daily_partials_df = scratch.keep(
            REVENUE_FIGURES.merge(union_all(partial_dfs), *group_keys)
        )
        metrics_df = REVENUE_FIGURES.finish(daily_partials_df, *group_keys)
        run_concurrently(
            orders_df.sparkSession,
            lambda: txn.replace_parts(
                _REVENUE_PARTIAL_AGGREGATES,
                daily_partials_df.select("*", month),
                "month",
            ),
            lambda: txn.replace_parts(
                DAILY_REVENUE, metrics_df.select("*", month), "month"
            ),
        )

    dated_orders_df = orders_df.select(
        "customer_id", truncate_to_day("order_time").alias("order_date"), "order_value"
    )
    return write_batches(
        dated_orders_df,
        TableStore(dated_orders_df.sparkSession, location),
        DAILY_REVENUE,
        upsert_revenue,
        every,
    )


def _read_pending_rows(txn: StoreTransaction, table: str) -> DataFrame:
    return txn.read_parts(
        table,
        [
            part
            for part in txn.listing[table]["parts"]
            if part.startswith(_PENDING_PART_PREFIX)
        ],
    )


def _build_pending_part_column() -> Column:
    """Build a column with the monthly partition name for an unmatched order or delivery."""
    prefix = when(isnull("order_time"), f"{_PENDING_PART_PREFIX}deliveries").otherwise(
        f"{_PENDING_PART_PREFIX}orders"
    )
    return concat_ws(
        "-",
        prefix,
        coalesce(
            truncate_to_month("order_time"), truncate_to_month("delivery_time")
        ).cast("string"),
    )
