"""Partial aggregates by customer and by delivery attributes, shared by most reports.

A standalone report joins only the tables that its metrics need. When several reports run together,
:func:`with_rollups` joins orders, deliveries and feedback once for all of them.
"""

from collections import ChainMap

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, grouping, lit

from tiffin.analytics.common import (
    DELAY_CONDITIONS,
    get_delivered_orders,
    with_feedback,
)
from tiffin.functions.figures import MetricSet, max_of, mean, row_count, min_of
from tiffin.operators.broadcasting import prevent_large_broadcast
from tiffin.operators.rows import empty_frame
from tiffin.schema import DELIVERIES, FEEDBACK, ORDERS, TABLES
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Tables

_CUSTOMER_ROLLUP = "customer_rollup"
_DELIVERY_ROLLUP = "delivery_rollup"
_DELIVERY_KEYS = ("is_delivered", *DELAY_CONDITIONS, "route_id")

# The rollups store the partial aggregates of these metrics, so any report built from them can reuse the rollups.
_ROLLUP_METRICS = MetricSet(
    rows=row_count(),
    value=mean("order_value"),
    delay=mean("delivery_delay"),
    least_delay=min_of("delivery_delay"),
    greatest_delay=max_of("delivery_delay"),
    distance=mean("delivery_distance"),
    efficiency=mean("route_efficiency"),
    rating=mean("customer_rating"),
    satisfaction=mean("customer_satisfaction"),
)


def aggregate_by_customer(tables: Tables, metrics: MetricSet) -> DataFrame:
    """Return partial aggregates of ``metrics`` over all orders, one row per ``customer_id``."""
    if _CUSTOMER_ROLLUP in tables:
        return tables[_CUSTOMER_ROLLUP]
    orders = _join_required_tables(
        tables[ORDERS], tables, metrics, DELIVERIES, FEEDBACK
    )
    return metrics.partial(orders, "customer_id")


def aggregate_by_delivery_keys(
    tables: Tables, metrics: MetricSet, *keys: str
) -> DataFrame:
    """Return partial aggregates of ``metrics`` over delivered orders, by method, conditions or ``route_id``."""
    if _DELIVERY_ROLLUP in tables:
        return metrics.merge(tables[_DELIVERY_ROLLUP], *keys)
    return metrics.partial(
        _join_required_tables(get_delivered_orders(tables), tables, metrics, FEEDBACK),
        *keys
    )


def with_rollups(tables: Tables, scratch: Scratch) -> Tables:
    """Materialize both rollups in one pass over the orders and return them alongside ``tables``."""
    deliveries = prevent_large_broadcast(tables[DELIVERIES]).withColumn(
        "is_delivered", lit(True)
    )
    partials = (
        with_feedback(tables[ORDERS].join(deliveries, "order_id", "left"), tables)
        .groupingSets([["customer_id"], _DELIVERY_KEYS], "customer_id", *_DELIVERY_KEYS)
        .agg(
            grouping("customer_id").alias("rollup_no"),
            *map(expr, _ROLLUP_METRICS.partial_sql())
        )
    )
    partitions = scratch.keep_apart(partials, "rollup_no")
    empty_df = empty_frame(partials.sparkSession, partials.schema)
    rollups = {
        _CUSTOMER_ROLLUP: partitions.get(0, empty_df).drop(*_DELIVERY_KEYS),
        _DELIVERY_ROLLUP: partitions.get(1, empty_df).filter("is_delivered"),
    }
    return ChainMap(rollups, tables)


def _join_required_tables(
    orders: DataFrame, tables: Tables, metrics: MetricSet, *optional_tables: str
) -> DataFrame:
    for table in optional_tables:
        if metrics.inputs & set(TABLES[table].columns):
            orders = orders.join(
                prevent_large_broadcast(tables[table]), "order_id", "left"
            )
    return orders
