"""Joins and column expressions shared by several reports.

Reports join only the base tables they need rather than the master view, whose unused joins Spark
cannot prune. Orders are aggregated by customer before joining the customer table, so a
customer with a large share of the orders does not skew the join. Lookup tables are broadcast
as long as their files are small.
"""

from collections import ChainMap
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import broadcast, col, rank, when

from tiffin.operators.broadcasting import (
    broadcast_if_small,
    is_small,
    prevent_large_broadcast,
)
from tiffin.operators.grouping import canonicalize_labels
from tiffin.schema import (
    CUSTOMERS,
    DELIVERIES,
    FEEDBACK,
    LOCATIONS,
    LOOKUPS,
    ORDERS,
    ROUTES,
)
from tiffin.sources.warehouse import Tables

# A delivery is late if it is delayed by at least this many minutes.
LATE_MINUTES = Decimal("15.00")

# Inclusive efficiency score thresholds: the low tier's upper bound and the high tier's lower bound.
LOW_EFFICIENCY = Decimal("0.6")
HIGH_EFFICIENCY = Decimal("0.8")

DELAY_CONDITIONS = ("delivery_method", "traffic_condition", "weather_condition")

# Maximum number of order IDs a report broadcasts; each ID is up to 20 characters long.
_FEW_ORDERS = 500_000


def get_delivered_orders(tables: Tables) -> DataFrame:
    """Inner join orders with their deliveries."""
    orders_df = tables[ORDERS]
    deliveries_df = tables[DELIVERIES]
    return orders_df.join(
        (
            deliveries_df
            if is_small(orders_df)
            else prevent_large_broadcast(deliveries_df)
        ),
        "order_id",
    )


def with_delivery(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Left join orders with their deliveries."""
    return orders_df.join(
        prevent_large_broadcast(tables[DELIVERIES]), "order_id", "left"
    )


def with_feedback(orders_df: DataFrame, tables: Tables) -> DataFrame:
    """Left join orders with their feedback."""
    return orders_df.join(prevent_large_broadcast(tables[FEEDBACK]), "order_id", "left")


def prefilter_tables_by_orders(
    tables: Tables, orders_df: DataFrame, n_orders: int
) -> Tables:
    """Filter tables to rows related to the given orders, if ``n_orders`` is within the broadcast limit.

    Broadcast semi joins let a report scan the large tables without shuffling them.
    """
    if n_orders > _FEW_ORDERS:
        return tables
    order_ids_df = broadcast(orders_df.select("order_id"))
    filtered_tables = {
        table: tables[table].join(order_ids_df, "order_id", "left_semi")
        for table in (ORDERS, DELIVERIES, FEEDBACK)
        if table in tables
    }
    if CUSTOMERS in tables:
        customer_ids_df = broadcast(filtered_tables[ORDERS].select("customer_id"))
        filtered_tables[CUSTOMERS] = tables[CUSTOMERS].join(
            customer_ids_df, "customer_id", "left_semi"
        )
    return ChainMap(filtered_tables, tables)


def with_lookups(rows: DataFrame, tables: Tables, *lookups: str) -> DataFrame:
    """Left join the given lookup tables as stored; null or unmatched IDs yield null columns."""
    for table in lookups:
        rows = rows.join(
            broadcast_if_small(tables[table]), LOOKUPS[table].id_column, "left"
        )
    return rows


def with_city(customers_df: DataFrame, tables: Tables) -> DataFrame:
    """Inner join locations on ``location_id`` to add the canonical (minimum) city spelling."""
    return customers_df.join(
        broadcast_if_small(canonicalize_labels(tables[LOCATIONS], "city")),
        "location_id",
    )


def join_customer_city(customer_agg_df: DataFrame, tables: Tables) -> DataFrame:
    """Add each customer's city, dropping rows with no matching customer or location."""
    return with_city(customer_agg_df.join(tables[CUSTOMERS], "customer_id"), tables)


def get_canonical_routes(tables: Tables) -> DataFrame:
    """Return routes with the canonical (minimum) spelling of each name and type."""
    return broadcast_if_small(
        canonicalize_labels(tables[ROUTES], "route_name", "route_type")
    )


def is_late() -> Column:
    """Return whether a delivery is late, or null if its delay is null."""
    return col("delivery_delay") >= LATE_MINUTES


def efficiency_tier(
    low: Decimal = LOW_EFFICIENCY, high: Decimal = HIGH_EFFICIENCY
) -> Column:
    """Classify a delivery's efficiency score as ``low``, ``mid`` or ``high``; null if the score is null."""
    score = col("route_efficiency")
    return (
        when(score >= high, "high").when(score > low, "mid").when(score <= low, "low")
    )


def rank_by(sort_col: Column) -> Column:
    """Rank report rows. Use only on aggregated data, as the window moves all rows to a single partition."""
    return rank().over(Window.orderBy(sort_col))
