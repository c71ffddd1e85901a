"""The six views: a denormalized order summary, one view per business problem, and city metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, when

from tiffin.analytics.common import (
    DELAY_CONDITIONS,
    get_canonical_routes,
    with_city,
    with_delivery,
    with_feedback,
    with_lookups,
)
from tiffin.analytics.rollups import aggregate_by_customer, aggregate_by_delivery_keys
from tiffin.functions.figures import (
    MetricSet,
    max_of,
    mean,
    rounded_ratio,
    row_count,
    sum_of,
)
from tiffin.operators.grouping import combine_by_labels, aggregate_by_labels
from tiffin.operators.skew import build_hot_keys_subquery, join_children, salted_join
from tiffin.schema import (
    CUISINES,
    CUSTOMERS,
    DELIVERIES,
    FEEDBACK,
    ITEMS,
    LOCATIONS,
    ORDERS,
    ROUTES,
)
from tiffin.sources.warehouse import Source, open_tables

DELAY_METRICS = MetricSet(
    n_orders=row_count(),
    avg_delay_min=mean("delivery_delay"),
    max_delay_min=max_of("delivery_delay"),
    avg_rating=mean("customer_rating"),
)

# Output columns of the order summary view, in order.
_SUMMARY_COLUMNS = (
    "order_id",
    "order_time",
    "order_value",
    "delivery_method",
    "restaurant_id",
    "food_item",
    "customer_id",
    "age",
    "gender",
    "loyalty_program",
    "order_history",
    "order_frequency",
    "city",
    "preferred_cuisine",
    "delivery_distance",
    "delivery_delay",
    "traffic_condition",
    "weather_condition",
    "route_efficiency",
    "route_name",
    "route_type",
    "customer_rating",
    "customer_satisfaction",
    "food_temperature",
    "food_freshness",
    "packaging_quality",
    "food_condition",
)


def order_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return the denormalized order view: one row per order item, or per order if it has no items.

    Left joins preserve every order; ``customer_id`` is null if there is no matching customer.
    Customers are joined first so that the three joins on ``order_id`` share a shuffle.
    Like all views, it is lazy and triggers no Spark job until it is read.
    """
    tables = open_tables(spark, source)
    customers = with_lookups(tables[CUSTOMERS], tables, LOCATIONS, CUISINES).selectExpr(
        "*", "cuisine_name AS preferred_cuisine", "true AS is_stored"
    )
    hot_customers = build_hot_keys_subquery(
        tables[ORDERS], "customer_id", spread_by="order_id"
    )
    hot_orders = build_hot_keys_subquery(
        tables[ITEMS], "order_id", spread_by="order_item_id"
    )
    orders = salted_join(
        tables[ORDERS],
        customers,
        "customer_id",
        "left",
        spread_by="order_id",
        hot=hot_customers,
    )
    enriched_orders = with_feedback(with_delivery(orders, tables), tables)
    items = join_children(
        enriched_orders,
        tables[ITEMS],
        "order_id",
        spread_by="order_item_id",
        hot=hot_orders,
    )
    return (
        with_lookups(items, tables, ROUTES)
        .withColumn("customer_id", when(col("is_stored"), col("customer_id")))
        .selectExpr(*_SUMMARY_COLUMNS)
    )


def delay_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return delay and rating metrics per combination of method, traffic and weather, slowest first."""
    tables = open_tables(spark, source)
    return combine_by_labels(
        aggregate_by_delivery_keys(tables, DELAY_METRICS, *DELAY_CONDITIONS),
        DELAY_CONDITIONS,
        DELAY_METRICS,
        spelled_in=[tables[ORDERS], tables[DELIVERIES]],
    ).orderBy(desc("avg_delay_min"), *map(asc_nulls_last, DELAY_CONDITIONS))


def route_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return efficiency, delay, distance and rating metrics for each route with deliveries, slowest first."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_deliveries=row_count(),
        avg_efficiency=mean("route_efficiency", places=3),
        avg_delay_min=mean("delivery_delay"),
        avg_distance_km=mean("delivery_distance"),
        avg_rating=mean("customer_rating"),
    )
    route_partials = aggregate_by_delivery_keys(tables, metrics, "route_id").join(
        get_canonical_routes(tables), "route_id"
    )
    return metrics.combine(route_partials, "route_name", "route_type").orderBy(
        desc("avg_delay_min")
    )


def satisfaction_drivers(spark: SparkSession, source: Source) -> DataFrame:
    """Return satisfaction and quality scores by food temperature and condition, highest satisfaction first."""
    metrics = MetricSet(
        n_orders=row_count(),
        avg_satisfaction=mean("customer_satisfaction"),
        avg_rating=mean("customer_rating"),
        avg_freshness=mean("food_freshness"),
        avg_packaging=mean("packaging_quality"),
    )
    feedback = open_tables(spark, source)[FEEDBACK]
    summary = aggregate_by_labels(
        feedback, ["food_temperature", "food_condition"], metrics
    )
    return summary.orderBy(desc("avg_satisfaction"))


def loyalty_analysis(spark: SparkSession, source: Source) -> DataFrame:
    """Compare loyalty members with other customers on orders, revenue, rating and order history.

    Mean order history is weighted by order count; customers with no orders have a weight of 1.
    """
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        avg_order_value=mean("order_value"),
        total_revenue=sum_of("order_value"),
        avg_rating=mean("customer_rating"),
    )
    weight = f"CAST(greatest({row_count().value}, 1) AS DECIMAL(15))"
    avg_history_expr = rounded_ratio(
        f"sum(order_history * {weight})",
        f"sum({weight}) FILTER (WHERE order_history IS NOT NULL)",
    )
    return (
        tables[CUSTOMERS]
        .join(aggregate_by_customer(tables, metrics), "customer_id", "left")
        .groupBy("loyalty_program")
        .agg(
            expr("count(*) AS n_customers"),
            expr(f"{avg_history_expr} AS history"),
            *metrics.mergers(),
        )
        .selectExpr(
            "loyalty_program",
            "n_customers",
            *metrics.values(),
            "history AS avg_order_history",
        )
    )


def city_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, delay and satisfaction metrics for each city with customers, highest revenue first."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        total_revenue=sum_of("order_value"),
        avg_order_value=mean("order_value"),
        avg_delay_min=mean("delivery_delay"),
        avg_satisfaction=mean("customer_satisfaction"),
    )
    customers = tables[CUSTOMERS].join(
        aggregate_by_customer(tables, metrics), "customer_id", "left"
    )
    return metrics.combine(with_city(customers, tables), "city").orderBy(
        desc("total_revenue")
    )


VIEWS = {
    "vw_order_summary": order_summary,
    "vw_delay_drivers": delay_drivers,
    "vw_route_performance": route_performance,
    "vw_satisfaction_drivers": satisfaction_drivers,
    "vw_loyalty_analysis": loyalty_analysis,
    "vw_city_metrics": city_metrics,
}
