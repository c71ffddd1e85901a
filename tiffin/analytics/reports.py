"""The five parameterized reports, plus bulk versions of the restaurant and customer reports."""

from collections import ChainMap
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from tiffin.analytics.common import (
    LATE_MINUTES,
    prefilter_tables_by_orders,
    with_delivery,
    with_feedback,
    with_lookups,
)
from tiffin.analytics.rollups import aggregate_by_customer, aggregate_by_delivery_keys
from tiffin.functions.figures import MetricSet, max_of, mean, row_count, min_of, sum_of
from tiffin.functions.labels import normalize_label, label_key
from tiffin.operators.grouping import combine_by_labels
from tiffin.operators.rows import is_in
from tiffin.operators.skew import find_hot_keys, salted_join
from tiffin.schema import CUISINES, CUSTOMERS, DELIVERIES, ITEMS, LOCATIONS, ORDERS
from tiffin.sources.warehouse import Source, Tables, open_tables

# Over-fetch factor applied to the limit when selecting candidates for the most delayed deliveries.
_SHORTLIST_FACTOR = 20


def restaurant_scorecards(spark: SparkSession, source: Source) -> DataFrame:
    """Return revenue, delay, rating and satisfaction metrics for every restaurant with orders."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        total_revenue=sum_of("order_value"),
        avg_order_value=mean("order_value"),
        avg_delay_min=mean("delivery_delay"),
        avg_rating=mean("customer_rating"),
        avg_satisfaction=mean("customer_satisfaction"),
    )
    orders = with_feedback(with_delivery(tables[ORDERS], tables), tables)
    return metrics.summarize(orders, "restaurant_id")


def restaurant_report(
    spark: SparkSession, source: Source, restaurant_id: int = 1
) -> DataFrame:
    """Return one restaurant's scorecard, or an empty result if it has no orders."""
    tables = open_tables(spark, source)
    orders = tables[ORDERS].filter(col("restaurant_id") == restaurant_id)
    filtered_tables = prefilter_tables_by_orders(tables, orders, orders.count())
    return restaurant_scorecards(spark, ChainMap({ORDERS: orders}, filtered_tables))


def enrich_deliveries(
    deliveries: DataFrame, tables: Tables, hot_customers: list
) -> DataFrame:
    """Add order details, city and rating to deliveries, dropping those without a matching order or customer."""
    orders = with_feedback(deliveries.join(tables[ORDERS], "order_id"), tables)
    matched_orders = salted_join(
        orders,
        tables[CUSTOMERS],
        "customer_id",
        spread_by="order_id",
        hot=hot_customers,
    )
    return with_lookups(matched_orders, tables, LOCATIONS).selectExpr(
        "order_id",
        "order_time",
        "delivery_delay",
        "traffic_condition",
        "weather_condition",
        "delivery_method",
        "city",
        "customer_rating",
    )


def late_deliveries(
    spark: SparkSession,
    source: Source,
    min_delay: Decimal | int = LATE_MINUTES,
    limit: int = 100,
) -> DataFrame:
    """Return details of the most delayed deliveries that are at least ``min_delay`` minutes late.

    Usually only the top candidates need to be joined. If too many of them have no matching order or
    customer, the query falls back to joining all late deliveries.
    """
    tables = open_tables(spark, source)
    late = tables[DELIVERIES].filter(col("delivery_delay") >= min_delay)
    candidate_limit = _SHORTLIST_FACTOR * limit
    candidates = _get_most_delayed(late, candidate_limit)
    filtered_tables = prefilter_tables_by_orders(tables, candidates, candidate_limit)
    enriched = _get_most_delayed(
        enrich_deliveries(candidates, filtered_tables, []), limit
    )
    arrow_table = enriched.toArrow()
    if len(arrow_table) < limit and late.count() > candidate_limit:
        return _get_most_delayed(
            enrich_deliveries(
                late, tables, find_hot_keys(tables[ORDERS], "customer_id")
            ),
            limit,
        )
    return _get_most_delayed(spark.createDataFrame(arrow_table, enriched.schema), limit)


def customer_profiles(spark: SparkSession, source: Source) -> DataFrame:
    """Return every customer's attributes with their order count, spend and mean rating."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        total_spend=sum_of("order_value"),
        avg_order_value=mean("order_value"),
        avg_rating=mean("customer_rating"),
    )
    totals = tables[CUSTOMERS].join(
        aggregate_by_customer(tables, metrics), "customer_id", "left"
    )
    customers = with_lookups(totals, tables, LOCATIONS, CUISINES).withColumnRenamed(
        "cuisine_name", "preferred_cuisine"
    )
    attribute_columns = (
        "age",
        "gender",
        "city",
        "preferred_cuisine",
        "loyalty_program",
        "order_frequency",
    )
    return metrics.finish(customers, "customer_id", *attribute_columns)


def customer_profile(
    spark: SparkSession, source: Source, customer_id: str = "CUST000001"
) -> DataFrame:
    """Return the profile for ``customer_id``, matched case-insensitively.

    The stored variants of the ID are collected first so that the filter can be pushed down to the orders scan.
    """
    tables = open_tables(spark, source)
    matching_ids = (
        tables[CUSTOMERS]
        .filter(label_key("customer_id") == normalize_label(customer_id))
        .select("customer_id")
    )
    customer_filter = is_in(
        "customer_id", [row.customer_id for row in matching_ids.collect()]
    )
    orders = tables[ORDERS].filter(customer_filter)
    filtered_tables = prefilter_tables_by_orders(tables, orders, orders.count())
    customer_tables = ChainMap(
        {CUSTOMERS: tables[CUSTOMERS].filter(customer_filter), ORDERS: orders},
        filtered_tables,
    )
    return customer_profiles(spark, customer_tables).orderBy("customer_id")


def delivery_stats_by_method(spark: SparkSession, source: Source) -> DataFrame:
    """Return delay, distance and rating metrics per delivery method, slowest first."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        avg_delay_min=mean("delivery_delay"),
        min_delay_min=min_of("delivery_delay"),
        max_delay_min=max_of("delivery_delay"),
        avg_distance_km=mean("delivery_distance"),
        avg_rating=mean("customer_rating"),
    )
    partials = aggregate_by_delivery_keys(tables, metrics, "delivery_method")
    methods = combine_by_labels(
        partials, ["delivery_method"], metrics, spelled_in=[tables[ORDERS]]
    )
    return methods.orderBy(desc("avg_delay_min"), "delivery_method")


def top_food_items(spark: SparkSession, source: Source, limit: int = 10) -> DataFrame:
    """Return the most ordered food items. Each item row is counted and attributed the full order value."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_orders=row_count(),
        total_revenue=sum_of("order_value"),
        avg_order_value=mean("order_value"),
    )
    items = salted_join(
        tables[ITEMS], tables[ORDERS], "order_id", spread_by="order_item_id"
    )
    item_stats = combine_by_labels(
        metrics.partial(items, "food_item"), ["food_item"], metrics, [tables[ITEMS]]
    )
    return item_stats.orderBy(desc("n_orders"), "food_item").limit(limit)


def _get_most_delayed(deliveries: DataFrame, limit: int) -> DataFrame:
    return deliveries.orderBy(desc("delivery_delay"), "order_id").limit(limit)
