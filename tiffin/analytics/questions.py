"""Predefined queries for the five standard business questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc, desc_nulls_last

from tiffin.analytics.common import join_customer_city, rank_by, get_canonical_routes
from tiffin.analytics.reports import delivery_stats_by_method
from tiffin.analytics.rollups import aggregate_by_customer, aggregate_by_delivery_keys
from tiffin.functions.figures import MetricSet, mean, rounded_ratio, row_count, sum_of
from tiffin.operators.grouping import aggregate_by_labels
from tiffin.schema import CUSTOMERS, FEEDBACK
from tiffin.sources.warehouse import Source, open_tables


def slowest_method(spark: SparkSession, source: Source) -> DataFrame:
    """Return the metrics for the delivery method with the highest mean delay."""
    return delivery_stats_by_method(spark, source).limit(1)


def route_rank_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Rank routes by efficiency score and by delay. Similar ranks indicate that the score is accurate."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        n_deliveries=row_count(),
        avg_efficiency=mean("route_efficiency", places=3),
        avg_delay_min=mean("delivery_delay"),
    )
    per_route = aggregate_by_delivery_keys(tables, metrics, "route_id")
    routes = metrics.combine(
        per_route.join(get_canonical_routes(tables), "route_id"), "route_name"
    )
    return routes.withColumns(
        {
            "efficiency_rank": rank_by(desc_nulls_last("avg_efficiency")),
            "delay_rank": rank_by(asc_nulls_last("avg_delay_min")),
        }
    )


def best_food_temperature(spark: SparkSession, source: Source) -> DataFrame:
    """Rank food temperatures by mean customer satisfaction."""
    metrics = MetricSet(
        n_orders=row_count(), avg_satisfaction=mean("customer_satisfaction")
    )
    feedback = open_tables(spark, source)[FEEDBACK].filter(
        "food_temperature IS NOT NULL"
    )
    temperatures = aggregate_by_labels(feedback, ["food_temperature"], metrics)
    return temperatures.withColumn("rank", rank_by(desc_nulls_last("avg_satisfaction")))


def loyalty_spend_gap(spark: SparkSession, source: Source) -> DataFrame:
    """Return the difference in mean order value between members and non-members, as an amount and a percentage.

    The two means are put over a common denominator so that each metric is rounded only once.
    """
    tables = open_tables(spark, source)
    order_value = mean("order_value")
    spend_column, count_column = (part.name for part in order_value.parts)
    customers = aggregate_by_customer(tables, MetricSet(value=order_value)).join(
        tables[CUSTOMERS], "customer_id"
    )
    totals = customers.selectExpr(
        f"sum({spend_column}) FILTER (WHERE loyalty_program) AS member_spend",
        f"sum({count_column}) FILTER (WHERE loyalty_program) AS n_member",
        f"sum({spend_column}) FILTER (WHERE NOT loyalty_program) AS other_spend",
        f"CAST(sum({count_column}) FILTER (WHERE NOT loyalty_program) AS DECIMAL(19, 0)) AS n_other",
    )
    gap_numerator = "(member_spend * n_other - other_spend * n_member)"
    return totals.selectExpr(
        f"{rounded_ratio('member_spend', 'n_member')} AS member_avg",
        f"{rounded_ratio('other_spend', 'n_other')} AS non_member_avg",
        f"{rounded_ratio(gap_numerator, 'n_member * n_other')} AS difference",
        f"{rounded_ratio(f'100 * {gap_numerator}', 'other_spend * n_member')} AS pct_difference",
    )


def top_revenue_city(spark: SparkSession, source: Source) -> DataFrame:
    """Return the city with the highest revenue, along with its mean delay."""
    tables = open_tables(spark, source)
    metrics = MetricSet(
        total_revenue=sum_of("order_value"), avg_delay_min=mean("delivery_delay")
    )
    cities = metrics.combine(
        join_customer_city(aggregate_by_customer(tables, metrics), tables), "city"
    )
    return cities.orderBy(desc("total_revenue"), "city").limit(1)
