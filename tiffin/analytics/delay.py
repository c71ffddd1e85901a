"""Analyze the drivers of delivery delay and how well the route efficiency score predicts it."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffin.analytics.common import (
    HIGH_EFFICIENCY,
    LOW_EFFICIENCY,
    efficiency_tier,
    get_canonical_routes,
    with_lookups,
)
from tiffin.functions.figures import MetricSet, mean, row_count
from tiffin.operators.variance import rank_factors
from tiffin.schema import DELIVERIES, ORDERS, ROUTES
from tiffin.sources.warehouse import Source, open_tables

_DELAY_FACTORS = (
    "traffic_condition",
    "weather_condition",
    "delivery_method",
    "route_name",
    "efficiency_tier",
)


def delay_factor_ranking(spark: SparkSession, source: Source) -> DataFrame:
    """Rank traffic, weather, delivery method, route and efficiency tier by the delay variance they explain."""
    tables = open_tables(spark, source)
    deliveries = with_lookups(
        tables[DELIVERIES].join(tables[ORDERS], "order_id", "left"), tables, ROUTES
    )
    return rank_factors(
        deliveries.withColumn("efficiency_tier", efficiency_tier()),
        "delivery_delay",
        _DELAY_FACTORS,
    )


def efficiency_tiers(
    spark: SparkSession,
    source: Source,
    low: Decimal = LOW_EFFICIENCY,
    high: Decimal = HIGH_EFFICIENCY,
) -> DataFrame:
    """Roll up delivery count and mean delay by efficiency tier and route.

    ``scope`` gives the aggregation level: ``route``, ``tier`` or ``all``.
    """
    tables = open_tables(spark, source)
    metrics = MetricSet(n_deliveries=row_count(), avg_delay_min=mean("delivery_delay"))
    scored_deliveries = tables[DELIVERIES].filter("route_efficiency IS NOT NULL")
    scope = expr(
        "CASE grouping_id() WHEN 0 THEN 'route' WHEN 1 THEN 'tier' ELSE 'all' END"
    )
    rollup_df = (
        metrics.partial(
            scored_deliveries, efficiency_tier(low, high).alias("tier"), "route_id"
        )
        .join(get_canonical_routes(tables), "route_id", "left")
        .rollup("tier", "route_name")
        .agg(scope.alias("scope"), *metrics.mergers())
    )
    return metrics.finish(rollup_df, "scope", "tier", "route_name")


def efficiency_delay_fit(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the correlation and least-squares regression of delay on the efficiency score.

    Statistics that are undefined for a constant column are null. Floating-point error can give a constant
    column a tiny nonzero variance, so constant columns are detected by comparing min and max.
    """
    return (
        open_tables(spark, source)[DELIVERIES]
        .filter("route_efficiency IS NOT NULL AND delivery_delay IS NOT NULL")
        .selectExpr("double(route_efficiency) AS x", "double(delivery_delay) AS y")
        .selectExpr(
            "count(*) AS n",
            *(
                f"CASE WHEN min(x) = max(x) THEN NULL WHEN min(y) = max(y) THEN {constant_y_expr} ELSE {fit_expr} END AS {name}"
                for name, constant_y_expr, fit_expr in (
                    (
                        "corr",
                        "NULL",
                        "try_divide(covar_pop(y, x), stddev_pop(x) * stddev_pop(y))",
                    ),
                    ("slope", "0", "regr_slope(y, x)"),
                    ("intercept", "min(y)", "regr_intercept(y, x)"),
                )
            ),
        )
        .selectExpr("*", "corr * corr AS r2")
    )
