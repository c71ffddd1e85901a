"""Factor effects on delivery delay and ratings, each adjusted for the other factors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, concat_ws, expr, greatest, lit

from tiffin.analytics.common import get_delivered_orders
from tiffin.functions.labels import label_key
from tiffin.models.additive import AdditiveModel
from tiffin.operators.rows import union_all
from tiffin.schema import DELIVERIES, FEEDBACK, ORDERS
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Source, Tables, open_tables

# Delay factors other than the restaurant, mapped to their source tables.
_DELAY_FACTORS = {
    "traffic_condition": DELIVERIES,
    "weather_condition": DELIVERIES,
    "delivery_method": ORDERS,
    "route_id": DELIVERIES,
}


def adjusted_delay_effects(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the effect on delay, in minutes, of each level of traffic, weather, method, route and restaurant.

    All effects are fitted jointly, so a route's effect is not confounded by its typical traffic.
    Null is treated as a separate level, and each factor's effects average zero over the deliveries.
    """
    tables = open_tables(spark, source)
    observations = (
        get_delivered_orders(tables)
        .filter("delivery_delay IS NOT NULL")
        .select(
            col("restaurant_id").alias("group"),
            array(*map(_encode_level, _DELAY_FACTORS)).alias("levels"),
            col("delivery_delay").alias("target"),
        )
    )
    with Scratch(spark) as scratch:
        model = AdditiveModel(observations, scratch)
        level_effects = model.level_effects(F.max(F.abs("residual") / col("n")) < 1e-8)
        named_effects = level_effects.join(_level_names(tables), "level")
        restaurant_effects = model.group_effects(level_effects).selectExpr(
            "'restaurant_id' AS factor", "string(group) AS name", "n", "total", "effect"
        )
        effects = Scratch(spark).keep(
            named_effects.drop("level").unionByName(restaurant_effects)
        )

    # Safe to broadcast: there is only one offset for each of the five factors.
    offsets = effects.groupBy("factor").agg(expr("sum(n * effect) / sum(n) AS offset"))
    return effects.join(broadcast(offsets), "factor").selectExpr(
        "factor",
        "name AS level",
        "n AS n_deliveries",
        "total / n AS raw_avg_delay",
        "effect - offset AS effect",
    )


def adjusted_restaurant_ratings(
    spark: SparkSession, source: Source, penalty: float = 5
) -> DataFrame:
    """Return each restaurant's rating, adjusted for customer rating bias.

    The ``penalty`` acts like that many neutral ratings for every restaurant and customer, which
    shrinks those with few ratings toward the overall mean. Results are within 0.05% of the exact fit.
    """
    if penalty <= 0:
        raise ValueError("the penalty must be positive")
    tables = open_tables(spark, source)
    observations = (
        tables[ORDERS]
        .join(tables[FEEDBACK].filter("customer_rating IS NOT NULL"), "order_id")
        .selectExpr(
            "customer_id AS group",
            "array(restaurant_id) AS levels",
            "customer_rating AS target",
        )
    )
    with Scratch(spark) as scratch:
        model = AdditiveModel(observations, scratch, penalty)
        tolerance = greatest(
            5e-4 * F.min(F.abs(model.mean + col("solution"))), lit(1e-9)
        )
        ratings = model.level_effects(
            F.max(F.abs("residual") / col("slack")) <= tolerance
        ).select(
            col("level").alias("restaurant_id"),
            col("n").alias("n_ratings"),
            (col("total") / col("n")).alias("raw_rating"),
            (model.mean + col("effect")).alias("adjusted_rating"),
        )
        return Scratch(spark).keep(ratings)


def _level_names(tables: Tables) -> DataFrame:
    """Return the ``factor`` and display ``name`` of each encoded ``level``."""
    label_variants = union_all(
        tables[table]
        .select(factor)
        .distinct()
        .select(lit(factor), _encode_level(factor), col(factor).cast("string"))
        .toDF("factor", "level", "name")
        for factor, table in _DELAY_FACTORS.items()
    )
    return label_variants.groupBy("factor", "level").agg(F.min("name").alias("name"))


def _encode_level(factor: str) -> Column:
    """Encode a level as ``<factor initial>:<label key>``, or just the initial if the value is null."""
    return concat_ws(":", lit(factor[0]), label_key(f"string({factor})"))
