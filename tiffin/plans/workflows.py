"""End-to-end workflows that load raw input and register the analytics views."""

from pyspark.sql import DataFrame, SparkSession

from tiffin.analytics.catalog import read_view, register_views
from tiffin.analytics.exploration import city_revenue
from tiffin.plans.loading import LoadReport, load_csv_folder, load_feed
from tiffin.schema import CUSTOMERS, LOCATIONS, ORDERS
from tiffin.sources.warehouse import Warehouse


def set_up_from_csv(spark: SparkSession, folder: str, location: str) -> LoadReport:
    """Create the tables if needed, load a folder of CSV files and register the views."""
    report = load_csv_folder(spark, folder, location)
    register_views(spark, location)
    return report


def load_and_refresh_cities(feed_df: DataFrame, location: str) -> DataFrame:
    """Load a feed while the views stay queryable, and return the city metrics with ``n_new_orders``."""
    spark = feed_df.sparkSession
    warehouse = Warehouse(feed_df.sparkSession, location)
    register_views(spark, location)
    before = warehouse.snapshot()
    load_feed(feed_df, location)

    after = warehouse.snapshot()
    increment = {
        ORDERS: after.added_since(before, ORDERS),
        CUSTOMERS: after[CUSTOMERS],
        LOCATIONS: after[LOCATIONS],
    }
    new_order_counts_df = city_revenue(spark, increment).selectExpr(
        "city", "n_orders AS n_new_orders"
    )
    city_metrics_df = read_view(spark, "vw_city_metrics")
    metric_columns = city_metrics_df.drop("city", "n_orders").columns
    return (
        city_metrics_df.join(new_order_counts_df, "city", "left")
        .fillna({"n_new_orders": 0})
        .select("city", "n_orders", "n_new_orders", *metric_columns)
    )
