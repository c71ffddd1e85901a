"""Register the nine tables and six views for querying with Spark SQL."""

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit

from tiffin.analytics.collation import collated, run_query
from tiffin.analytics.common import LATE_MINUTES
from tiffin.analytics.procedures import call_report
from tiffin.analytics.views import VIEWS
from tiffin.functions.figures import rounded_ratio
from tiffin.functions.labels import label_key_sql
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import count_rows, literal_frame, union_all
from tiffin.schema import TABLES
from tiffin.sources.store import Snapshot
from tiffin.sources.warehouse import Warehouse

# Matches ``CALL name(argument)``, where the optional argument is a number or a quoted string.
_CALL_PATTERN = re.compile(
    r"(?i)\s*CALL\s+(\w+)\s*\(\s*(?:([-+.\d]+)|'((?:[^']|'')*)')?\s*\)[\s;]*"
)

# Maps each catalog name to its kind and its source table or view definition.
DEFAULT_CATALOG = {
    **{
        table.removeprefix("wh_"): {"kind": "table", "source": table}
        for table in TABLES
    },
    **{view: {"kind": "view", "source": view} for view in VIEWS},
}

# Metadata key under which a warehouse stores its deployed catalog.
CATALOG_METADATA_KEY = "names"

# Session config key for the location and version of the warehouse backing the registered views.
_REGISTERED_WAREHOUSE_KEY = "spark.tiffin.servedWarehouse"

_ORDERS_BY_RESTAURANT_AND_LOYALTY = """
    SELECT restaurant_id, loyalty_program, count(*) AS n_orders, sum(n_items) AS n_items,
           count_if(delivery_delay >= :late_minutes) AS n_late_orders
    FROM (SELECT restaurant_id, loyalty_program, delivery_delay, count(food_item) AS n_items
          FROM vw_order_summary
          GROUP BY order_id, restaurant_id, loyalty_program, delivery_delay)
    GROUP BY restaurant_id, loyalty_program
"""

_GROUP_METRICS = (
    "min(order_id) AS first_order_id, {label} AS label, {count} AS n, "
    f"{rounded_ratio('sum(delivery_delay)', 'count(delivery_delay)')} AS avg_delay_min"
)
_BY_TRAFFIC = _GROUP_METRICS.format(label="traffic_condition", count="count(*)")
_BY_TEMPERATURE = _GROUP_METRICS.format(
    label="food_temperature", count="count(DISTINCT food_item)"
)
_LABEL_QUERIES = {
    "group": f"SELECT {_BY_TRAFFIC} FROM wh_deliveries GROUP BY traffic_condition",
    "filter": f"""SELECT {_BY_TRAFFIC} FROM wh_deliveries JOIN wh_orders USING (order_id)
                  WHERE weather_condition IN ('rainy', 'SUNNY') AND delivery_method = 'CARGO VELO'
                  GROUP BY traffic_condition""",
    "distinct": f"SELECT {_BY_TEMPERATURE} FROM vw_order_summary GROUP BY food_temperature",
}


def register_views(spark: SparkSession, location: str) -> None:
    """Make a warehouse's tables and views queryable by name, replacing older definitions.

    The views refresh immediately after this application's loads. Loads by other applications are picked up
    on reads through :func:`query_views`, :func:`read_view` or a session from ``lasting_names.open_warehouse``.
    """
    warehouse = Warehouse(spark, location)
    create_temp_views(warehouse.snapshot())
    warehouse.follow(lambda session, _: refresh_views(session))


def create_temp_views(snapshot: Snapshot) -> None:
    """Create temp views over a snapshot for the ``wh_`` tables and the deployed or default catalog.

    The views hold no data, and defining them triggers no Spark job. Label columns are case- and accent-insensitive.
    Also registers the SQL function ``label_key(text)``, which returns the key shared by all spellings of a label.
    """
    spark = snapshot.store.spark
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION label_key(label STRING) RETURNS STRING "
        f"RETURN {label_key_sql('label')}"
    )
    tables = {name: collated(snapshot[name]) for name in TABLES if name in snapshot}
    sources = tables | map_concurrently(
        spark, lambda name: collated(VIEWS[name](spark, snapshot)), VIEWS
    )
    aliases = {
        name: entry["source"]
        for name, entry in snapshot.notes.get(
            CATALOG_METADATA_KEY, DEFAULT_CATALOG
        ).items()
    }
    for name, df in (
        tables
        | {
            name: sources[source]
            for name, source in aliases.items()
            if source in sources
        }
    ).items():
        df.createOrReplaceTempView(name)
    spark.conf.set(
        _REGISTERED_WAREHOUSE_KEY,
        json.dumps([snapshot.store.location, snapshot.version]),
    )


def refresh_views(spark: SparkSession) -> None:
    """Refresh the session's registered views, if any, to the latest warehouse version."""
    location, version = _get_registered_warehouse(spark)
    if location and (warehouse := Warehouse(spark, location)).has_version(version + 1):
        create_temp_views(warehouse.snapshot())


def ensure_views_registered(spark: SparkSession, location: str) -> None:
    """Register a warehouse's views unless its latest version is already registered in the session."""
    warehouse = Warehouse(spark, location)
    if _get_registered_warehouse(spark) != [
        warehouse.location,
        warehouse.latest_version(),
    ]:
        register_views(spark, location)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a registered table or view at the latest version published by any application."""
    return query_views(spark, "SELECT * FROM IDENTIFIER(:name)", name=name)


def query_views(spark: SparkSession, text: str, **parameters: object) -> DataFrame:
    """Run a read-only SQL query against the registered views, binding ``:name`` markers to ``parameters``.

    Labels are grouped, compared and sorted ignoring case and accents; ids are compared exactly. Rows keep
    their stored spelling, and a group returns an arbitrary spelling from its rows. ``string(label)`` and the
    result's string columns compare exactly. Statements that modify state raise a syntax error.
    """
    refresh_views(spark)
    return run_query(
        spark, text.strip().rstrip(";"), [*TABLES, *DEFAULT_CATALOG], parameters
    )


def run_sql(
    spark: SparkSession, location: str, text: str, **parameters: object
) -> DataFrame:
    """Run a query or a procedure call such as ``CALL sp_top_food_items(5)`` on the latest warehouse version."""
    if call_match := _CALL_PATTERN.fullmatch(text):
        name, numeric_arg, string_arg = call_match.groups()
        return call_report(
            spark,
            location,
            name,
            numeric_arg if string_arg is None else string_arg.replace("''", "'"),
        )
    ensure_views_registered(spark, location)
    return query_views(spark, text, **parameters)


def describe_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the views and return the column names and row count of each."""
    register_views(spark, location)
    views = {name: spark.table(name) for name in VIEWS}
    view_columns = [(name, ",".join(df.columns)) for name, df in views.items()]
    columns_df = literal_frame(
        spark, view_columns, "view_name string, column_names string"
    )
    row_counts_df = count_rows(views).withColumnRenamed("table_name", "view_name")
    return broadcast(columns_df).join(row_counts_df, "view_name")


def redeploy_views(spark: SparkSession, location: str) -> DataFrame:
    """Register the views twice to simulate an upgrade, then describe them."""
    register_views(spark, location)
    return describe_views(spark, location)


def orders_by_restaurant_and_loyalty(spark: SparkSession, location: str) -> DataFrame:
    """Count orders, items and late orders in ``vw_order_summary`` by restaurant and loyalty membership."""
    return run_sql(
        spark, location, _ORDERS_BY_RESTAURANT_AND_LOYALTY, late_minutes=LATE_MINUTES
    )


def label_breakdowns(spark: SparkSession, location: str) -> DataFrame:
    """Union three SQL queries that group, filter and count labels regardless of case and accents.

    ``group`` counts deliveries by traffic condition, ``filter`` does the same for cargo bike deliveries in
    rainy or sunny weather, and ``distinct`` counts distinct food items by food temperature. Each group
    includes its minimum order id and mean delay.
    """
    return union_all(
        run_sql(spark, location, sql).select(lit(query_name).alias("question"), "*")
        for query_name, sql in _LABEL_QUERIES.items()
    )


def _get_registered_warehouse(spark: SparkSession) -> list:
    return json.loads(spark.conf.get(_REGISTERED_WAREHOUSE_KEY, "[null, null]"))
