"""DuckDB reference queries for the streaming jobs' results after all input has been processed."""

from tiffin.analytics.duckdb_sql import (
    ALL_LATE_DELIVERIES,
    DELAY_METRICS,
    ORDERS_WITH_CITY,
    REVENUE_METRICS,
)
from tiffin.functions.duckdb_sql import canonicalize_labels
from tiffin.plans.duckdb_sql import WITH_CLEAN

LOADED_ORDERS = f"""{WITH_CLEAN}
SELECT order_id, customer_id, restaurant_id, order_time, order_value, delivery_method, food_item,
       delivery_delay, customer_rating,
       first(loyalty_program) OVER (PARTITION BY customer_id ORDER BY src_pos) AS loyalty_program
FROM clean
"""

FEED_DELAY_DRIVERS = f"""{WITH_CLEAN}
SELECT delivery_method, traffic_condition, weather_condition, {DELAY_METRICS}
FROM {canonicalize_labels('clean', 'delivery_method', 'traffic_condition', 'weather_condition')} GROUP BY ALL
"""

LATE_ALERTS = ALL_LATE_DELIVERIES

ORDER_STATUS = """
SELECT order_id, order_time, delivery_time,
       CASE WHEN d.order_id IS NULL THEN 'open'
            WHEN delivery_time BETWEEN order_time AND order_time + INTERVAL 2 HOUR THEN 'in_time'
            WHEN delivery_time > order_time THEN 'overdue' ELSE 'bad_time' END AS status
FROM wh_orders LEFT JOIN wh_deliveries d USING (order_id)
"""

CITY_DAILY_REVENUE = f"""
SELECT city, order_time::DATE AS order_date, count(*) AS n_orders, {REVENUE_METRICS}
FROM {ORDERS_WITH_CITY} GROUP BY ALL
"""
