"""DuckDB SQL equivalents of the views and reports, defined over the nine warehouse tables."""

from pyspark.sql.types import NumericType

from tiffin.functions.duckdb_sql import key, mean, ratio, canonicalize_labels
from tiffin.schema import TABLES, TEXT, TIME, Field

_CANONICAL_ORDERS = canonicalize_labels("wh_orders", "delivery_method")
_CANONICAL_DELIVERIES = canonicalize_labels(
    "wh_deliveries", "traffic_condition", "weather_condition"
)
_CANONICAL_FEEDBACK = canonicalize_labels(
    "wh_feedback", "food_temperature", "food_condition"
)
_CANONICAL_ROUTES = canonicalize_labels("wh_routes", "route_name", "route_type")
_CANONICAL_LOCATIONS = canonicalize_labels("wh_locations", "city")

_AVG_DELAY = f"{mean('delivery_delay')} AS avg_delay_min"
_AVG_RATING = f"{mean('customer_rating')} AS avg_rating"
_AVG_SATISFACTION = f"{mean('customer_satisfaction')} AS avg_satisfaction"
_LATE_COUNT = "count(*) FILTER (delivery_delay >= 15) AS n_late"
_EFFICIENCY_TIER = """CASE WHEN route_efficiency >= 0.8 THEN 'high' WHEN route_efficiency <= 0.6 THEN 'low'
                WHEN route_efficiency IS NOT NULL THEN 'mid' END"""

REVENUE_METRICS = f"sum(order_value)::DOUBLE AS total_revenue, {mean('order_value')} AS avg_order_value"
DELAY_METRICS = f"count(*) AS n_orders, {_AVG_DELAY}, max(delivery_delay)::DOUBLE AS max_delay_min, {_AVG_RATING}"
ORDERS_WITH_CITY = f"wh_orders JOIN wh_customers USING (customer_id) JOIN {_CANONICAL_LOCATIONS} USING (location_id)"

# Views.

ORDER_SUMMARY = """
SELECT order_id, order_time, order_value, delivery_method, restaurant_id, food_item, c.customer_id,
       age, gender, loyalty_program, order_history, order_frequency, city,
       cuisine_name AS preferred_cuisine, delivery_distance, delivery_delay, traffic_condition,
       weather_condition, route_efficiency, route_name, route_type, f.* EXCLUDE (order_id)
FROM wh_orders
     LEFT JOIN wh_deliveries USING (order_id) LEFT JOIN wh_routes USING (route_id)
     LEFT JOIN wh_feedback f USING (order_id) LEFT JOIN wh_order_items USING (order_id)
     LEFT JOIN wh_customers c ON c.customer_id = wh_orders.customer_id
     LEFT JOIN wh_locations USING (location_id) LEFT JOIN wh_cuisines USING (cuisine_id)
"""

DELAY_DRIVERS = f"""
SELECT delivery_method, traffic_condition, weather_condition, {DELAY_METRICS}
FROM {_CANONICAL_ORDERS} JOIN {_CANONICAL_DELIVERIES} USING (order_id) LEFT JOIN wh_feedback USING (order_id)
GROUP BY ALL
"""

ROUTE_PERFORMANCE = f"""
SELECT route_name, route_type, count(*) AS n_deliveries, {mean('route_efficiency', 3)} AS avg_efficiency,
       {_AVG_DELAY}, {mean('delivery_distance')} AS avg_distance_km, {_AVG_RATING}
FROM wh_orders JOIN wh_deliveries USING (order_id) JOIN {_CANONICAL_ROUTES} USING (route_id)
     LEFT JOIN wh_feedback USING (order_id)
GROUP BY ALL
"""

SATISFACTION_DRIVERS = f"""
SELECT food_temperature, food_condition, count(*) AS n_orders, {_AVG_SATISFACTION}, {_AVG_RATING},
       {mean('food_freshness')} AS avg_freshness, {mean('packaging_quality')} AS avg_packaging
FROM {_CANONICAL_FEEDBACK} GROUP BY ALL
"""

_CUSTOMER_ORDERS = "wh_customers LEFT JOIN wh_orders USING (customer_id) LEFT JOIN wh_feedback USING (order_id)"

LOYALTY_ANALYSIS = f"""
SELECT loyalty_program, count(DISTINCT customer_id) AS n_customers, count(order_id) AS n_orders,
       {mean('order_value')} AS avg_order_value, sum(order_value)::DOUBLE AS total_revenue, {_AVG_RATING},
       {mean('order_history')} AS avg_order_history
FROM {_CUSTOMER_ORDERS} GROUP BY ALL
"""

CITY_METRICS = f"""
SELECT city, count(order_id) AS n_orders, {REVENUE_METRICS}, {_AVG_DELAY}, {_AVG_SATISFACTION}
FROM {_CUSTOMER_ORDERS} JOIN {_CANONICAL_LOCATIONS} USING (location_id) LEFT JOIN wh_deliveries USING (order_id)
GROUP BY ALL
"""

# Reports, report dispatch by name, and queries against the registered views.

RESTAURANT_SCORECARDS = f"""
SELECT restaurant_id, count(*) AS n_orders, {REVENUE_METRICS}, {_AVG_DELAY}, {_AVG_RATING}, {_AVG_SATISFACTION}
FROM wh_orders LEFT JOIN wh_deliveries USING (order_id) LEFT JOIN wh_feedback USING (order_id)
GROUP BY ALL
"""

RESTAURANT_REPORT = f"SELECT * FROM ({RESTAURANT_SCORECARDS}) WHERE restaurant_id = 1"

ALL_LATE_DELIVERIES = """
SELECT order_id, order_time, delivery_delay, traffic_condition, weather_condition, delivery_method,
       city, customer_rating
FROM wh_deliveries JOIN wh_orders USING (order_id) LEFT JOIN wh_feedback USING (order_id)
     JOIN wh_customers USING (customer_id) LEFT JOIN wh_locations USING (location_id)
WHERE delivery_delay >= 15
"""

LATE_DELIVERIES = (
    f"{ALL_LATE_DELIVERIES} ORDER BY delivery_delay DESC, order_id LIMIT 100"
)

CUSTOMER_PROFILES = f"""
SELECT customer_id, age, gender, city, cuisine_name AS preferred_cuisine, loyalty_program,
       order_frequency, count(order_id) AS n_orders, sum(order_value)::DOUBLE AS total_spend,
       {mean('order_value')} AS avg_order_value, {_AVG_RATING}
FROM {_CUSTOMER_ORDERS} LEFT JOIN wh_locations USING (location_id) LEFT JOIN wh_cuisines USING (cuisine_id)
GROUP BY ALL
"""

CUSTOMER_PROFILE = (
    f"SELECT * FROM ({CUSTOMER_PROFILES}) WHERE {key('customer_id')} = 'cust000001'"
)

DELIVERY_STATS_BY_METHOD = f"""
SELECT delivery_method, count(*) AS n_orders, {_AVG_DELAY}, min(delivery_delay)::DOUBLE AS min_delay_min,
       max(delivery_delay)::DOUBLE AS max_delay_min, {mean('delivery_distance')} AS avg_distance_km,
       {_AVG_RATING}
FROM {_CANONICAL_ORDERS} JOIN wh_deliveries USING (order_id) LEFT JOIN wh_feedback USING (order_id)
GROUP BY ALL
"""

TOP_FOOD_ITEMS = f"""
SELECT food_item, count(*) AS n_orders, {REVENUE_METRICS}
FROM {canonicalize_labels('wh_order_items', 'food_item')} JOIN wh_orders USING (order_id)
GROUP BY ALL ORDER BY n_orders DESC, food_item LIMIT 10
"""

REPORT_OVERVIEW = " UNION ALL ".join(
    f"""SELECT 'sp_{name}' AS report, {argument}::VARCHAR AS argument,
               (row_number() OVER (ORDER BY {sort_prefix}{subject}))::INT AS row_no,
               {subject}::VARCHAR AS subject, {n_orders}::BIGINT AS n_orders FROM ({report_sql})"""
    for name, argument, report_sql, sort_prefix, subject, n_orders in (
        ("restaurant_report", "1", RESTAURANT_REPORT, "", "restaurant_id", "n_orders"),
        (
            "late_deliveries",
            "15",
            LATE_DELIVERIES,
            "delivery_delay DESC, ",
            "order_id",
            "NULL",
        ),
        (
            "customer_profile",
            "'CUST000001'",
            CUSTOMER_PROFILE,
            "",
            "customer_id",
            "n_orders",
        ),
        (
            "delivery_stats_by_method",
            "NULL",
            DELIVERY_STATS_BY_METHOD,
            "avg_delay_min DESC, ",
            "delivery_method",
            "n_orders",
        ),
        (
            "top_food_items",
            "10",
            TOP_FOOD_ITEMS,
            "n_orders DESC, ",
            "food_item",
            "n_orders",
        ),
    )
)

VIEW_ROWS = {
    "vw_order_summary": ORDER_SUMMARY,
    "vw_delay_drivers": DELAY_DRIVERS,
    "vw_route_performance": ROUTE_PERFORMANCE,
    "vw_satisfaction_drivers": SATISFACTION_DRIVERS,
    "vw_loyalty_analysis": LOYALTY_ANALYSIS,
    "vw_city_metrics": CITY_METRICS,
}

# A group may return any spelling of its label, so select the normalized label key instead.
BREAKDOWNS_BY_LABEL_KEY = f"""
SELECT 'group' AS question, min(order_id) AS first_order_id, {key('traffic_condition')} AS label,
       count(*) AS n, {_AVG_DELAY}
FROM wh_deliveries GROUP BY 3
UNION ALL
SELECT 'filter', min(order_id), {key('traffic_condition')}, count(*), {_AVG_DELAY}
FROM wh_deliveries JOIN wh_orders USING (order_id)
WHERE {key('weather_condition')} IN ('rainy', 'sunny') AND {key('delivery_method')} = 'cargo velo' GROUP BY 3
UNION ALL
SELECT 'distinct', min(order_id), {key('food_temperature')}, count(DISTINCT {key('food_item')}), {_AVG_DELAY}
FROM ({ORDER_SUMMARY}) GROUP BY 3
"""

VIEW_DESCRIPTIONS = " UNION ALL ".join(
    f"""SELECT '{name}' AS view_name,
               (SELECT string_agg(column_name, ',') FROM (DESCRIBE {view_sql})) AS column_names,
               count(*) AS n_rows FROM ({view_sql})"""
    for name, view_sql in VIEW_ROWS.items()
)

ORDERS_BY_RESTAURANT_AND_LOYALTY = f"""
SELECT restaurant_id, loyalty_program, count(DISTINCT order_id) AS n_orders, count(food_item) AS n_items,
       count(DISTINCT order_id) FILTER (delivery_delay >= 15) AS n_late_orders
FROM ({ORDER_SUMMARY}) GROUP BY ALL
"""

# Breakdowns and chart data.

TABLE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS n_rows FROM {table}"
    for table in TABLES
)

CITY_REVENUE = f"SELECT city, count(*) AS n_orders, {REVENUE_METRICS} FROM {ORDERS_WITH_CITY} GROUP BY ALL"

CITY_MONTHLY_TREND = f"""
WITH months AS (
    SELECT city, date_trunc('month', order_time)::DATE AS order_month, count(*) AS n_orders, {_LATE_COUNT},
           sum(order_value) AS total_revenue, {_AVG_DELAY}
    FROM {ORDERS_WITH_CITY} LEFT JOIN wh_deliveries USING (order_id) GROUP BY ALL)
SELECT m.* REPLACE (m.total_revenue::DOUBLE AS total_revenue),
       (m.total_revenue - earlier.total_revenue)::DOUBLE AS revenue_change
FROM months m LEFT JOIN months earlier
     ON earlier.city = m.city AND earlier.order_month + INTERVAL 1 MONTH = m.order_month
"""

DELAY_BY_TRAFFIC = f"SELECT traffic_condition, count(*) AS n, {_AVG_DELAY} FROM {_CANONICAL_DELIVERIES} GROUP BY ALL"

DELAY_BY_TRAFFIC_WEATHER = f"""
SELECT traffic_condition, weather_condition, {mean('delivery_delay')} AS avg_delay
FROM {_CANONICAL_DELIVERIES} GROUP BY ALL
"""

WORST_DELAY_CONDITIONS = (
    f"{DELAY_DRIVERS} ORDER BY avg_delay_min DESC, 1, 2, 3 LIMIT 15"
)

DELAY_CUBE = f"""
SELECT ['method,traffic,weather', 'method,traffic', 'method,weather', 'method', 'traffic,weather',
        'traffic', 'weather', 'all'][1 + grouping(delivery_method, traffic_condition, weather_condition)]
           AS grouped_by,
       delivery_method, traffic_condition, weather_condition, count(*) AS n_orders, {_LATE_COUNT}, {_AVG_DELAY}
FROM {_CANONICAL_ORDERS} JOIN {_CANONICAL_DELIVERIES} USING (order_id)
GROUP BY CUBE (delivery_method, traffic_condition, weather_condition) HAVING count(*) > 0
"""

_WEATHER_PIVOT_COLUMNS = ", ".join(
    mean(f"CASE WHEN {key('weather_condition')} = '{weather}' THEN delivery_delay END")
    + f" AS {weather}"
    for weather in ("cloudy", "foggy", "hail", "rainy", "snowy", "sunny")
)

DELAY_PIVOT = f"SELECT traffic_condition, {_WEATHER_PIVOT_COLUMNS} FROM {_CANONICAL_DELIVERIES} GROUP BY ALL"

METHOD_DELAY_SERIES = f"""
SELECT delivery_method, avg_delay_min, printf('%.2f', avg_delay_min) AS label
FROM ({DELIVERY_STATS_BY_METHOD})
"""

LOYALTY_SERIES = (
    f"SELECT loyalty_program, avg_order_value, total_revenue FROM ({LOYALTY_ANALYSIS})"
)

CHART_SERIES = f"""
SELECT *, printf('%.2f', value) AS label FROM (
    SELECT 'method_delay' AS chart, delivery_method AS category, avg_delay_min AS value
    FROM ({DELIVERY_STATS_BY_METHOD})
    UNION ALL SELECT 'loyalty_order_value', loyalty_program::VARCHAR, avg_order_value FROM ({LOYALTY_ANALYSIS})
    UNION ALL SELECT 'loyalty_revenue', loyalty_program::VARCHAR, total_revenue FROM ({LOYALTY_ANALYSIS}))
"""

# Recurring business questions.

SLOWEST_METHOD = (
    f"{DELIVERY_STATS_BY_METHOD} ORDER BY avg_delay_min DESC, delivery_method LIMIT 1"
)

ROUTE_RANK_COMPARISON = f"""
SELECT *, (rank() OVER (ORDER BY avg_efficiency DESC))::INT AS efficiency_rank,
       (rank() OVER (ORDER BY avg_delay_min))::INT AS delay_rank
FROM (SELECT route_name, count(*) AS n_deliveries, {mean('route_efficiency', 3)} AS avg_efficiency, {_AVG_DELAY}
      FROM wh_orders JOIN wh_deliveries USING (order_id) JOIN {_CANONICAL_ROUTES} USING (route_id) GROUP BY ALL)
"""

BEST_FOOD_TEMPERATURE = f"""
SELECT *, (rank() OVER (ORDER BY avg_satisfaction DESC))::INT AS rank
FROM (SELECT food_temperature, count(*) AS n_orders, {_AVG_SATISFACTION}
      FROM {_CANONICAL_FEEDBACK} WHERE food_temperature IS NOT NULL GROUP BY ALL)
"""

LOYALTY_SPEND_GAP = f"""
SELECT {ratio('a', 'n')} AS member_avg, {ratio('b', 'm')} AS non_member_avg,
       {ratio('a * m - b * n', 'n * m')} AS difference,
       {ratio('100 * (a * m - b * n)', 'b * n')} AS pct_difference
FROM (SELECT sum(order_value) FILTER (loyalty_program) AS a, count(*) FILTER (loyalty_program) AS n,
             sum(order_value) FILTER (NOT loyalty_program) AS b, count(*) FILTER (NOT loyalty_program) AS m
      FROM wh_orders JOIN wh_customers USING (customer_id))
"""

TOP_REVENUE_CITY = f"""
SELECT city, total_revenue, avg_delay_min FROM ({CITY_METRICS}) WHERE n_orders > 0
ORDER BY total_revenue DESC, city LIMIT 1
"""


def _factor_ranking_sql(from_clause: str, target: str, factors: dict[str, str]) -> str:
    factor_stats_sql = " UNION ALL ".join(
        f"""SELECT '{factor}' AS factor, count(*) AS n_rows, count(DISTINCT level) AS n_levels,
                   max(level_mean) - min(level_mean) AS spread,
                   var_pop(level_mean) / nullif(var_pop(y), 0) AS eta_squared
            FROM (SELECT {level_expr} AS level, {target} AS y,
                         avg({target}) OVER (PARTITION BY {level_expr}) AS level_mean
                  FROM {from_clause} WHERE {level_expr} IS NOT NULL AND {target} IS NOT NULL)"""
        for factor, level_expr in factors.items()
    )
    return f"SELECT *, (rank() OVER (ORDER BY round(eta_squared, 4) DESC))::INT AS rank FROM ({factor_stats_sql})"


# Detailed delay, satisfaction and loyalty analyses.

DELAY_FACTOR_RANKING = _factor_ranking_sql(
    "wh_deliveries LEFT JOIN wh_orders USING (order_id) LEFT JOIN wh_routes USING (route_id)",
    "delivery_delay",
    {
        c: key(c)
        for c in (
            "traffic_condition",
            "weather_condition",
            "delivery_method",
            "route_name",
        )
    }
    | {"efficiency_tier": _EFFICIENCY_TIER},
)

SATISFACTION_FACTOR_RANKING = _factor_ranking_sql(
    "wh_feedback",
    "customer_satisfaction",
    {
        c: key(f"{c}::VARCHAR")
        for c in ("food_temperature", "food_freshness", "packaging_quality")
    },
)

EFFICIENCY_TIERS = f"""
SELECT CASE grouping(tier, route_name) WHEN 0 THEN 'route' WHEN 1 THEN 'tier' ELSE 'all' END AS scope,
       tier, route_name, count(*) AS n_deliveries, {_AVG_DELAY}
FROM (SELECT *, {_EFFICIENCY_TIER} AS tier FROM wh_deliveries WHERE route_efficiency IS NOT NULL)
     LEFT JOIN {_CANONICAL_ROUTES} USING (route_id)
GROUP BY ROLLUP (tier, route_name) HAVING count(*) > 0
"""

EFFICIENCY_DELAY_FIT = """
SELECT n, corr, slope, mean_y - slope * mean_x AS intercept, corr * corr AS r2
FROM (SELECT count(*) AS n, covar_pop(x, y) / nullif(stddev_pop(x) * stddev_pop(y), 0) AS corr,
             covar_pop(x, y) / nullif(var_pop(x), 0) AS slope, avg(x) AS mean_x, avg(y) AS mean_y
      FROM (SELECT route_efficiency AS x, delivery_delay AS y FROM wh_deliveries)
      WHERE x IS NOT NULL AND y IS NOT NULL)
"""

BEST_QUALITY_COMBINATION = f"""
SELECT food_temperature, food_freshness, packaging_quality, count(*) AS n_orders, {_AVG_SATISFACTION}
FROM {_CANONICAL_FEEDBACK}
WHERE food_temperature IS NOT NULL AND food_freshness IS NOT NULL
      AND packaging_quality IS NOT NULL AND customer_satisfaction IS NOT NULL
GROUP BY ALL HAVING count(*) >= 10 ORDER BY avg_satisfaction DESC, 1, 2, 3 LIMIT 10
"""

SATISFACTION_BY_DELAY = f"""
SELECT (floor(delivery_delay / 5) * 5)::INT AS band_start, count(*) AS n_orders, {_AVG_SATISFACTION}, {_AVG_RATING}
FROM wh_deliveries JOIN wh_feedback USING (order_id) WHERE delivery_delay IS NOT NULL GROUP BY ALL
"""

LOYALTY_ROI = f"""
WITH sides AS (
    SELECT loyalty_program, coalesce(sum(order_value), 0)::DOUBLE AS revenue,
           count(order_id) / count(DISTINCT customer_id) AS orders_per_customer,
           avg(order_value) AS spend, avg(customer_rating) AS rating
    FROM {_CUSTOMER_ORDERS} GROUP BY ALL)
SELECT s.loyalty_program, s.revenue / nullif(s.revenue + coalesce(other.revenue, 0), 0) AS revenue_share,
       s.orders_per_customer, s.spend - other.spend AS spend_diff, s.rating - other.rating AS rating_diff
FROM sides s LEFT JOIN sides other ON other.loyalty_program = (NOT s.loyalty_program)
"""

_MEASURE_GAPS = " UNION ALL ".join(
    f"""SELECT '{measure}' AS measure, count(member) AS n_members, count(other) AS n_others,
               avg(member) - avg(other) AS difference,
               sqrt(var_samp(member) / count(member) + var_samp(other) / count(other)) AS std_error
        FROM (SELECT CASE WHEN loyalty_program THEN {agg_expr} END AS member,
                     CASE WHEN NOT loyalty_program THEN {agg_expr} END AS other
              FROM {_CUSTOMER_ORDERS} GROUP BY customer_id, loyalty_program)"""
    for measure, agg_expr in (
        ("order_count", "count(order_id)"),
        ("order_value", "avg(order_value)"),
        ("rating", "avg(customer_rating)"),
    )
)

LOYALTY_GAP_INTERVALS = f"""
SELECT *, difference - 1.96 * std_error AS ci_low, difference + 1.96 * std_error AS ci_high
FROM ({_MEASURE_GAPS})
"""

LOYALTY_REORDER_GAPS = """
SELECT loyalty_program, count(DISTINCT o.customer_id) AS n_ordering,
       count(DISTINCT o.customer_id) FILTER (gap IS NOT NULL) AS n_repeating, count(gap) AS n_gaps,
       avg(gap) AS avg_gap_hours, median(gap) AS median_gap_hours
FROM wh_customers LEFT JOIN (
    SELECT customer_id, date_diff('microsecond',
        lag(order_time) OVER (PARTITION BY customer_id ORDER BY order_time), order_time) / 3.6e9 AS gap
    FROM wh_orders) o USING (customer_id)
GROUP BY ALL
"""

LOYALTY_COHORT_RETENTION = """
WITH cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY loyalty_program, cohort_month) AS cohort_size
    FROM (SELECT customer_id, loyalty_program, date_trunc('month', min(order_time))::DATE AS cohort_month
          FROM wh_orders JOIN wh_customers USING (customer_id) GROUP BY ALL))
SELECT *, n_active / cohort_size AS retention
FROM (SELECT loyalty_program, cohort_month, date_diff('month', cohort_month, order_time)::INT AS months_since,
             count(DISTINCT customer_id) AS n_active, cohort_size
      FROM wh_orders JOIN cohorts USING (customer_id) GROUP BY ALL)
"""

ANALYSIS_RESULT_SIZES = " UNION ALL ".join(
    f"""SELECT '{name}' AS result_name, count(*) AS n_rows,
               (SELECT count(*) FROM (DESCRIBE {query}))::INT AS n_columns FROM ({query})"""
    for name, query in (
        ("table_row_counts", TABLE_ROW_COUNTS),
        ("city_revenue", CITY_REVENUE),
        ("delay_by_traffic", DELAY_BY_TRAFFIC),
        ("worst_delay_conditions", WORST_DELAY_CONDITIONS),
        ("route_performance", ROUTE_PERFORMANCE),
        ("satisfaction_drivers", SATISFACTION_DRIVERS),
        ("loyalty_analysis", LOYALTY_ANALYSIS),
        ("restaurant_report", RESTAURANT_REPORT),
        ("top_food_items", TOP_FOOD_ITEMS),
        ("late_deliveries", LATE_DELIVERIES),
        ("delivery_stats_by_method", DELIVERY_STATS_BY_METHOD),
        ("chart_series", CHART_SERIES),
        ("delay_pivot", DELAY_PIVOT),
        ("slowest_method", SLOWEST_METHOD),
        ("route_rank_comparison", ROUTE_RANK_COMPARISON),
        ("best_food_temperature", BEST_FOOD_TEMPERATURE),
        ("loyalty_spend_gap", LOYALTY_SPEND_GAP),
        ("top_revenue_city", TOP_REVENUE_CITY),
    )
)


def _column_profile_sql(table: str, field: Field) -> str:
    column = field.name
    is_label = field.data_type == TEXT and column not in ("order_id", "customer_id")
    numeric_expr = column if isinstance(field.data_type, NumericType) else "NULL"
    time_expr = column if field.data_type == TIME else "NULL"
    label_expr = column if is_label else "NULL::VARCHAR"
    return f"""
    SELECT * FROM (
        SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS n_rows,
               count(*) - count({column}) AS n_null,
               count(DISTINCT {key(column) if is_label else column}) AS n_distinct,
               min({numeric_expr})::DECIMAL(23, 4) AS min_number, max({numeric_expr})::DECIMAL(23, 4) AS max_number,
               min({time_expr})::TIMESTAMP AS min_time, max({time_expr})::TIMESTAMP AS max_time
        FROM {table}
    ) LEFT JOIN (
        SELECT min(label) AS top_label, count(*) AS top_count FROM (SELECT {label_expr} AS label FROM {table})
        WHERE label IS NOT NULL GROUP BY {key('label')} ORDER BY top_count DESC, top_label LIMIT 1
    ) ON true
    """


COLUMN_PROFILES = "UNION ALL".join(
    _column_profile_sql(name, field) for name in TABLES for field in TABLES[name].fields
)
