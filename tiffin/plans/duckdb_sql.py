"""DuckDB SQL equivalents of the cleaning, loading, audit and maintenance plans."""

import re

from tiffin.analytics.duckdb_sql import REVENUE_METRICS, VIEW_ROWS
from tiffin.functions.duckdb_sql import (
    clamp_number,
    cast_to_warehouse_type,
    key,
    mean,
    parse_double,
    parse_field,
    clamp_and_round,
    canonicalize_labels,
    text,
    type_range,
)
from tiffin.functions.fields import CLAMP_BOUNDS, MISSING_TOKENS, is_number
from tiffin.schema import (
    FEED_COLUMNS,
    FEED_FIELDS,
    FLAG,
    FOREIGN_KEYS,
    LOOKUPS,
    TABLES,
    TEXT,
)

_KEYS = ("order_id", "customer_id", "restaurant_id", "order_time")
_TEXTS = [column for column, field in FEED_FIELDS.items() if field.data_type == TEXT]
_FLAGS = [column for column, field in FEED_FIELDS.items() if field.data_type == FLAG]
_NUMBERS = list(filter(is_number, FEED_COLUMNS))
_DEFAULTS = {
    "order_value": "0::DECIMAL(10, 2)",
    **dict.fromkeys(("delivery_method", "food_item", "route_type"), "'unknown'"),
    **dict.fromkeys(_FLAGS, "false"),
}


def _render_per_column(
    template: str, columns=FEED_COLUMNS, separator: str = ", "
) -> str:
    """Render the template for each column, replacing ``$`` with its name, and join the results."""
    return separator.join(template.replace("$", column) for column in columns)


def _cleaning_ctes(feed_table: str) -> str:
    """Build the ``trimmed``, ``parsed``, ``typed``, ``valid`` and ``clean`` CTEs for a raw feed."""
    typed_exprs = (
        f"coalesce({cast_to_warehouse_type(c)}, {_DEFAULTS.get(c, 'NULL')}) AS {c}"
        for c in FEED_COLUMNS
    )
    return f"""
    trimmed AS (SELECT src_pos, {', '.join(f'{text(c)} AS {c}' for c in FEED_COLUMNS)} FROM {feed_table}),
    parsed AS (SELECT src_pos, {', '.join(f'{parse_field(c)} AS {c}' for c in FEED_COLUMNS)} FROM trimmed),
    typed AS (SELECT src_pos, {', '.join(typed_exprs)} FROM parsed),
    valid AS (SELECT * FROM typed WHERE {_render_per_column('$ IS NOT NULL', _KEYS, ' AND ')}),
    clean AS (SELECT * FROM valid QUALIFY src_pos = min(src_pos) OVER (PARTITION BY order_id))
    """


def _new_lookup_rows_sql(table: str, attributes: str = "") -> str:
    """Build a query for the new rows that the cleaned feed adds to a lookup table."""
    lookup = LOOKUPS[table]
    feed_column = lookup.feed_column
    return f"""
    SELECT (SELECT coalesce(max({lookup.id_column}), 0) FROM {table})
           + row_number() OVER (ORDER BY min({feed_column})), min({feed_column}) {attributes}
    FROM clean ANTI JOIN {table} ON {key(feed_column)} = {key(lookup.name_column)}
    WHERE {feed_column} IS NOT NULL GROUP BY {key(feed_column)}
    """


def _lookup_id_sql(names: str, table: str) -> str:
    """Build a subquery that resolves a cleaned row's name to an ID in ``names``, a table with the lookup's schema."""
    lookup = LOOKUPS[table]
    match_condition = f"{key(lookup.name_column)} = {key(lookup.feed_column)}"
    return f"(SELECT min({lookup.id_column}) FROM {names} WHERE {match_condition}) AS {lookup.id_column}"


# Queries for the new rows that the cleaned feed adds to each table.
_NEW_ROWS = {
    "wh_locations": _new_lookup_rows_sql("wh_locations"),
    "wh_cuisines": _new_lookup_rows_sql("wh_cuisines"),
    "wh_routes": _new_lookup_rows_sql(
        "wh_routes",
        _render_per_column(
            ", arg_min($, src_pos)",
            ("route_type", "small_route", "bike_friendly_route"),
            "",
        ),
    ),
    "wh_restaurants": "SELECT restaurant_id FROM clean EXCEPT SELECT restaurant_id FROM wh_restaurants",
    "wh_customers": f"""
        SELECT customer_id, age, gender, {_lookup_id_sql('merged_wh_locations', 'wh_locations')}, order_history,
               order_frequency, loyalty_program, {_lookup_id_sql('merged_wh_cuisines', 'wh_cuisines')}
        FROM clean ANTI JOIN wh_customers USING (customer_id)
        QUALIFY src_pos = min(src_pos) OVER (PARTITION BY customer_id)""",
    "wh_orders": f"""
        SELECT {_render_per_column('$', TABLES['wh_orders'].columns)} FROM clean ANTI JOIN wh_orders USING (order_id)""",
    "wh_order_items": f"""
        SELECT (SELECT coalesce(max(order_item_id), 0) FROM wh_order_items)
               + row_number() OVER (ORDER BY src_pos), order_id, food_item
        FROM clean c ANTI JOIN wh_order_items i
             ON i.order_id = c.order_id AND {key('i.food_item')} = {key('c.food_item')}""",
    "wh_deliveries": f"""
        SELECT {_render_per_column('$', TABLES['wh_deliveries'].columns)}
        FROM (SELECT *, {_lookup_id_sql('merged_wh_routes', 'wh_routes')} FROM clean)
             ANTI JOIN wh_deliveries USING (order_id)""",
    "wh_feedback": f"""
        SELECT {_render_per_column('$', TABLES['wh_feedback'].columns)} FROM clean ANTI JOIN wh_feedback USING (order_id)""",
}

# Key expression of an incoming cleaned row, per target table.
_OFFERED = dict.fromkeys(TABLES, "order_id") | {
    "wh_restaurants": "restaurant_id",
    "wh_customers": "customer_id",
    **{table: key(lookup.feed_column) for table, lookup in LOOKUPS.items()},
}

WITH_CLEAN = f"WITH {_cleaning_ctes('order_feed')}"

_WITH_MERGED = WITH_CLEAN + "".join(
    f", merged_{table} AS (SELECT *, false AS is_new FROM {table} UNION ALL SELECT *, true FROM ({query}))"
    for table, query in _NEW_ROWS.items()
)

# Cleaning: the full pipeline and its individual steps.

CLEAN_FEED = f"{WITH_CLEAN} SELECT * FROM clean"

TRIMMED_FIELDS = f"{WITH_CLEAN} SELECT * FROM trimmed"

PARSED_TIMES = f"{WITH_CLEAN} SELECT src_pos, order_time, delivery_time FROM parsed"

PARSED_NUMBERS = f"""{WITH_CLEAN}
SELECT src_pos, {', '.join(f'{parse_double(c)} AS {c}' for c in _NUMBERS)} FROM trimmed
"""

CLAMPED_NUMBERS = f"SELECT src_pos, {', '.join(f'{clamp_number(c)} AS {c}' for c in CLAMP_BOUNDS)} FROM ({PARSED_NUMBERS})"

FITTED_NUMBERS = f"""{WITH_CLEAN}
SELECT src_pos, {', '.join(f'{cast_to_warehouse_type(c)} AS {c}' for c in _NUMBERS)} FROM parsed
"""

PARSED_FLAGS = f"{WITH_CLEAN} SELECT src_pos, {', '.join(_FLAGS)} FROM typed"

FILLED_DEFAULTS = f"{WITH_CLEAN} SELECT src_pos, order_value, delivery_method, food_item, route_type FROM typed"

VALID_KEYS = f"{WITH_CLEAN} SELECT src_pos, {', '.join(_KEYS)} FROM valid"

FIRST_KEYS = f"{WITH_CLEAN} SELECT src_pos, {', '.join(_KEYS)} FROM clean"

CLEAN_FUNNEL = f"""{WITH_CLEAN}
SELECT n_in, n_in - n_valid AS n_missing_key, n_valid - n_out AS n_duplicate, n_out
FROM (SELECT (SELECT count(*) FROM typed) AS n_in, (SELECT count(*) FROM valid) AS n_valid,
             (SELECT count(*) FROM clean) AS n_out)
"""

# Feed data quality.

REJECTED_ROWS = f"""{WITH_CLEAN}
SELECT src_pos, order_id, 'missing_key' AS reason,
       concat_ws(',', {_render_per_column("CASE WHEN $ IS NULL THEN '$' END", _KEYS)}) AS missing_columns,
       NULL AS kept_src_pos
FROM typed ANTI JOIN valid USING (src_pos)
UNION ALL
SELECT valid.src_pos, order_id, 'duplicate', NULL, clean.src_pos
FROM valid JOIN clean USING (order_id) WHERE valid.src_pos <> clean.src_pos
"""

COERCION_REPORT = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT batch_no, '{c}' AS column_name, count(*) - count(t.{c}) AS n_missing,
               count(t.{c}) - count(p.{c}) AS n_unreadable,
               count(*) FILTER ({'false' if low is None else f'p.{c} < {low}'}) AS n_raised,
               count(*) FILTER ({'false' if high is None else f'p.{c} > {high}'}) AS n_lowered,
               count(p.{c}) - n_raised - n_lowered AS n_ok
        FROM order_feed JOIN trimmed t USING (src_pos) JOIN parsed p USING (src_pos) GROUP BY batch_no"""
    for c, (low, high) in (
        dict.fromkeys(FEED_COLUMNS, (None, None)) | CLAMP_BOUNDS
    ).items()
    if c not in _TEXTS + _FLAGS
)

REQUIRED_GAPS = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT '{column}' AS column_name, '{treatment}' AS treatment, count(*) AS n_null,
               min(src_pos) AS first_src_pos FROM parsed WHERE {column} IS NULL"""
    for treatment, columns in (
        ("drop_row", _KEYS),
        ("default", [column for column in _DEFAULTS if column != "traffic_avoidance"]),
        ("no_lookup_row", ("location", "preferred_cuisine", "route_taken")),
    )
    for column in columns
)

OVERSIZED_VALUES = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT src_pos, '{c}' AS column_name, '{violation}' AS violation, {c} AS value,
               length({c})::INT AS n_chars
        FROM trimmed SEMI JOIN (SELECT src_pos FROM parsed WHERE {condition}) USING (src_pos)"""
    for c, violation, condition in (
        *((c, "length", f"length({c}) > {FEED_FIELDS[c].max_length}") for c in _TEXTS),
        *(
            (
                c,
                "range",
                f"{clamp_and_round(c)} NOT BETWEEN {' AND '.join(type_range(c))}",
            )
            for c in _NUMBERS
        ),
    )
)

_STORED_NAMES = " UNION ALL ".join(
    f"SELECT '{lookup.feed_column}' AS feed_column, {lookup.name_column} AS name FROM {table}"
    for table, lookup in LOOKUPS.items()
)

CANONICAL_TEXT = f"""{WITH_CLEAN}
SELECT column_name, spelling,
       coalesce((SELECT min(name) FROM ({_STORED_NAMES})
                 WHERE feed_column = column_name AND {key('name')} = {key('spelling')}),
                min(spelling) OVER (PARTITION BY column_name, {key('spelling')})) AS canonical, n_rows
FROM (SELECT column_name, spelling, count(*) AS n_rows
      FROM (UNPIVOT clean ON {_render_per_column('$', _TEXTS[2:])} INTO NAME column_name VALUE spelling) GROUP BY ALL)
"""

KEY_LOOKUP = f"""{WITH_CLEAN}
SELECT order_id, {', '.join(f'{lookup.feed_column}, {_lookup_id_sql(t, t)}' for t, lookup in LOOKUPS.items())}
FROM clean
"""

IGNORED_CORRECTIONS = f"""{WITH_CLEAN},
kept AS (SELECT *, 'stored' AS kept_from FROM wh_orders
         UNION ALL SELECT *, 'feed' FROM ({_NEW_ROWS['wh_orders']}))
SELECT src_pos, order_id, kept_from,
       concat_ws(',', {_render_per_column("CASE WHEN v.$ <> k.$ THEN '$' END", (*_KEYS[1:], 'order_value'))},
                 CASE WHEN {key('v.delivery_method')} <> {key('k.delivery_method')}
                      THEN 'delivery_method' END) AS changed_columns,
       k.order_value AS kept_value, v.order_value AS offered_value
FROM valid v JOIN kept k USING (order_id) WHERE changed_columns <> ''
"""

# Loads.

MERGED_LOCATIONS = f"{_WITH_MERGED} SELECT * FROM merged_wh_locations"
MERGED_CUISINES = f"{_WITH_MERGED} SELECT * FROM merged_wh_cuisines"
MERGED_ROUTES = f"{_WITH_MERGED} SELECT * FROM merged_wh_routes"
MERGED_RESTAURANTS = f"{_WITH_MERGED} SELECT * FROM merged_wh_restaurants"
MERGED_CUSTOMERS = f"{_WITH_MERGED} SELECT * FROM merged_wh_customers"
MERGED_ORDERS = f"{_WITH_MERGED} SELECT * FROM merged_wh_orders"
MERGED_ORDER_ITEMS = f"{_WITH_MERGED} SELECT * FROM merged_wh_order_items"
MERGED_DELIVERIES = f"{_WITH_MERGED} SELECT * FROM merged_wh_deliveries"
MERGED_FEEDBACK = f"{_WITH_MERGED} SELECT * FROM merged_wh_feedback"

ASSIGNED_IDS = f"""{_WITH_MERGED}
SELECT 'wh_locations' AS table_name, location_id AS id, city AS subject FROM merged_wh_locations WHERE is_new
UNION ALL SELECT 'wh_cuisines', cuisine_id, cuisine_name FROM merged_wh_cuisines WHERE is_new
UNION ALL SELECT 'wh_routes', route_id, route_name FROM merged_wh_routes WHERE is_new
UNION ALL SELECT 'wh_order_items', order_item_id, order_id FROM merged_wh_order_items WHERE is_new
"""

APPENDED_COUNTS = f"""{WITH_CLEAN}
SELECT 'wh_orders' AS table_name, count(*) AS n_offered, count(*) AS n_after FROM clean
"""

INSERTED_ORDERS = f"{WITH_CLEAN} {_NEW_ROWS['wh_orders']}"

FIRST_LOAD_COUNTS = WITH_CLEAN + " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(DISTINCT {incoming_key}) AS n_rows FROM clean"
    for table, incoming_key in _OFFERED.items()
)

INCREMENTAL_LOAD_COUNTS = _WITH_MERGED + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) FILTER (NOT is_new) AS n_before,
               (SELECT count(DISTINCT {incoming_key}) FROM clean) AS n_offered,
               count(*) FILTER (is_new) AS n_inserted, count(*) AS n_after FROM merged_{table}"""
    for table, incoming_key in _OFFERED.items()
)

RECOVERY_COUNTS = f"""
SELECT table_name, n_before, n_before AS n_after_stop, n_after AS n_after_restart, n_after AS n_after_rerun
FROM ({INCREMENTAL_LOAD_COUNTS})
"""

_ITEM_KEY = f"[order_id, {key('food_item')}]"
_STORED_KEYS = _OFFERED | {
    table: key(lookup.name_column) for table, lookup in LOOKUPS.items()
}
_FIRST_OFFERS = " UNION ALL ".join(
    f"""SELECT batch_no, '{table}' AS table_name, count(new_key) AS n_inserted,
               (SELECT count(*) FROM {table}) AS n_before
        FROM (SELECT DISTINCT batch_no FROM order_feed) LEFT JOIN (
            SELECT new_key, min(batch_no) AS batch_no
            FROM (SELECT batch_no, {incoming_key} AS new_key FROM batches)
                 ANTI JOIN (SELECT {stored_key} AS new_key FROM {table}) USING (new_key)
            GROUP BY new_key) USING (batch_no)
        GROUP BY batch_no"""
    for table, (incoming_key, stored_key) in (
        {table: (_OFFERED[table], _STORED_KEYS[table]) for table in TABLES}
        | {"wh_order_items": (_ITEM_KEY, _ITEM_KEY)}
    ).items()
)

BACKLOG_COUNTS = f"""{WITH_CLEAN},
batches AS (SELECT valid.*, batch_no FROM valid JOIN order_feed USING (src_pos)
            QUALIFY src_pos = min(src_pos) OVER (PARTITION BY batch_no, valid.order_id))
SELECT batch_no, table_name, n_inserted,
       (n_before + sum(n_inserted) OVER (PARTITION BY table_name ORDER BY batch_no))::BIGINT AS n_after
FROM ({_FIRST_OFFERS})
"""

CITY_METRICS_AFTER_LOAD = f"""{_WITH_MERGED}
SELECT city, count(order_id) AS n_orders, count(*) FILTER (o.is_new) AS n_new_orders, {REVENUE_METRICS},
       {mean('delivery_delay')} AS avg_delay_min, {mean('customer_satisfaction')} AS avg_satisfaction
FROM merged_wh_customers JOIN {canonicalize_labels('merged_wh_locations', 'city')} USING (location_id)
     LEFT JOIN merged_wh_orders o USING (customer_id) LEFT JOIN merged_wh_deliveries USING (order_id)
     LEFT JOIN merged_wh_feedback USING (order_id)
GROUP BY city
"""

# CSV files.

_CSV_FIELD = r'(?:"(?:[^"\r\n]|"")*"|[^",\r\n]*)'
_CSV_VALUE = "fields[list_position(header, '$')]"
_CSV_RECORDS = f"""
lines AS (
    SELECT file_name, line_pos, CASE WHEN regexp_full_match(line_text || ',', '({_CSV_FIELD},)+') THEN
        [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
         FOR f IN regexp_extract_all(line_text || ',', '({_CSV_FIELD}),', 1)] END AS fields
    FROM feed_lines WHERE line_text <> ''),
headed AS (SELECT *, first(fields) OVER file AS header FROM lines
           WINDOW file AS (PARTITION BY file_name ORDER BY line_pos) QUALIFY row_number() OVER file > 1),
records AS (
    SELECT row_number() OVER (ORDER BY file_name, line_pos) AS src_pos, file_name,
           row_number() OVER (PARTITION BY file_name ORDER BY line_pos) AS record_no,
           {_render_per_column(f"CASE WHEN {_CSV_VALUE} NOT IN {('', *MISSING_TOKENS)} THEN {_CSV_VALUE} END AS $")}
    FROM headed WHERE len(fields) <= len(header))
"""

CSV_RECORDS = f"WITH {_CSV_RECORDS} SELECT * EXCLUDE (src_pos) FROM records"

_CUSTOMER_TRAITS = (
    "age",
    "gender",
    "loyalty_program",
    "order_history",
    "order_frequency",
)

CSV_ORDER_SUMMARY = f"""
WITH {_CSV_RECORDS}, {_cleaning_ctes('records')}
SELECT order_id, order_time, order_value, delivery_method, restaurant_id, food_item, customer_id,
       {_render_per_column('first($) OVER customer AS $', _CUSTOMER_TRAITS)},
       first(location) OVER customer AS city, first(preferred_cuisine) OVER customer AS preferred_cuisine,
       delivery_distance, delivery_delay, traffic_condition, weather_condition, route_efficiency,
       route_taken AS route_name,
       CASE WHEN route_taken IS NOT NULL THEN first(route_type) OVER route END AS route_type,
       {_render_per_column('$', TABLES['wh_feedback'].columns[1:])}
FROM {canonicalize_labels('clean', 'location', 'preferred_cuisine', 'route_taken')}
WINDOW customer AS (PARTITION BY customer_id ORDER BY src_pos),
       route AS (PARTITION BY route_taken ORDER BY src_pos)
"""

# Key audits.

_APPENDED_KEYS = {
    **{
        (table, TABLES[table].key.name): "NULL"
        for table in (*LOOKUPS, "wh_order_items")
    },
    **{
        (table, "order_id"): "order_id"
        for table in ("wh_orders", "wh_deliveries", "wh_feedback")
    },
    ("wh_customers", "customer_id"): "DISTINCT customer_id",
    ("wh_restaurants", "restaurant_id"): "DISTINCT restaurant_id",
    **{
        (t, lookup.name_column): f"DISTINCT {key(lookup.feed_column)}"
        for t, lookup in LOOKUPS.items()
    },
}

UNIQUE_KEY_SUMMARY = WITH_CLEAN + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, coalesce(sum(n), 0)::BIGINT AS n_values,
               count(*) FILTER (n > 1) AS n_repeated_keys, n_values - count(*) AS n_surplus
        FROM (SELECT count(*) AS n
              FROM (SELECT {column if column.endswith('_id') else key(column)} AS k FROM {table}
                    UNION ALL SELECT {appended_key} FROM valid)
              WHERE k IS NOT NULL GROUP BY k)"""
    for (table, column), appended_key in _APPENDED_KEYS.items()
)

MISSING_PARENTS = " UNION ALL ".join(
    f"""SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column,
               {fk.column}::VARCHAR AS missing_key, '{fk.parent}' AS parent_table, count(*) AS n_rows
        FROM {fk.child} ANTI JOIN {fk.parent} USING ({fk.column})
        WHERE {fk.column} IS NOT NULL GROUP BY {fk.column}""" for fk in FOREIGN_KEYS
)

# Deletions, key changes and repairs.

_DELETED_KEYS = (
    "SELECT old_key FROM key_changes WHERE change_kind = 'delete' AND table_name"
)

ROWS_AFTER_ORDER_DELETION = f"""
SELECT order_id, count(*) FILTER (t = 1) AS n_orders, count(*) FILTER (t = 2) AS n_items,
       count(*) FILTER (t = 3) AS n_deliveries, count(*) FILTER (t = 4) AS n_feedback
FROM (SELECT order_id, 1 AS t FROM wh_orders UNION ALL SELECT order_id, 2 FROM wh_order_items
      UNION ALL SELECT order_id, 3 FROM wh_deliveries UNION ALL SELECT order_id, 4 FROM wh_feedback)
     ANTI JOIN (SELECT order_id FROM wh_orders WHERE order_id IN ({_DELETED_KEYS} = 'wh_orders'))
     USING (order_id)
GROUP BY order_id
"""

IDS_SET_TO_NULL = " UNION ALL ".join(
    f"""SELECT '{fk.child}' AS child_table, '{fk.column}' AS child_column,
               {TABLES[fk.child].key.name} AS row_key, {fk.column} AS old_id,
               {LOOKUPS[fk.parent].name_column} AS old_name
        FROM {fk.child} JOIN {fk.parent} USING ({fk.column})
        WHERE {fk.column}::VARCHAR IN ({_DELETED_KEYS} = '{fk.parent}')"""
    for fk in FOREIGN_KEYS
    if fk.parent in LOOKUPS
)

_PARENTS = tuple(dict.fromkeys(fk.parent for fk in FOREIGN_KEYS))
_WITH_KEYS = f"""
WITH held(t, k) AS (
    {' UNION ALL '.join(f"SELECT '{t}', {TABLES[t].key.name}::VARCHAR FROM {t}" for t in _PARENTS)}),
used(t, k) AS (
    {' UNION ALL '.join(f"SELECT '{fk.parent}', {fk.column}::VARCHAR FROM {fk.child}" for fk in FOREIGN_KEYS)})
"""

PARENT_DELETION_VERDICTS = f"""{_WITH_KEYS}
SELECT table_name, old_key,
       CASE WHEN NOT EXISTS (FROM held WHERE t = table_name AND k = old_key) THEN 'unknown'
            WHEN n_orders > 0 THEN 'blocked' ELSE 'deleted' END AS status, n_orders
FROM (SELECT DISTINCT table_name, old_key,
             (SELECT count(*) FROM used WHERE t = table_name AND k = old_key) AS n_orders
      FROM key_changes WHERE change_kind = 'delete' AND old_key IS NOT NULL
           AND table_name IN ('wh_customers', 'wh_restaurants'))
"""

KEY_CHANGE_VERDICTS = f"""{_WITH_KEYS},
requests AS (SELECT DISTINCT table_name, old_key, new_key FROM key_changes
             WHERE change_kind = 'rekey' AND table_name IN {_PARENTS}
                   AND old_key IS NOT NULL AND new_key IS NOT NULL),
judged AS (
    SELECT *, CASE
        WHEN NOT EXISTS (FROM held WHERE t = table_name AND k = old_key) THEN 'unknown'
        WHEN CASE WHEN table_name IN ('wh_customers', 'wh_orders') THEN length(new_key) > 20
                  ELSE NOT regexp_full_match(new_key, '0|-?[1-9][0-9]*')
                       OR TRY_CAST(new_key AS BIGINT) IS NULL END THEN 'invalid'
        WHEN EXISTS (FROM held WHERE t = table_name AND k = new_key) THEN 'taken'
        WHEN count(*) OVER (PARTITION BY table_name, old_key) > 1
             OR count(*) OVER (PARTITION BY table_name, new_key) > 1
             OR EXISTS (FROM used WHERE t = table_name AND k = new_key) THEN 'conflict'
        ELSE 'applied' END AS status
    FROM requests)
SELECT *, (SELECT count(*) FROM used WHERE t = table_name AND k = old_key AND status = 'applied')
          AS n_references
FROM judged
"""

REPAIRED_ITEMS = f"""
SELECT *, count(*) OVER copies - 1 AS n_removed FROM wh_order_items
WINDOW copies AS (PARTITION BY order_id, {key('food_item')})
QUALIFY order_item_id = min(order_item_id) OVER copies
"""


def _iso_time_sql(column: str) -> str:
    """Build an expression that converts day- or month-first timestamps to ISO format and rounds fractional seconds."""
    time_expr = text(column)
    return rf"""
    CASE WHEN regexp_full_match({time_expr}, '\d\d/\d\d/\d{{4}} \d\d:\d\d')
         THEN try_strptime({time_expr}, ['%d/%m/%Y %H:%M', '%m/%d/%Y %H:%M'])::VARCHAR
         WHEN regexp_full_match({time_expr}, '\d{{4}}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{{1,6}}')
         THEN date_trunc('second', TRY_CAST({time_expr} AS TIMESTAMP) + INTERVAL 500 MILLISECOND)::VARCHAR
         ELSE {column} END AS {column}
    """


ORDERS_WITH_FURTHER_TIMES = f"""
WITH rewritten AS (SELECT * REPLACE ({_iso_time_sql('order_time')}, {_iso_time_sql('delivery_time')}) FROM order_feed),
     {_cleaning_ctes('rewritten')}
SELECT order_id, customer_id, restaurant_id, order_time, order_value, delivery_time FROM clean
"""

CUSTOMER_PERIODS = f"""
WITH {_cleaning_ctes('order_feed')},
     seen AS (SELECT c.*, 'location' AS attribute, location AS value FROM clean c
              UNION ALL
              SELECT c.*, 'loyalty_program', p.loyalty_program::VARCHAR FROM clean c JOIN parsed p USING (src_pos)),
     compared AS (SELECT *, {key('value')} IS DISTINCT FROM lag({key('value')})
                            OVER (PARTITION BY customer_id, attribute ORDER BY order_time, src_pos) AS opens
                  FROM seen WHERE value IS NOT NULL),
     numbered AS (SELECT *, count(*) FILTER (opens)
                            OVER (PARTITION BY customer_id, attribute ORDER BY order_time, src_pos) AS period_no
                  FROM compared)
SELECT customer_id, attribute, period_no, min(value) FILTER (opens) AS value, min(order_time) AS valid_from,
       lead(min(order_time)) OVER (PARTITION BY customer_id, attribute ORDER BY period_no) AS valid_to,
       count(*) AS n_orders, sum(order_value)::DOUBLE AS total_spend
FROM numbered GROUP BY customer_id, attribute, period_no
"""


def _repairs_sql(
    table: str, column: str, parent: str, action: str, condition: str = "true"
) -> str:
    return f"""
    SELECT '{table}' AS table_name, {TABLES[table].key.name}::VARCHAR AS row_key, '{column}' AS column_name,
           {column}::VARCHAR AS old_value, '{action}' AS action
    FROM {table} ANTI JOIN {parent} USING ({column}) WHERE {column} IS NOT NULL AND {condition}
    """


REFERENCE_REPAIRS = f"""
WITH sound AS (FROM wh_orders SEMI JOIN wh_customers USING (customer_id) SEMI JOIN wh_restaurants USING (restaurant_id))
{_repairs_sql('wh_customers', 'location_id', 'wh_locations', 'set_null')} UNION ALL
{_repairs_sql('wh_customers', 'cuisine_id', 'wh_cuisines', 'set_null')} UNION ALL
{_repairs_sql('wh_orders', 'customer_id', 'wh_customers', 'removed')} UNION ALL
{_repairs_sql('wh_orders', 'restaurant_id', 'wh_restaurants', 'removed')} UNION ALL
{_repairs_sql('wh_order_items', 'order_id', 'sound', 'removed')} UNION ALL
{_repairs_sql('wh_deliveries', 'order_id', 'sound', 'removed')} UNION ALL
{_repairs_sql('wh_deliveries', 'route_id', 'wh_routes', 'set_null', 'order_id IN (SELECT order_id FROM sound)')} UNION ALL
{_repairs_sql('wh_feedback', 'order_id', 'sound', 'removed')}
"""


def _load_row_counts_sql(name: str, kind: str, rows: str) -> str:
    count_expr = next(
        (column for column in ("n_orders", "n_deliveries") if f"AS {column}" in rows),
        "NULL::BIGINT",
    )
    post_load_query = re.sub(r"\bwh_", "loaded_wh_", rows)
    return f"""
    SELECT '{name}' AS object_name, '{kind}' AS kind, n_before, n_after, orders_before, orders_after
    FROM (SELECT count(*) AS n_before, sum({count_expr})::BIGINT AS orders_before FROM ({rows})),
         (SELECT count(*) AS n_after, sum({count_expr})::BIGINT AS orders_after FROM ({post_load_query}))
    """


SIZES_AROUND_LOAD = f"""{_WITH_MERGED}, {_render_per_column('loaded_$ AS (SELECT * EXCLUDE (is_new) FROM merged_$)', TABLES)}
{'UNION ALL'.join(_load_row_counts_sql(table.removeprefix('wh_'), 'table', f'FROM {table}') for table in TABLES)}
UNION ALL
{'UNION ALL'.join(_load_row_counts_sql(name, 'view', query) for name, query in VIEW_ROWS.items())}
"""
