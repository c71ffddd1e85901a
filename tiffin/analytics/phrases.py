"""Rule-based translation of questions about measures and dimensions into SQL, with no external service.

Every word must match a known phrase or be a stop word that cannot affect the result. Any other
question is rejected to avoid misinterpreting it.
"""

import re

from tiffin.analytics.common import LATE_MINUTES
from tiffin.errors import UnclearQuestionError
from tiffin.functions.figures import (
    Metric,
    MetricSet,
    mean,
    row_count,
    sum_of,
    true_count,
)
from tiffin.schema import (
    CUISINES,
    CUSTOMERS,
    DELIVERIES,
    FEEDBACK,
    ITEMS,
    LABEL_COLUMNS,
    LOCATIONS,
    ORDERS,
    ROUTES,
    TABLES,
)


def _mean_measure(phrase: str, column: str, places: int = 2) -> tuple[str, Metric]:
    return f"((average|mean) )?({phrase})( per order)?( on average)?", mean(
        column, places
    )


# Regex patterns for each measure and dimension, matched in declaration order.
_MEASURES: dict[str, tuple[str, Metric]] = {
    "n_late": (
        "(how many |number of )?(late (orders|deliveries)|(orders|deliveries) (are|were) late)",
        true_count("is_late"),
    ),
    "n_orders": (
        "(how many|number of|most|fewest|more|fewer) orders|ordered|popular",
        row_count(),
    ),
    "n_customers": (
        "(how many|number of|most|fewest|more|fewer) customers",
        row_count(),
    ),
    "avg_order_value": _mean_measure(
        "order values?|(revenue|sales) per order|spends?( more| less)? per order",
        "order_value",
    ),
    "total_revenue": ("(total )?(revenue|sales)|total spend", sum_of("order_value")),
    "avg_delay_min": _mean_measure(
        "(delivery )?delays?|slowest|fastest|slower|faster", "delivery_delay"
    ),
    "avg_efficiency": _mean_measure(
        "(route )?efficiency( scores?)?", "route_efficiency", places=3
    ),
    "avg_distance_km": _mean_measure("(delivery )?distances?", "delivery_distance"),
    "avg_satisfaction": _mean_measure(
        "(customer )?satisfaction", "customer_satisfaction"
    ),
    "avg_rating": _mean_measure("(customer )?ratings?|rated", "customer_rating"),
    "avg_freshness": _mean_measure("(food )?freshness", "food_freshness"),
    "avg_packaging": _mean_measure("packaging( quality)?", "packaging_quality"),
}
_DIMENSIONS = {
    "delivery_method": "(delivery )?methods?|vehicles?",
    "traffic_condition": "traffic( conditions?)?",
    "weather_condition": "weather( conditions?)?",
    "food_temperature": "(food )?temperatures?",
    "food_condition": "food conditions?",
    "food_item": "(food )?items?|dish(es)?",
    "route_type": "route types?",
    "route_name": "routes?",
    "city": "city|cities",
    "cuisine_name": "(preferred )?cuisines?",
    "restaurant_id": "restaurants?",
    "loyalty_program": "loyalty( program(me)?)?( members)?|(non )?members",
    "gender": "genders?",
    "order_month": "months?|monthly",
}

_ASCENDING_WORDS = set(
    "lowest lower least less fewest fewer shortest shorter smallest smaller fastest faster".split()
)
_DESCENDING_WORDS = set(
    "highest higher most more longest longer largest larger slowest slower".split()
)
_GOOD = {"best", "better"}
_BAD = {"worst", "worse"}
_DIRECTION_WORDS = _ASCENDING_WORDS | _DESCENDING_WORDS | _GOOD | _BAD
_LOWER_IS_BETTER = {"n_late", "avg_delay_min", "avg_distance_km"}

# Matches a row limit, as in "top 5", "which 5 cities" or "the 5 slowest routes".
_LIMIT_PATTERN = re.compile(r"\b(?:top|which|the) (\d{1,3})\b")

# Matches an equality filter on a dimension, as in "in rainy weather".
_FILTER_PATTERN = re.compile(
    r"(?<=\bin )(?!(?:each|which|what|the|all) )(\w+)(?= (weather|traffic)\b)"
)

# Words that do not affect the query. "Per" is a stop word only before a dimension.
_STOP_WORDS = set(
    """a across all an and are between bring brings by cause causes compare do does each for generate
    generates get gets give gives had has have how in is it its list me much numbers of our overall
    predict predicts s show tell the their there top us was we were what which with""".split()
)
_PER_DIMENSION_PATTERN = re.compile(rf"\bper(?= ({'|'.join(_DIMENSIONS.values())})\b)")

# Maps each derived column to its source column and SQL expression.
_DERIVED_COLUMNS = {
    "is_late": ("delivery_delay", f"delivery_delay >= {LATE_MINUTES}"),
    "order_month": ("order_time", "trunc(date(order_time), 'month')"),
}

# Join paths from orders: maps each table to the preceding table in the path and the join key.
_JOINS = {
    DELIVERIES: (ORDERS, "order_id"),
    FEEDBACK: (ORDERS, "order_id"),
    ITEMS: (ORDERS, "order_id"),
    ROUTES: (DELIVERIES, "route_id"),
    CUSTOMERS: (ORDERS, "customer_id"),
    LOCATIONS: (CUSTOMERS, "location_id"),
    CUISINES: (CUSTOMERS, "cuisine_id"),
}
_ORDER_GRAIN_TABLES = {ORDERS, DELIVERIES, FEEDBACK}
_FOOD_ITEMS_SUBQUERY = f"(SELECT order_id, string(food_item) AS food_item, count(*) AS n_portions FROM {ITEMS} GROUP BY ALL)"

_Spans = dict[str, list[tuple[int, int]]]


def question_to_sql(question: str) -> str:
    """Translate a question containing measures, dimensions and at most one sort criterion into SQL."""
    text = _PER_DIMENSION_PATTERN.sub(
        "by", " ".join(re.findall(r"[^\W_]+", question.lower()))
    )
    measures, unmatched_text = _extract_phrases(
        text, {name: entry[0] for name, entry in _MEASURES.items()}
    )
    dimensions, unmatched_text = _extract_phrases(
        _FILTER_PATTERN.sub("", _LIMIT_PATTERN.sub("", unmatched_text)), _DIMENSIONS
    )
    if unknown_words := [
        word
        for word in unmatched_text.split()
        if word not in _STOP_WORDS | _DIRECTION_WORDS
    ]:
        raise UnclearQuestionError(
            f"cannot interpret {', '.join(unknown_words)} in {question!r}"
        )
    if not measures:
        raise UnclearQuestionError(f"found no measure in {question!r}")

    sort_keys = {
        _resolve_sort_key(word, measures)
        for word in re.finditer(r"\w+", text)
        if word[0] in _DIRECTION_WORDS
    }
    is_ranked = bool(sort_keys) or "top" in text.split()
    limit_match = _LIMIT_PATTERN.search(text)
    if len(sort_keys) > 1:
        raise UnclearQuestionError(
            f"cannot rank in several ways at once in {question!r}"
        )
    if is_ranked and len(dimensions) <= len(_FILTER_PATTERN.findall(text)):
        raise UnclearQuestionError(f"found nothing to rank in {question!r}")

    filters = [
        f"label_key({kind}_condition) = label_key('{value}')"
        for value, kind in _FILTER_PATTERN.findall(text)
    ]
    sort_key = sort_keys.pop() if sort_keys else f"{next(iter(measures))} DESC"
    order_by = [f"{sort_key} NULLS LAST", *dimensions]
    # "Across the 5 routes" refers to all routes, so it must not add a LIMIT.
    limit = (
        f" LIMIT {limit_match[1]}"
        if limit_match
        and is_ranked
        and not text[: limit_match.start()].endswith("across ")
        else ""
    )
    return f"{_build_grouped_query(list(measures), list(dimensions), filters)}\nORDER BY {', '.join(order_by)}{limit}"


def _extract_phrases(text: str, phrases: dict[str, str]) -> tuple[_Spans, str]:
    """Return match spans by name, ordered by position, and the text with matches replaced by spaces."""
    spans = {}
    for name, phrase in phrases.items():
        pattern = re.compile(rf"\b(?:{phrase})\b")
        if match_spans := [match.span() for match in pattern.finditer(text)]:
            spans[name] = match_spans
            text = pattern.sub(lambda match: " " * len(match[0]), text)
    return dict(sorted(spans.items(), key=lambda item: item[1])), text


def _resolve_sort_key(direction: re.Match, measures: _Spans) -> str:
    """Return the sort key for the measure containing or following a direction word, or else the last measure."""
    mentions = sorted(
        (end, name) for name, spans in measures.items() for _, end in spans
    )
    name = next(
        (name for end, name in mentions if end >= direction.end()), mentions[-1][1]
    )
    ascending_words = _ASCENDING_WORDS | (_GOOD if name in _LOWER_IS_BETTER else _BAD)
    return f"{name} {'ASC' if direction[0] in ascending_words else 'DESC'}"


def _build_grouped_query(
    measures: list[str], dimensions: list[str], filters: list[str]
) -> str:
    """Build SQL that pre-aggregates facts, joins the dimension tables, then merges label spelling variants."""
    metrics = MetricSet(**{name: _MEASURES[name][1] for name in measures})
    columns = metrics.inputs | set(dimensions)
    derived_exprs = [
        f"{sql} AS {name}"
        for name, (_, sql) in _DERIVED_COLUMNS.items()
        if name in columns
    ]
    fact_tables, dim_tables = _resolve_tables(
        {_DERIVED_COLUMNS.get(column, [column])[0] for column in columns}, measures
    )

    group_keys = [
        column
        for column in dimensions
        if not any(column in TABLES[table].columns for table in dim_tables)
    ]
    group_keys += [
        _JOINS[table][1] for table in dim_tables if _JOINS[table][0] in fact_tables
    ]
    partial_exprs = [*map(_exact_spelling_sql, group_keys), *metrics.partial_sql()]
    spelling_exprs = [
        *map(_exact_spelling_sql, dimensions),
        *metrics.merge_sql(times="n_portions" if ITEMS in dim_tables else None),
    ]
    predicate = (
        " AND ".join([*filters, *(f"{column} IS NOT NULL" for column in dimensions)])
        or "true"
    )
    label_select = ", ".join(
        [*(f"min({column}) AS {column}" for column in dimensions), *metrics.merge_sql()]
    )
    label_group_by = ", ".join(
        f"label_key({column})" if column in LABEL_COLUMNS else column
        for column in dimensions
    )
    return (
        f"WITH facts AS (SELECT {', '.join(['*', *derived_exprs])} FROM {_build_join_clause(*fact_tables)}),\n"
        f"     by_key AS (SELECT {', '.join(partial_exprs)} FROM facts GROUP BY ALL),\n"
        f"     by_spelling AS (SELECT {', '.join(spelling_exprs)} FROM {_build_join_clause('by_key', *dim_tables)}\n"
        f"                     WHERE {predicate} GROUP BY ALL),\n"
        f"     by_label AS (SELECT {label_select} FROM by_spelling GROUP BY {label_group_by or 'ALL'})\n"
        f"SELECT {', '.join([*dimensions, *metrics.values()])} FROM by_label"
    )


def _exact_spelling_sql(column: str) -> str:
    """Return SQL that keeps a label's spelling variants distinct, so ``min`` can pick the canonical one."""
    return f"string({column}) AS {column}" if column in LABEL_COLUMNS else column


def _resolve_tables(
    columns: set[str], measures: list[str]
) -> tuple[list[str], list[str]]:
    """Return the fact tables to aggregate and the dimension tables to join, each in join order."""
    required_tables = {
        table for table in (ORDERS, *_JOINS) if columns & set(TABLES[table].columns)
    }
    if "n_customers" in measures:
        if len(measures) > 1 or required_tables - {CUSTOMERS, LOCATIONS, CUISINES}:
            raise UnclearQuestionError(
                "customers are counted only on their own, and by their own traits"
            )
        fact_tables = {CUSTOMERS}
    else:
        if len(required_tables) > 1 or "*" in columns:
            required_tables |= {
                ORDERS,
                *(
                    parent
                    for table, (parent, _) in _JOINS.items()
                    if table in required_tables
                ),
            }
        fact_tables = required_tables & _ORDER_GRAIN_TABLES
    join_order = (ORDERS, *_JOINS)
    return sorted(fact_tables, key=join_order.index), sorted(
        required_tables - fact_tables, key=join_order.index
    )


def _build_join_clause(base_table: str, *join_tables: str) -> str:
    joins = (
        f"LEFT JOIN {_FOOD_ITEMS_SUBQUERY if table == ITEMS else table} USING ({_JOINS[table][1]})"
        for table in join_tables
    )
    return " ".join([base_table, *joins])
