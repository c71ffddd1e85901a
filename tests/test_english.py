"""Tests that check synthetic natural-language questions against the equivalent predefined queries."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import write_warehouse_export
from tiffin.analytics import english, questions, reports, views
from tiffin.analytics.english import TranslationRequest
from tiffin.errors import UnclearQuestionError
from tiffin.schema import CUSTOMERS, DELIVERIES, ITEMS, LOCATIONS, ORDERS, ROUTES

SMALL_WAREHOUSE = {
    LOCATIONS: [(1, "Alder"), (2, "Birch")],
    ROUTES: [(1, "Loop", "Urban", True, True), (2, "Ramp", "Urban", True, True)],
    CUSTOMERS: [
        (f"C{n}", None, None, city, None, None, False, None)
        for n, city in enumerate([1, 2, 2, 2])
    ],
    ORDERS: [
        (f"O{n}", f"C{n // 2}", 1, "2023-01-01", value, "Bike")
        for n, value in enumerate(["10", "20", "60"])
    ],
    ITEMS: [(1, "O0", "Soup"), (2, "O0", "Soup"), (3, "O2", "soup"), (4, "O1", "Rice")],
    DELIVERIES: [
        ("O0", None, None, "30", None, "Rainy", 1, None, None),
        ("O1", None, None, "10", None, "Sunny", 1, None, None),
        ("O2", None, None, "5", None, "RAINY", 2, None, None),
    ],
}


@pytest.mark.parametrize(
    "question, rows",
    [
        ("Which route has the shorter delay?", [("Ramp", 5.0), ("Loop", 20.0)]),
        ("What is the average revenue per order?", [(30.0,)]),
        ("What is the revenue per city?", [("Birch", 60.0), ("Alder", 30.0)]),
        ("How many customers are there?", [(4,)]),
        ("Which city has the fewest customers?", [("Alder", 1), ("Birch", 3)]),
        ("What is the average delay in rainy weather?", [("RAINY", 17.5)]),
        ("How many orders were there in bad weather?", []),
        (
            "Show sales by dish and city",
            [("soup", "Birch", 60.0), ("Rice", "Alder", 20.0), ("Soup", "Alder", 20.0)],
        ),
    ],
)
def test_answers_match_hand_computed_results(spark, tmp_path, question, rows):
    assert (
        collect_rows(
            english.ask(
                spark, write_warehouse_export(tmp_path, SMALL_WAREHOUSE), question
            ).rows
        )
        == rows
    )


@pytest.mark.parametrize(
    "question, fixed",
    [
        ("Which vehicle is the slowest?", reports.delivery_stats_by_method),
        (
            "Compare efficiency scores and delays across our routes",
            views.route_performance,
        ),
        ("Show satisfaction by food temperature", questions.best_food_temperature),
        ("How much do members spend per order?", views.loyalty_analysis),
        ("List the top 10 most popular dishes", reports.top_food_items),
    ],
)
def test_answers_match_predefined_queries(spark, generated, question, fixed):
    result_df = english.ask(spark, generated, question).rows
    assert_same_rows(result_df, fixed(spark, generated).select(result_df.columns))


def test_answer_includes_sql_and_summary(spark, generated):
    first_row = english.answer_question(spark, generated).first()
    assert [tuple(first_row)[3:]] == collect_rows(
        questions.top_revenue_city(spark, generated)
    )
    assert first_row.city in first_row.summary
    assert spark.sql(first_row.sql).first().city == first_row.city


def test_question_without_dimension_returns_single_row(spark, awkward):
    assert (
        english.ask(spark, awkward, "How many orders are there?").summary
        == "The answer is n_orders 8."
    )


@pytest.mark.parametrize(
    "question, ending",
    [
        (
            "Which restaurant has the best rating?",
            "avg_rating DESC NULLS LAST, restaurant_id",
        ),
        (
            "Which restaurant is rated worst?",
            "avg_rating ASC NULLS LAST, restaurant_id",
        ),
        (
            "Which weather causes the worst delays?",
            "avg_delay_min DESC NULLS LAST, weather_condition",
        ),
        (
            "Which 5 cities have the fewest orders?",
            "n_orders ASC NULLS LAST, city LIMIT 5",
        ),
        (
            "Compare the delay across the 5 routes",
            "avg_delay_min DESC NULLS LAST, route_name",
        ),
        (
            "Show revenue and the lowest delay by city",
            "avg_delay_min ASC NULLS LAST, city",
        ),
        (
            "Does efficiency predict shorter delays across the 5 routes?",
            "avg_delay_min ASC NULLS LAST, route_name",
        ),
        (
            "Do members spend more per order on average?",
            "avg_order_value DESC NULLS LAST, loyalty_program",
        ),
        (
            "List the top 3 cities by sales",
            "total_revenue DESC NULLS LAST, city LIMIT 3",
        ),
    ],
)
def test_wording_determines_sort_order_and_limit(question, ending):
    assert english.match_phrases(TranslationRequest(question, "")).endswith(
        f"ORDER BY {ending}"
    )


def test_late_orders_are_counted_by_month(spark, awkward):
    df = english.ask(spark, awkward, "How many orders were late in each month?").rows
    assert [(month.month, n_late) for month, n_late in collect_rows(df)] == [
        (1, 1),
        (4, 1),
        (11, 1),
        (3, 0),
        (12, 0),
    ]


@pytest.mark.parametrize(
    "question",
    [
        "What was the revenue last Tuesday?",
        "Show the 2023 sales",
        "What is the longest delay?",
        "Which city?",
        "",
        "Which city has the highest revenue and the lowest delay?",
        "What is the average revenue by city?",
        "What is the total delay?",
        "What is the average number of orders per month?",
        "How many orders per customer?",
        "What is the number of restaurants by revenue?",
        "How many customers are there by route?",
    ],
)
def test_unsupported_questions_are_rejected(question):
    with pytest.raises(UnclearQuestionError):
        english.match_phrases(TranslationRequest(question, ""))


@pytest.mark.parametrize("mistake", ["nothing", "CAST(order_id AS INT)"])
def test_translator_is_retried_with_error_feedback_and_is_read_only(
    spark, awkward, mistake
):
    queries = [
        "DROP VIEW wh_orders",
        f"SELECT {mistake} FROM wh_orders",
        "SELECT count(*) AS n FROM wh_orders",
    ]

    def translate(request):
        assert "vw_city_metrics(city STRING" in request.schema
        return queries[len(request.failures)]

    assert collect_rows(english.ask(spark, awkward, "Count them", translate).rows) == [
        (8,)
    ]
    with pytest.raises(UnclearQuestionError):
        english.ask(spark, awkward, "Count them", translate, attempts=2)
