"""Test that ad hoc SQL uses case- and accent-insensitive collation for labels. All rows are synthetic."""

import pytest

from tests.compare import assert_matches_sql, assert_same_rows, collect_rows
from tests.samples import write_warehouse_export
from tiffin.analytics import catalog, duckdb_sql
from tiffin.functions.labels import label_key
from tiffin.schema import ITEMS, TABLES

DISHES = [
    (1, "A", "Crème"),
    (2, "a", "CREME"),
    (3, "A", "crème"),
    (4, "B", "creme "),
    (5, "B", "Pho"),
]


@pytest.fixture(scope="module")
def dishes(tmp_path_factory):
    return write_warehouse_export(tmp_path_factory.mktemp("dishes"), {ITEMS: DISHES})


def test_plain_sql_groups_filters_and_counts_labels(spark, folder):
    result_df = catalog.label_breakdowns(spark, folder)
    assert dict(result_df.dtypes)["label"] == "string"
    assert_matches_sql(
        result_df.withColumn("label", label_key("label")),
        folder,
        duckdb_sql.BREAKDOWNS_BY_LABEL_KEY,
    )


@pytest.mark.parametrize(
    "condition, ids",
    [
        ("food_item = 'creme'", [1, 2, 3]),
        ("food_item NOT IN ('CRÈME', 'phở')", [4]),
        ("order_id = 'a'", [2]),
        ("string(food_item) = 'CREME'", [2]),
        ("food_item LIKE 'CRÉ_E'", [1, 2, 3]),
        ("i.food_item not like :pattern", [5]),
        ("food_item RLIKE '^p'", [5]),
        ("regexp_replace(food_item, ' $', '!') = 'creme!'", [4]),
        (
            "food_item IN (SELECT food_item FROM order_items WHERE order_item_id = 2)",
            [1, 2, 3],
        ),
    ],
)
def test_predicates_respect_collation(spark, dishes, condition, ids):
    query = f"SELECT order_item_id FROM wh_order_items i WHERE {condition} ORDER BY 1"
    assert [
        row[0]
        for row in collect_rows(catalog.run_sql(spark, dishes, query, pattern="crê%"))
    ] == ids


def test_results_preserve_original_spelling(spark, dishes):
    query = "SELECT *, food_item, order_id || food_item AS `a.b` FROM wh_order_items"
    expected = [
        (item_id, order_id, dish, dish, order_id + dish)
        for item_id, order_id, dish in DISHES
    ]
    assert_same_rows(catalog.run_sql(spark, dishes, query), expected)


def test_whitespace_variants_are_distinct_and_preserved(spark, awkward):
    dish = "Fried\u00a0rice"
    query = "SELECT food_item, array(struct(food_item)), map(food_item, 1) FROM order_items WHERE food_item = "
    for operand in (f"'{dish.upper()}'", r"'fried\u00A0rice'", ":dish"):
        (row,) = catalog.run_sql(spark, awkward, query + operand, dish=dish).collect()
        assert row == (dish, [(dish,)], {dish: 1})


def test_all_string_columns_except_ids_are_collated(spark, dishes):
    catalog.register_views(spark, dishes)
    columns = {
        column
        for name in (*TABLES, *catalog.DEFAULT_CATALOG)
        for column in spark.table(name).dtypes
    }
    assert {name for name, dtype in columns if dtype == "string"} == {
        "order_id",
        "customer_id",
    }
