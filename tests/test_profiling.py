"""Check the profile of a small synthetic dataset against hand-computed values."""

from tests.compare import collect_rows
from tests.samples import write_warehouse_export
from tiffin.analytics.profiling import profile_warehouse
from tiffin.schema import ITEMS, ORDERS


def test_profile_normalizes_labels_but_not_ids_and_includes_empty_tables(
    spark, tmp_path
):
    items = [
        (-3, "A", "pho"),
        (2, "a", "Phở"),
        (3, "A ", "dal"),
        (4, "A", "dal"),
        (2**63 - 1, "", ""),
    ]
    profile = {
        row[:2]: row[2:]
        for row in collect_rows(
            profile_warehouse(spark, write_warehouse_export(tmp_path, {ITEMS: items}))
        )
    }
    assert len(profile) == 43
    assert profile[ITEMS, "order_item_id"] == (
        5,
        0,
        5,
        -3,
        2**63 - 1,
        None,
        None,
        None,
        None,
    )
    assert profile[ITEMS, "order_id"] == (5, 0, 4, None, None, None, None, None, None)
    assert profile[ITEMS, "food_item"] == (5, 0, 3, None, None, None, None, "Phở", 2)
    assert profile[ORDERS, "order_time"] == (
        0,
        0,
        0,
        None,
        None,
        None,
        None,
        None,
        None,
    )
