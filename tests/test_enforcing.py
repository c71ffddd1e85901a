"""Tests for repairing foreign key violations. All rows are synthetic."""

import pytest

from tests.compare import assert_same_rows
from tests.samples import write_warehouse_export
from tiffin.errors import IntegrityError
from tiffin.plans import enforcing
from tiffin.plans.enforcing import enforce_references, quarantine_table_name
from tiffin.plans.key_audits import audit_foreign_keys
from tiffin.plans.maintenance import compact_tables
from tiffin.schema import CUSTOMERS, DELIVERIES, ITEMS, LOCATIONS, ORDERS, RESTAURANTS
from tiffin.sources.warehouse import open_tables, create_shallow_clone

COPIED_TABLES = {
    LOCATIONS: [(1, "Alder")],
    RESTAURANTS: [(1,)],
    CUSTOMERS: [
        ("C1", 30, "F", 1, 0, None, True, None),
        ("C2", 40, "M", 7, 0, None, False, 8),
    ],
    ORDERS: [
        (*keys, "2023-01-01", "5.00", "Bike")
        for keys in [("A", "C2", 1), ("B", "c1", 1), ("C", "C1 ", 2)]
    ],
    ITEMS: [(1, "A", "Soup"), (2, "A", "Soup"), (3, "B", "Soup"), (4, "a", "Soup")],
    DELIVERIES: [
        (order, None, None, None, None, None, 9, None, None) for order in "AB"
    ],
}
EXPECTED_REPAIRS = [
    (CUSTOMERS, "C2", "location_id", "7", "set_null"),
    (CUSTOMERS, "C2", "cuisine_id", "8", "set_null"),
    (ORDERS, "B", "customer_id", "c1", "removed"),
    (ORDERS, "C", "customer_id", "C1 ", "removed"),
    (ORDERS, "C", "restaurant_id", "2", "removed"),
    (ITEMS, "3", "order_id", "B", "removed"),
    (ITEMS, "4", "order_id", "a", "removed"),
    (DELIVERIES, "A", "route_id", "9", "set_null"),
    (DELIVERIES, "B", "order_id", "B", "removed"),
]


@pytest.fixture(scope="module")
def copied(tmp_path_factory):
    return write_warehouse_export(tmp_path_factory.mktemp("copied"), COPIED_TABLES)


def test_repair_quarantines_orphans_and_is_idempotent(spark, copied, tmp_path):
    assert_same_rows(enforce_references(spark, copied, str(tmp_path)), EXPECTED_REPAIRS)
    before = open_tables(spark, copied)
    after = open_tables(spark, str(tmp_path))
    assert before.version == 0 and audit_foreign_keys(spark, after).isEmpty()
    assert_same_rows(after[ITEMS], COPIED_TABLES[ITEMS][:2])
    assert_same_rows(
        after[CUSTOMERS],
        [COPIED_TABLES[CUSTOMERS][0], ("C2", 40, "M", None, 0, None, False, None)],
    )
    quarantined_df = after[quarantine_table_name(ORDERS)]
    assert_same_rows(quarantined_df.drop("reason").union(after[ORDERS]), before[ORDERS])
    expected_reasons = [
        ("B", "unknown customer_id"),
        ("C", "unknown customer_id, unknown restaurant_id"),
    ]
    assert_same_rows(quarantined_df.select("order_id", "reason"), expected_reasons)

    for source in (copied, str(tmp_path)):
        assert enforce_references(spark, source, str(tmp_path)).isEmpty()
    assert open_tables(spark, str(tmp_path)).version == after.version


def test_repair_accepts_dict_of_dataframes(spark, copied, tmp_path, as_if_large):
    assert_same_rows(
        enforce_references(spark, dict(open_tables(spark, copied)), str(tmp_path)),
        EXPECTED_REPAIRS,
    )


def test_compacted_warehouse_is_repaired_in_place(spark, copied):
    location = create_shallow_clone(spark, copied)
    compact_tables(spark, location)
    assert_same_rows(enforce_references(spark, location, location), EXPECTED_REPAIRS)
    assert open_tables(spark, location).buckets(ORDERS)


def test_repair_commits_nothing_if_foreign_key_violations_remain(
    spark, copied, tmp_path, monkeypatch
):
    monkeypatch.setattr(enforcing, "_STEPS", ((ORDERS,),))
    with pytest.raises(IntegrityError):
        enforce_references(spark, copied, str(tmp_path))
    assert not open_tables(spark, str(tmp_path))


def test_repair_does_not_overwrite_another_warehouse(spark, copied, awkward):
    with pytest.raises(FileExistsError):
        enforce_references(spark, copied, create_shallow_clone(spark, awkward))
