"""Tests for the tables written by maintenance jobs and audits."""

import pytest

from tests.compare import assert_same_rows, collect_rows
from tests.samples import EDGE_CASE_TABLES, to_frame, to_arrow_table
from tests.work import spark_work
from tiffin.plans import deleting, maintenance, rekeying
from tiffin.plans.feed_quality import REJECTED_ROWS, quarantine_rejected_rows
from tiffin.plans.key_audits import REPEATED_KEYS, audit_unchecked_append
from tiffin.schema import CUSTOMERS, LOCATIONS, ORDERS, TABLES
from tiffin.sources.feeds import read_key_changes, read_order_feed
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import Warehouse, open_tables, create_shallow_clone


@pytest.fixture
def location(spark, awkward):
    return create_shallow_clone(spark, awkward)


@pytest.fixture
def changes(spark, awkward):
    return read_key_changes(spark, awkward)


def assert_tables(spark, location, is_deleted=lambda row, key: False, replaced=None):
    """Assert that all nine tables match the sample data after the given deletions and per-column replacements."""
    tables = open_tables(spark, location)
    for name, table in TABLES.items():
        rows = [dict(zip(table.columns, row)) for row in EDGE_CASE_TABLES[name]]
        expected = [
            tuple((replaced or {}).get(cell, cell[1]) for cell in row.items())
            for row in rows
            if not is_deleted(row, (table.key.name, row[table.key.name]))
        ]
        assert_same_rows(tables[name], to_arrow_table(name, expected))


def test_delete_orders_cascades_and_is_idempotent(spark, changes, location):
    for _ in range(2):
        deleting.delete_orders(changes, location)
        assert_tables(spark, location, lambda row, key: row.get("order_id") == "O1")


def test_delete_lookup_rows_sets_foreign_keys_to_null(spark, changes, location):
    deleting.delete_lookup_rows(changes, location)
    deleted_keys = dict.fromkeys(
        [("location_id", 1), ("cuisine_id", -5), ("route_id", 2)]
    )
    assert_tables(
        spark, location, lambda row, key: key in deleted_keys, replaced=deleted_keys
    )


def test_only_parents_without_orders_are_deleted(spark, changes, location):
    deleting.delete_unused_parents(changes, location)
    assert_tables(
        spark,
        location,
        lambda row, key: key in [("customer_id", "C4"), ("restaurant_id", 3)],
    )


def test_key_changes_cascade_to_child_tables(spark, changes, location, as_if_large):
    rekeying.change_keys(changes, location)
    new_keys = {
        ("order_id", "O1"): "X1",
        ("customer_id", "CUST000001"): "X1",
        ("restaurant_id", 1): -(2**63),
        ("location_id", 1): 11,
        ("route_id", 2): 0,
    }
    assert_tables(spark, location, replaced=new_keys)


@pytest.mark.parametrize(
    "job",
    [
        deleting.delete_orders,
        deleting.delete_lookup_rows,
        deleting.delete_unused_parents,
        rekeying.change_keys,
    ],
)
def test_noop_requests_commit_nothing_and_unaffected_files_are_not_rewritten(
    spark, changes, location, job
):
    with Warehouse(spark, location).draft() as draft:
        draft.append(
            CUSTOMERS,
            to_frame(
                spark, CUSTOMERS, [("APART", None, None, None, None, None, False, None)]
            ),
        )
        draft.append(
            ORDERS,
            to_frame(
                spark, ORDERS, [("APART", "APART", 77, "2023-01-01", "1", "Bike")]
            ),
        )
    job(changes.limit(0), location)
    assert open_tables(spark, location).version == draft.version

    status_df = job(changes, location)
    if job is rekeying.change_keys:
        # Replay only applied requests: a rejected one may succeed once its new key is no longer in use.
        changes = status_df.filter("status = 'applied'").selectExpr(
            "*", "'rekey' AS change_kind"
        )
    job(changes, location)
    assert open_tables(spark, location).version == draft.version + 1
    assert all(
        draft.paths(table)[-1] in open_tables(spark, location).paths(table)
        for table in (CUSTOMERS, ORDERS)
    )


def test_changing_location_id_does_not_scan_orders(spark, generated, as_if_large):
    location = create_shallow_clone(spark, generated)
    before = open_tables(spark, location)
    request = (
        1,
        "rekey",
        LOCATIONS,
        str(before[LOCATIONS].first().location_id),
        "999999",
    )
    with spark_work(spark) as metrics:
        status_df = rekeying.change_keys(
            to_frame(spark, "key_changes", [request]), location
        )
    assert status_df.first().status == "applied"
    assert max(stage.rows_read for stage in metrics.stages) < before[ORDERS].count() / 2


def test_deduplicate_items_is_idempotent(spark, location):
    maintenance.deduplicate_items(spark, location)
    assert (
        maintenance.deduplicate_items(spark, location).filter("n_removed > 0").isEmpty()
    )
    assert_tables(
        spark, location, lambda row, key: row.get("order_item_id") in (2, 5, 9)
    )


def test_quarantine_preserves_raw_values(spark, awkward, tmp_path):
    quarantine_rejected_rows(read_order_feed(spark, awkward), str(tmp_path))
    quarantined_df = TableStore(spark, str(tmp_path)).snapshot()[REJECTED_ROWS]
    raw_rows = [
        (row[0], *row[2:])
        for row in EDGE_CASE_TABLES["order_feed"]
        if row[0] in (-7, 4, 5, 10, 12)
    ]
    assert_same_rows(quarantined_df.select("src_pos", "raw.*"), raw_rows)


def test_uniqueness_audit_writes_duplicate_keys(spark, awkward, tmp_path):
    audit_unchecked_append(
        read_order_feed(spark, awkward), open_tables(spark, awkward), str(tmp_path)
    )
    duplicate_keys = collect_rows(
        TableStore(spark, str(tmp_path)).snapshot()[REPEATED_KEYS]
    )
    assert {(ORDERS, "order_id", "N1", 3), ("wh_locations", "city", "alder", 4)} <= set(
        duplicate_keys
    )
