"""Check that multi-table commits are atomic and committed data is immutable."""

from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tiffin.errors import ConcurrentWriteError, MissingTableError
from tiffin.schema import ORDERS, RESTAURANTS
from tiffin.sources.scratch import Scratch, get_checkpoint_folder
from tiffin.sources.store import TableStore
from tiffin.sources.warehouse import Warehouse, open_tables, create_shallow_clone


def read_folder_contents(folder):
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


@pytest.fixture
def store(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "a store"))
    with store.draft() as txn:
        txn.append("a", spark.range(1))
    return store


def test_readers_do_not_see_uncommitted_changes(spark, store):
    old_snapshot = store.snapshot()
    with store.draft() as txn:
        txn.replace("a", spark.range(5))
        txn.append("b", spark.range(2))
        assert (txn["a"].count(), txn.base["a"].count()) == (5, 1)
        assert list(store.snapshot()) == ["a"]
    assert {name: df.count() for name, df in store.snapshot().items()} == {
        "a": 5,
        "b": 2,
    }
    assert old_snapshot["a"].count() == 1


def test_failed_transaction_leaves_no_files(spark, store, tmp_path):
    before = read_folder_contents(tmp_path)
    with pytest.raises(ZeroDivisionError), store.draft() as txn:
        txn.replace("a", spark.range(5))
        raise ZeroDivisionError
    assert read_folder_contents(tmp_path) == before


def test_stale_transaction_fails_after_concurrent_commit(spark, store):
    with pytest.raises(ConcurrentWriteError), store.draft() as stale_txn:
        stale_txn.append("a", spark.range(100))
        with store.draft() as concurrent_txn:
            concurrent_txn.append("a", spark.range(10))
    assert store.snapshot()["a"].count() == 11


def test_snapshot_returns_latest_version(store):
    for version in range(2, 20):
        with store.draft() as txn:
            txn.notes["number"] = version
        assert (store.snapshot().version, store.snapshot().notes) == (
            version,
            {"number": version},
        )


def test_partitions_are_overwritten_individually_and_cast_to_table_schema(spark, store):
    for values_sql in ("(1L, 'x'), (2L, 'y')", "(20, 'y'), (30, 'z')"):
        with store.draft() as txn:
            txn.replace_parts(
                "t", spark.sql(f"VALUES {values_sql} AS t(v, part)"), "part"
            )
    assert_same_rows(store.snapshot()["t"], [(1,), (20,), (30,)])
    assert_same_rows(store.snapshot().read_parts("t", ["y", "absent"]), [(20,)])


def test_store_can_be_moved(spark, store, tmp_path):
    new_path = (tmp_path / "a store").rename(tmp_path / "moved")
    assert TableStore(spark, str(new_path)).snapshot()["a"].count() == 1


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(MissingTableError, match="no table b"):
        store.snapshot()["b"]


def test_shallow_clone_writes_do_not_affect_source(spark, awkward):
    before = read_folder_contents(awkward)
    location = create_shallow_clone(spark, awkward)
    with Warehouse(spark, location).draft() as txn:
        txn.replace(ORDERS, txn[ORDERS].limit(1))
    clone = open_tables(spark, location)
    assert (clone[ORDERS].count(), clone[RESTAURANTS].count()) == (1, 3)
    assert read_folder_contents(awkward) == before
    with pytest.raises(FileExistsError):
        create_shallow_clone(spark, awkward, location)


def test_scratch_folder_is_under_checkpoint_folder_and_removed_on_exit(spark):
    with Scratch(spark) as scratch:
        assert scratch.path.startswith(get_checkpoint_folder(spark))
        assert scratch.keep(spark.range(3)).count() == 3
    assert not TableStore(spark, scratch.path).files.exists(scratch.path)


def test_dataframes_materialized_together_preserve_schemas_and_rows(spark):
    dfs = {
        "a": spark.range(2),
        "none": spark.range(0),
        "b": spark.range(1).selectExpr("id AS n", "'x' AS id"),
    }
    with Scratch(spark) as scratch:
        for name, materialized_df in scratch.keep_all(dfs).items():
            assert materialized_df.dtypes == dfs[name].dtypes
            assert_same_rows(materialized_df, dfs[name])
