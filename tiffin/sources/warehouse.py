"""Warehouse table store containing the nine order tables."""

from collections.abc import Callable, Iterable, Mapping
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tiffin.errors import MissingTableError
from tiffin.schema import TABLES
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import StoreTransaction, TableStore

Tables = Mapping[str, DataFrame]

# Input to read-only jobs: a warehouse location, or tables that are already open.
Source = str | Tables

_RefreshCallback = Callable[[SparkSession, str], None]
_REFRESH_CALLBACKS: WeakKeyDictionary[SparkSession, tuple[str, _RefreshCallback]] = (
    WeakKeyDictionary()
)


class Warehouse(TableStore):
    """Table store for the warehouse at a given location.

    A plain export with one ``<table>.parquet`` per table is also a valid warehouse. Its files are
    left unchanged and become the tables' initial parts when a job commits to that location.
    """

    def follow(self, callback: _RefreshCallback) -> None:
        """Register ``callback(spark, location)`` to run whenever this application commits to this warehouse.

        Each session has at most one callback; registering another replaces it.
        """
        _REFRESH_CALLBACKS[self.spark] = (self.location, callback)

    def _publish(self, txn: StoreTransaction) -> None:
        super()._publish(txn)
        for spark, (location, callback) in list(_REFRESH_CALLBACKS.items()):
            if (
                location == self.location
                and spark.sparkContext is self.spark.sparkContext
            ):
                callback(spark, location)

    def _unversioned_listing(self) -> dict:
        return {
            name: {
                "schema": table.schema.jsonValue(),
                "parts": {"export": f"./{name}.parquet"},
            }
            for name, table in TABLES.items()
            if self.files.exists(f"{self.location}/{name}.parquet")
        }


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Return a consistent snapshot of a warehouse, or ``source`` itself if its tables are already open."""
    return (
        source if isinstance(source, Mapping) else Warehouse(spark, source).snapshot()
    )


def require_tables(tables: Tables, names: Iterable[str] = TABLES) -> None:
    """Raise ``MissingTableError`` if any named table is missing. Checks all nine tables by default."""
    missing_tables = [name for name in names if name not in tables]
    if missing_tables:
        raise MissingTableError(f"the warehouse lacks {', '.join(missing_tables)}")


def create_shallow_clone(
    spark: SparkSession, location: str, target: str | None = None
) -> str:
    """Create an independently writable shallow clone of a warehouse and return its location.

    No data is copied: the clone references the source's immutable files. It is created in
    scratch space unless ``target`` is given.
    """
    source_snapshot = Warehouse(spark, location).snapshot()
    clone = Warehouse(spark, target or Scratch(spark).path)
    with clone.draft() as txn:
        if txn:
            raise FileExistsError(f"{clone.location} already holds tables")
        txn.share(source_snapshot)
    return clone.location
