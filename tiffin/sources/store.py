"""A versioned store of Parquet tables with atomic multi-table commits.

Spark writes all data to new folders under ``data/``. A small versioned manifest under ``_versions/``
then lists the folders (*parts*) that make up each table, and readers use the latest version.
Committed data is never overwritten or deleted, so an interrupted job is invisible to readers.
A store supports one writer at a time; a commit fails if another writer has committed first.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from copy import deepcopy
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tiffin.errors import ConcurrentWriteError, MissingTableError
from tiffin.operators.rows import empty_frame, union_all
from tiffin.sources.buckets import BucketSpec
from tiffin.sources.files import FileSystem, UniqueFolder

_APPENDED_PART_PREFIX = "appended-"


class Snapshot(Mapping[str, DataFrame]):
    """The tables of a store at one version, keyed by name and isolated from later commits."""

    def __init__(self, store: "TableStore", version: int, listing: dict, notes: dict):
        self.store = store
        self.version = version
        self.listing = listing
        self.notes = notes
        self._opened: dict[tuple[str, ...], DataFrame] = {}

    def __getitem__(self, table: str) -> DataFrame:
        paths = self.paths(table)
        if (table, *paths) not in self._opened:
            self._opened[(table, *paths)] = self._read(table, paths)
        return self._opened[(table, *paths)]

    def __contains__(self, table: object) -> bool:
        return table in self.listing

    def __iter__(self) -> Iterator[str]:
        return iter(self.listing)

    def __len__(self) -> int:
        return len(self.listing)

    def read_parts(self, table: str, parts: list[str]) -> DataFrame:
        """Read the given parts of a table, ignoring any that do not exist."""
        return self._read(table, self.paths(table, parts))

    def with_part_names(self, table: str) -> DataFrame:
        """Read a table with a ``part`` column naming each row's part. Requires at least one part."""
        parts = self.listing[table]["parts"]
        return union_all(
            self.read_parts(table, [part]).withColumn("part", lit(part))
            for part in parts
        )

    def added_since(self, previous_snapshot: "Snapshot", table: str) -> DataFrame:
        """Return the rows appended to a table since a previous snapshot."""
        previous_paths = set(previous_snapshot.paths(table))
        return self._read(
            table, [path for path in self.paths(table) if path not in previous_paths]
        )

    def paths(self, table: str, parts: list[str] | None = None) -> list[str]:
        """Return a table's data folders, optionally limited to the given parts."""
        if table not in self:
            raise MissingTableError(f"{self.store.location} has no table {table}")
        return [
            self.store.location + path[1:] if path.startswith("./") else path
            for part, path in self.listing[table]["parts"].items()
            if parts is None or part in parts
        ]

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.listing[table]["schema"])

    def buckets(self, table: str) -> BucketSpec | None:
        """Return the bucket spec shared by all parts of a table, or ``None`` if it is not bucketed."""
        raw_spec = self.listing.get(table, {}).get("buckets")
        return BucketSpec(*raw_spec) if raw_spec else None

    def _read(self, table: str, paths: list[str]) -> DataFrame:
        spark = self.store.spark
        schema = self.schema(table)
        bucket_spec = self.buckets(table)
        if not paths:
            return empty_frame(spark, schema)
        return (
            bucket_spec.read(spark, schema, paths)
            if bucket_spec
            else spark.read.schema(schema).parquet(*paths)
        )


class StoreTransaction(Snapshot):
    """The uncommitted next version of a store. It reads its own writes; ``base`` is the starting snapshot.

    Different tables may be written from different threads.
    """

    def __init__(self, base: Snapshot):
        super().__init__(
            base.store, base.version + 1, deepcopy(base.listing), deepcopy(base.notes)
        )
        self.base = base
        self.folder = UniqueFolder(base.store.spark, f"{base.store.location}/data")

    def append(self, table: str, df: DataFrame) -> DataFrame:
        """Append rows to a table, creating it if needed. Returns the written rows."""
        return self.replace_part(table, _APPENDED_PART_PREFIX + uuid4().hex[:12], df)

    def replace(
        self, table: str, df: DataFrame, bucket_spec: BucketSpec | None = None
    ) -> DataFrame:
        """Overwrite a table, using the given bucket spec or its existing one. Returns the written rows."""
        bucket_spec = bucket_spec or self.buckets(table)
        self.listing.pop(table, None)
        if bucket_spec:
            self.declare(table, df.schema, bucket_spec)
        return self.replace_part(table, "whole", df)

    def merge_appended(self, table: str, min_parts: int) -> None:
        """Compact a table's appended parts into one if there are at least ``min_parts``. No row is compacted twice."""
        appended = [
            part
            for part in self.listing[table]["parts"]
            if part.startswith(_APPENDED_PART_PREFIX)
        ]
        if len(appended) >= min_parts:
            self.replace_part(
                table,
                f"merged-{appended[0]}",
                self.read_parts(table, appended).hint("rebalance"),
            )
            self.drop_parts(table, appended)

    def drop_parts(self, table: str, parts: Iterable[str]) -> None:
        """Remove parts from a table's manifest entry, if present. Their data files are not deleted."""
        for part in parts:
            self.listing[table]["parts"].pop(part, None)

    def replace_part(self, table: str, part: str, df: DataFrame) -> DataFrame:
        """Create or overwrite the named part of a table. Returns the written rows."""
        path = self.folder.child(table)
        df = self._conformed(table, df)
        if bucket_spec := self.buckets(table):
            bucket_spec.write(df, path)
        else:
            df.write.parquet(path)
        self._attach(table, df.schema, path, part)
        return self.read_parts(table, [part])

    def replace_parts(self, table: str, df: DataFrame, part_column: str) -> None:
        """Overwrite the parts named by the values of ``part_column``. That column is not stored."""
        path = self.folder.child(table)
        self._conformed(table, df, part_column).write.parquet(
            path, partitionBy=part_column
        )
        schema = df.drop(part_column).schema
        self.declare(table, schema)
        for part, folder in self.store.files.partitions(path, part_column).items():
            self._attach(table, schema, folder, part)

    def declare(
        self, table: str, schema: StructType, bucket_spec: BucketSpec | None = None
    ) -> None:
        """Create an empty table if it does not already exist."""
        self.listing.setdefault(
            table,
            {
                "schema": schema.jsonValue(),
                "buckets": list(bucket_spec or ()),
                "parts": {},
            },
        )

    def share(self, source: Snapshot) -> None:
        """Shallow-clone another store's tables into this one, without copying their data files."""
        for table, entry in source.listing.items():
            self.listing[table] = entry | {
                "parts": dict(zip(entry["parts"], source.paths(table)))
            }

    def revert(self, table: str) -> None:
        """Roll back a table's parts to those in the base snapshot."""
        self.listing[table]["parts"] = dict(
            self.base.listing.get(table, {}).get("parts", {})
        )

    def clear(self) -> None:
        """Drop all tables and notes."""
        self.listing.clear()
        self.notes.clear()

    def _attach(self, table: str, schema: StructType, path: str, part: str) -> None:
        """Register a part in the manifest by its relative path, so that the store can be moved."""
        self.declare(table, schema)
        self.listing[table]["parts"][part] = "." + path.removeprefix(
            self.store.location
        )

    def _conformed(self, table: str, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Cast a DataFrame to the table's schema, which all parts must share to be read in one scan."""
        if table not in self:
            return df
        cast_exprs = [
            f"CAST(`{field.name}` AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in self.schema(table)
        ]
        return df.selectExpr(*cast_exprs, *extra_columns)


class TableStore:
    """A set of versioned tables at one location, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, str(location))
        self.location = self.files.qualified(str(location))

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest committed version."""
        version = self.latest_version()
        if version == 0:
            return Snapshot(self, 0, self._unversioned_listing(), {})
        manifest = json.loads(self.files.read_text(self._version_file(version)))
        return Snapshot(self, version, manifest["tables"], manifest["notes"])

    def latest_version(self) -> int:
        """Return the latest committed version, or 0 if there is none.

        Versions are contiguous, so an exponential search finds it without listing the folder.
        """
        version, step = 0, 1
        while step:
            if self.has_version(version + step):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def has_version(self, version: int) -> bool:
        return self.files.exists(self._version_file(version))

    @contextmanager
    def draft(self) -> Iterator[StoreTransaction]:
        """Open a transaction that commits atomically when the block exits, or rolls back if it raises."""
        txn = StoreTransaction(self.snapshot())
        try:
            yield txn
        except Exception:
            txn.folder.discard()
            raise
        if (txn.listing, txn.notes) == (txn.base.listing, txn.base.notes):
            txn.folder.discard()
        else:
            self._publish(txn)

    def _publish(self, txn: StoreTransaction) -> None:
        manifest_json = json.dumps({"tables": txn.listing, "notes": txn.notes})
        try:
            self.files.create_text(self._version_file(txn.version), manifest_json)
        except FileExistsError as error:
            raise ConcurrentWriteError(
                f"{self.location} changed during this job"
            ) from error

    def _unversioned_listing(self) -> dict:
        return {}

    def _version_file(self, version: int) -> str:
        return f"{self.location}/_versions/{version:010d}.json"


def publish_table(df: DataFrame, location: str, table: str) -> DataFrame:
    """Create or overwrite one table in a store and return the written rows."""
    with TableStore(df.sparkSession, location).draft() as txn:
        return txn.replace(table, df)
