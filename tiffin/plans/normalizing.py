"""Normalize cleaned feed rows into the new rows for each warehouse table.

Existing rows and ids never change: an incoming row is inserted only if its *natural key* is new.
The natural key is the name for lookups, the order id and dish for items, and otherwise the primary key.
"""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from tiffin.functions.labels import label_key
from tiffin.operators.broadcasting import is_small, prevent_large_broadcast
from tiffin.operators.concurrency import map_concurrently, run_concurrently
from tiffin.operators.key_filter import KeyFilter, anti_join_with_bloom_filter
from tiffin.operators.numbering import number_rows
from tiffin.operators.pruning import build_pruning_predicate
from tiffin.operators.rows import count_rows, keep_first_per_key, union_all
from tiffin.plans.lookups import NameMatch
from tiffin.schema import (
    CUSTOMERS,
    FEED_COLUMNS,
    FEED_COLUMN_MAPPING,
    ITEMS,
    LOOKUPS,
    RESTAURANTS,
    TABLES,
    get_lookup_tables,
)
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Tables

# Tables whose keys can appear in many cleaned rows. In the others, each cleaned row has a distinct key.
_SHARED_BY_ORDERS = (RESTAURANTS, CUSTOMERS)


@dataclass(frozen=True)
class TargetTables:
    """The target tables of a load, with their row counts and the maximum item id."""

    tables: Tables
    n_rows: dict[str, int]
    last_item_id: int


def measure_targets(tables: Tables) -> TargetTables:
    """Compute all row counts and the maximum item id in one stage, reading only the item id column."""
    ids_df = union_all(
        df.selectExpr(
            f"{table_no} AS table_no",
            "order_item_id" if table == ITEMS else "NULL AS order_item_id",
        )
        for table_no, (table, df) in enumerate(tables.items())
    )
    count_exprs = (
        f"count_if(table_no = {table_no})" for table_no in range(len(tables))
    )
    *row_counts, last_item_id = ids_df.selectExpr(
        *count_exprs, "max(order_item_id)"
    ).first()
    return TargetTables(tables, dict(zip(tables, row_counts)), last_item_id or 0)


def feed_columns_for(tables: Iterable[str]) -> list[str]:
    """Return the feed columns required to populate the given tables."""
    required_columns = set()
    for table in tables:
        required_columns.update(
            FEED_COLUMN_MAPPING.get(column, column) for column in TABLES[table].columns
        )
        required_columns.update(
            lookup.feed_column for lookup in get_lookup_tables(table)
        )
    return [column for column in FEED_COLUMNS if column in required_columns]


class Normalizer:
    """Computes the rows to insert into each target table from one cleaned batch.

    The batch should be materialized, because each table reads its own columns from it. ``size`` is
    its row count. ``known`` holds, per table, at least the existing keys that also occur in the batch.

    Large tables are scanned once, pruned by the batch's ids, and only the matching keys are materialized.
    There are usually few, and only batch rows that may match one are shuffled for the anti join.
    """

    def __init__(self, clean_df: DataFrame, targets: TargetTables, scratch: Scratch):
        self.targets = targets
        self._clean = clean_df
        self._scratch = scratch
        large_tables = [
            table
            for table, n_rows in targets.n_rows.items()
            if n_rows and table not in LOOKUPS
        ]
        self.size, self._names, (matched_keys, self._n_known) = run_concurrently(
            clean_df.sparkSession,
            clean_df.count,
            lambda: NameMatch(clean_df, targets.tables, scratch),
            lambda: self._shortlist(large_tables),
        )
        self.known = {
            table: (
                matched_keys[table] if table in matched_keys else self._held_keys(table)
            )
            for table in targets.tables
        }

    def may_add_to(self, table: str) -> bool:
        """Return False if the batch is already known to have no new rows for the table."""
        if table in LOOKUPS:
            return self._names.n_new[table] > 0
        return self.size > self._n_known.get(table, 0)

    def new_rows(self, table: str, inserted_dfs: Tables) -> DataFrame:
        """Return the rows to insert into a table, given the new lookup rows in ``inserted_dfs``."""
        df = (
            self._names.new_rows(LOOKUPS[table])
            if table in LOOKUPS
            else self._new_records(table)
        )
        for lookup in get_lookup_tables(table):
            df = self._names.resolve(df, lookup, inserted_dfs.get(lookup.table))
        return df.selectExpr(*TABLES[table].columns)

    def count_offered(self, table: str, n_inserted: int) -> int:
        """Return the number of distinct incoming keys for a table, given its inserted row count."""
        if table in LOOKUPS:
            return self._names.n_offered[table]
        return (
            n_inserted + self._n_known.get(table, 0)
            if table in _SHARED_BY_ORDERS
            else self.size
        )

    def _shortlist(
        self, tables: list[str]
    ) -> tuple[dict[str, DataFrame], dict[str, int]]:
        """Return each table's natural keys that also occur in the batch, and their counts."""
        id_columns = {
            _natural_key(table)[0] for table in tables if table != RESTAURANTS
        }
        spark = self._clean.sparkSession
        use_order_filter = "order_id" in id_columns and not is_small(self._clean)
        pruning_predicates, order_filter = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark,
                lambda column: build_pruning_predicate(self._clean, column),
                id_columns,
            ),
            lambda: (
                KeyFilter.of(self._clean, "order_id", self._scratch)
                if use_order_filter
                else None
            ),
        )
        matched_keys = self._scratch.keep_all(
            {
                table: self._shared_keys(table, pruning_predicates, order_filter)
                for table in tables
            }
        )
        return matched_keys, (
            dict(count_rows(matched_keys).collect()) if matched_keys else {}
        )

    def _held_keys(self, table: str) -> DataFrame:
        return _add_natural_key(self.targets.tables[table], table).select(
            *_natural_key(table)
        )

    def _shared_keys(
        self,
        table: str,
        pruning_predicates: dict[str, Column],
        order_filter: KeyFilter | None,
    ) -> DataFrame:
        """Return the existing natural keys that occur in the batch. Only the items table can contain duplicates."""
        join_keys = _natural_key(table)
        incoming_df = prevent_large_broadcast(
            _add_natural_key(self._clean, table).select(*join_keys)
        )
        existing_df = self._held_keys(table).filter(
            pruning_predicates.get(join_keys[0], "true")
        )
        existing_df = (
            order_filter.hits(existing_df)
            if order_filter and "order_id" in join_keys
            else existing_df
        )
        existing_df = existing_df.distinct() if table == ITEMS else existing_df
        return existing_df.join(
            incoming_df.distinct() if table in _SHARED_BY_ORDERS else incoming_df,
            join_keys,
            "semi",
        )

    def _new_records(self, table: str) -> DataFrame:
        join_keys = _natural_key(table)
        incoming_df = _add_natural_key(
            self._clean.selectExpr("src_pos", *feed_columns_for([table])), table
        )
        if table == RESTAURANTS:
            incoming_df = incoming_df.select(*join_keys).distinct()
        elif table == CUSTOMERS:
            incoming_df = keep_first_per_key(
                self._of_new_customers(incoming_df), join_keys, "src_pos"
            )
        if table in _SHARED_BY_ORDERS or not self._n_known.get(table):
            new_df = incoming_df.join(self.known[table], join_keys, "left_anti")
        else:
            new_df = anti_join_with_bloom_filter(
                incoming_df, self.known[table], join_keys, self._scratch
            )
        if table != ITEMS:
            return new_df
        items_df = new_df.drop("dish")
        last_id = self.targets.last_item_id
        return number_rows(
            items_df,
            ["src_pos"],
            "order_item_id",
            self._scratch,
            after=last_id,
            at_most=self.size,
        )

    def _of_new_customers(self, incoming_df: DataFrame) -> DataFrame:
        """Prefilter to the rows of new customers. Rows of existing customers may also remain."""
        if is_small(incoming_df) or not self._n_known.get(CUSTOMERS):
            return incoming_df
        new_ids_df = (
            incoming_df.select("customer_id")
            .distinct()
            .join(self.known[CUSTOMERS], "customer_id", "left_anti")
        )
        return KeyFilter.of(
            self._scratch.keep(new_ids_df), "customer_id", self._scratch
        ).hits(incoming_df)


def _natural_key(table: str) -> list[str]:
    return ["order_id", "dish"] if table == ITEMS else [TABLES[table].key.name]


def _add_natural_key(df: DataFrame, table: str) -> DataFrame:
    """Add any derived columns required by the table's natural key."""
    return df.withColumn("dish", label_key("food_item")) if table == ITEMS else df
