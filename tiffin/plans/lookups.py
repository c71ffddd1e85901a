"""Match city, cuisine and route names in cleaned rows against the lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull, min_by

from tiffin.functions.labels import label_key
from tiffin.operators.broadcasting import broadcast_if_small
from tiffin.operators.numbering import number_rows
from tiffin.operators.rows import union_all
from tiffin.schema import FEED_COLUMN_MAPPING, LOOKUPS, TABLES, LookupTable
from tiffin.sources.scratch import Scratch
from tiffin.sources.warehouse import Tables


def resolve_names(df: DataFrame, lookup: LookupTable, ids_df: DataFrame) -> DataFrame:
    """Add each row's lookup id, or null if unmatched. ``ids_df`` has two columns: label key and id."""
    keyed_df = df.withColumn("_name", label_key(lookup.feed_column))
    return keyed_df.join(
        broadcast_if_small(ids_df.toDF("_name", lookup.id_column)), "_name", "left"
    ).drop("_name")


class NameMatch:
    """Matches incoming names against the existing lookup tables in a single pass.

    Per lookup, ``n_offered`` counts the distinct incoming names and ``n_new`` those not yet in the table.
    """

    def __init__(self, clean_df: DataFrame, existing_tables: Tables, scratch: Scratch):
        self._scratch = scratch
        lookups = [LOOKUPS[table] for table in existing_tables if table in LOOKUPS]
        self.n_offered, self.n_new, self._last_id = (
            {lookup.table: 0 for lookup in lookups} for _ in range(3)
        )
        if not lookups:
            return
        self._labels = scratch.keep(_labels(clean_df, existing_tables, lookups))
        stats_df = self._labels.groupBy("lookup").agg(
            count("src_pos"), count_if(isnull("id")), F.max("last_id")
        )
        for table, n_incoming, n_new, last_id in stats_df.collect():
            self.n_offered[table], self.n_new[table], self._last_id[table] = (
                n_incoming,
                n_new,
                last_id or 0,
            )

    def new_rows(self, lookup: LookupTable) -> DataFrame:
        """Return a lookup's new rows, with sequential ids assigned in name order after its current max id."""
        numbered_df = number_rows(
            self._labels.filter(f"lookup = '{lookup.table}' AND id IS NULL"),
            ["name"],
            lookup.id_column,
            self._scratch,
            after=self._last_id[lookup.table],
            at_most=self.n_new[lookup.table],
        )
        return numbered_df.withColumnRenamed("name", lookup.name_column)

    def resolve(
        self, df: DataFrame, lookup: LookupTable, inserted_df: DataFrame | None
    ) -> DataFrame:
        """Add each row's lookup id, using both the existing lookup rows and ``inserted_df``."""
        ids_df = self._labels.filter(
            f"lookup = '{lookup.table}' AND id IS NOT NULL"
        ).select("key", "id")
        if inserted_df is not None:
            ids_df = ids_df.union(
                inserted_df.select(label_key(lookup.name_column), lookup.id_column)
            )
        return resolve_names(df, lookup, ids_df)


def _labels(
    clean_df: DataFrame, existing_tables: Tables, lookups: list[LookupTable]
) -> DataFrame:
    """Return one row per ``lookup`` and existing or incoming label ``key``, with its minimum ``name``.

    Existing labels carry their minimum id as ``id`` and their maximum as ``last_id``. Incoming labels
    carry the ``src_pos`` and attributes of their first row across all spelling variants.
    """
    attributes = [
        column for lookup in lookups for column in TABLES[lookup.table].columns[2:]
    ]
    stack_args = []
    for lookup in lookups:
        lookup_columns = TABLES[lookup.table].columns
        values = [
            (
                FEED_COLUMN_MAPPING.get(column, column)
                if column in lookup_columns
                else "NULL"
            )
            for column in attributes
        ]
        stack_args += [f"'{lookup.table}'", lookup.feed_column, *values]
    columns = ["lookup", "name", *attributes]
    variants_df = (
        clean_df.selectExpr(
            "src_pos",
            f"stack({len(lookups)}, {', '.join(stack_args)}) AS ({', '.join(columns)})",
        )
        .filter("name IS NOT NULL")
        .groupBy(*columns)
        .agg(F.min("src_pos").alias("src_pos"))
    )
    existing_dfs = [
        existing_tables[lookup.table].selectExpr(
            f"'{lookup.table}' AS lookup",
            f"{lookup.name_column} AS name",
            f"{lookup.id_column} AS id",
        )
        for lookup in lookups
    ]
    return (
        union_all([variants_df, *existing_dfs])
        .groupBy("lookup", label_key("name").alias("key"))
        .agg(
            *(F.min(column).alias(column) for column in ("name", "id", "src_pos")),
            F.max("id").alias("last_id"),
            *(min_by(column, "src_pos").alias(column) for column in attributes),
        )
    )
