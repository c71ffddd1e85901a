"""Shared helpers for corpus jobs: reading tables, building document keys and adding result columns.

A documents DataFrame has an integer ``doc_id`` and a string ``text``, and may have any other columns.
Null text is treated as empty. A job that adds a column replaces any input column of the same name and
leaves all others unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    inline,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)

from tiffin.operators.broadcasting import broadcast_if_small


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("bigint").alias("doc_id")


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce(col("text").cast("string"), lit(""))).alias("text")


def doc_key() -> Column:
    """Build the composite join key ``doc`` from the document ID and a hash of its text.

    It lets results be joined back without carrying the text, even when IDs are null or duplicated.
    """
    return struct(
        doc_id(), xxhash64(col("text").cast("string")).alias("text_hash")
    ).alias("doc")


def expand_struct(docs: DataFrame, struct_column: Column) -> DataFrame:
    """Add the fields of a struct as columns.

    Uses a generator expression so that Spark evaluates the struct once even if a filter follows.
    """
    fields = inline(array(struct_column))
    return docs.drop(*docs.select(fields).columns).select("*", fields)


def join_doc_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join materialized results, which have at most one row per ``doc``. Unmatched rows get nulls."""
    docs = docs.drop(*results.drop("doc").columns)
    join_key = unique_column_name(docs, "_doc")
    results = broadcast_if_small(results.withColumnRenamed("doc", join_key))
    return (
        docs.withColumn(join_key, doc_key())
        .join(results, join_key, "left")
        .drop(join_key)
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a narrow join side that grows with the corpus.

    This avoids both broadcasting the narrow side and sorting the wide side.
    """
    return df.hint("shuffle_hash")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def assign_fold(n_folds: int) -> Column:
    """Assign each row a fold for held-out evaluation: the CRC-32 of its ID as a string, modulo ``n_folds``."""
    return crc32(col("doc_id").cast("string").cast("binary")) % n_folds
