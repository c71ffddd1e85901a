"""Data-skipping predicates that prune stored data outside a batch's key ranges."""

from itertools import pairwise
from os.path import commonprefix

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tiffin.operators.rows import sql_literal

_MAX_IN_LIST_KEYS = 10_000
_MAX_RANGES = 32


def build_pruning_predicate(batch_df: DataFrame, column: str) -> Column:
    """Build a Parquet pushdown predicate on a string column that matches a superset of the batch's values.

    IDs that increase over time are clustered in few files and pages, so a batch lookup reads about the same
    amount of data regardless of history size. Small key sets use several narrow ranges, so that a
    late-arriving key doesn't widen the others; large key sets use a single min/max range.
    """
    keys_df = batch_df.select(column).dropna()
    keys = [key for (key,) in keys_df.take(_MAX_IN_LIST_KEYS + 1)]
    ranges = (
        [keys_df.agg(F.min(column), F.max(column)).first()]
        if len(keys) > _MAX_IN_LIST_KEYS
        else _build_covering_ranges(keys)
    )
    predicates = (
        f"{column} >= {sql_literal(low)} AND {column} <= {sql_literal(high)}"
        for low, high in ranges
    )
    return expr(" OR ".join(predicates) or "false")


def _build_covering_ranges(keys: list[str]) -> list[tuple[str, str]]:
    """Return ranges covering all keys, split where adjacent keys have the shortest common prefix."""
    keys = sorted(set(keys))
    split_candidates = sorted(
        range(1, len(keys)), key=lambda i: len(commonprefix(keys[i - 1 : i + 1]))
    )
    boundaries = sorted({0, *split_candidates[: _MAX_RANGES - 1], len(keys)})
    return [(keys[start], keys[end - 1]) for start, end in pairwise(boundaries)]
