"""Joins and window operations that handle data skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    expr,
    isnull,
    lit,
    pmod,
    when,
    xxhash64,
)

from tiffin.operators.broadcasting import is_small, prevent_large_broadcast
from tiffin.operators.rows import is_in, window_by_key

# Session config key and default for the row count at which a key is considered hot.
HOT_KEY_ROWS = "spark.tiffin.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000

_SAMPLED_ROWS_PER_HOT_KEY = 50
_MAX_HOT_KEYS = 1_000
_MAX_SALTS = 2_000


def find_hot_keys(df: DataFrame, column: str) -> list:
    """Sample a column or SQL expression to find the values that are too frequent for one task.

    The list only affects how work is distributed, never the result. Keys below the threshold or
    outside the 1,000 most frequent get no skew handling.
    """
    fraction, min_count = _get_sampling_params(df)
    return [
        row.key
        for row in _find_most_frequent_keys(
            df.sample(fraction, seed=0), column, min_count
        ).collect()
    ]


def build_hot_keys_subquery(df: DataFrame, column: str, spread_by: str) -> Column:
    """Like :func:`find_hot_keys`, but return an array-valued scalar subquery evaluated when the query runs.

    Rows are sampled by a hash of their ``spread_by`` column, so the result is deterministic.
    """
    fraction, min_count = _get_sampling_params(df)
    sample_df = df.filter(pmod(xxhash64(spread_by), lit(2**32)) < fraction * 2**32)
    return (
        _find_most_frequent_keys(sample_df, column, min_count)
        .agg(collect_list("key"))
        .scalar()
    )


def salted_join(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    spread_by: str,
    hot: Sequence | Column | None = None,
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Join ``skewed_df`` to ``lookup_df`` (many-to-one), salting hot keys to distribute them across tasks.

    Rows with a hot key are salted by their ``spread_by`` column, which should vary within the key,
    and the matching row in ``lookup_df`` is replicated once per salt. The salt is a hash, so a retried
    task sends each row to the same partition. Uses a broadcast join instead if ``lookup_df`` is small,
    and a plain join if there are no hot keys.

    ``how`` must be an inner join or any left join. Pass ``hot`` when the hot keys are known or cheaper
    to find on a base table than on ``skewed_df``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be a {how} join")
    if is_small(lookup_df):
        return skewed_df.join(broadcast(lookup_df), [key, *also_on], how)
    hot = find_hot_keys(skewed_df, key) if hot is None else hot
    if not isinstance(hot, Column) and not hot:
        return skewed_df.join(lookup_df, [key, *also_on], how)
    salted_df, replicated_df = _add_salts(skewed_df, lookup_df, key, spread_by, hot)
    return salted_df.join(replicated_df, [key, *also_on, "_salt"], how).drop("_salt")


def salted_hash_join(
    skewed_df: DataFrame, build_df: DataFrame, key: str, *, spread_by: str
) -> DataFrame:
    """Run an inner shuffle hash join, salted like :func:`salted_join`, for a narrow build side that grows with the data.

    ``build_df`` is never broadcast, and ``skewed_df`` is never sorted. Adaptive query execution alone can miss
    a hot key, because above 2,000 partitions it sees little more than the average partition size.
    """
    if not (hot := find_hot_keys(skewed_df, key)):
        return skewed_df.join(build_df.hint("shuffle_hash"), key)
    salted_df, replicated_df = _add_salts(skewed_df, build_df, key, spread_by, hot)
    return salted_df.join(replicated_df.hint("shuffle_hash"), [key, "_salt"]).drop(
        "_salt"
    )


def join_children(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    *,
    spread_by: str,
    hot: Sequence | Column | None = None,
) -> DataFrame:
    """Left join unique parent rows to their child rows, salting the children of hot keys.

    Adaptive query execution cannot do this, as it never splits the nullable side of an outer join.
    ``spread_by`` must be a non-null column found only in ``child_df``. Each ``hot`` key must have a child row.
    """
    if is_small(child_df):
        return parent_df.join(broadcast(child_df), key, "left")
    hot = find_hot_keys(child_df, key) if hot is None else hot
    child_df = prevent_large_broadcast(child_df)
    if not isinstance(hot, Column) and not hot:
        return parent_df.join(child_df, key, "left")
    salted_df, replicated_df = _add_salts(child_df, parent_df, key, spread_by, hot)
    is_unmatched_replica = isnull(spread_by) & _is_hot(key, hot)
    return (
        replicated_df.join(salted_df, [key, "_salt"], "left")
        .filter(~is_unmatched_replica)
        .drop("_salt")
    )


def add_min_per_key(
    df: DataFrame, key: str, value_column: str, output_column: str, hot: Sequence
) -> DataFrame:
    """Add ``output_column`` with the minimum of ``value_column`` for each non-null key.

    Regular keys use a window function. Rows with ``hot`` keys are not shuffled: their minimums
    are aggregated per key and joined back with a broadcast.
    """
    min_value = F.min(value_column).over(window_by_key(key))
    if not hot:
        return df.withColumn(output_column, min_value)
    is_hot = is_in(key, hot)
    hot_df = df.filter(is_hot)
    hot_min_df = broadcast(
        hot_df.groupBy(key).agg(F.min(value_column).alias(output_column))
    )
    return (
        df.filter(~is_hot)
        .withColumn(output_column, min_value)
        .unionByName(hot_df.join(hot_min_df, key))
    )


def _get_sampling_params(df: DataFrame) -> tuple[float, float]:
    """Return the sampling fraction and the minimum sampled row count for a hot key."""
    hot_key_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / hot_key_threshold)
    return fraction, hot_key_threshold * fraction


def _find_most_frequent_keys(
    sample_df: DataFrame, column: str, min_count: float
) -> DataFrame:
    return (
        sample_df.groupBy(expr(column).alias("key"))
        .agg(count(expr(column)).alias("n_sampled"))
        .filter(col("n_sampled") >= min_count)
        .orderBy(desc("n_sampled"), "key")
        .limit(_MAX_HOT_KEYS)
    )


def _is_hot(key: str, hot: Sequence | Column) -> Column:
    return array_contains(hot, col(key)) if isinstance(hot, Column) else is_in(key, hot)


def _add_salts(
    skewed_df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    spread_by: str,
    hot: Sequence | Column,
) -> tuple[DataFrame, DataFrame]:
    num_partitions = int(
        skewed_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_salts = when(_is_hot(key, hot), min(8 * num_partitions, _MAX_SALTS)).otherwise(
        1
    )
    return (
        skewed_df.withColumn("_salt", pmod(F.hash(spread_by), num_salts)),
        lookup_df.withColumn("_salt", num_salts).withColumn(
            "_salt", expr("explode(sequence(0, _salt - 1))")
        ),
    )
