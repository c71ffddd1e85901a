"""Validate, deduplicate and parse the raw feed into one typed row per order.

A feed row is *valid* if its four key fields can be parsed. The *clean rows* are the first valid row
of each order, with parsed values and defaults for the required columns.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tiffin.functions import fields
from tiffin.operators.broadcasting import is_small
from tiffin.operators.key_filter import drop_sparse_duplicates
from tiffin.operators.rows import keep_first_per_key
from tiffin.schema import FEED_COLUMNS, FEED_FIELDS, TIME
from tiffin.sources.feeds import read_order_feed
from tiffin.sources.scratch import Scratch

# Fields required to store a row.
KEY_COLUMNS = ("order_id", "customer_id", "restaurant_id", "order_time")

# SQL predicate that is true for a valid raw row, and false or null otherwise.
IS_VALID = " AND ".join(map(fields.is_parsed, KEY_COLUMNS))

# SQL defaults for missing or unparseable values. A missing flag is parsed as false.
DEFAULTS = {
    "order_value": "0BD",
    "delivery_method": "'unknown'",
    "food_item": "'unknown'",
    "route_type": "'unknown'",
}


def value_or_default(column: str, text: str | None = None) -> str:
    """Return SQL for a field's parsed value, falling back to the column's default if it has one."""
    value_sql = fields.read_value(column, text)
    return (
        f"coalesce({value_sql}, {DEFAULTS[column]})"
        if column in DEFAULTS
        else value_sql
    )


def with_iso_times(feed: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Rewrite unreadable times in ISO form if one of the Spark patterns, such as ``MM/dd/yyyy HH:mm``, reads them.

    The first pattern that fits the whole text and gives a real time counts, whatever other rows hold.
    Fractions are rounded to whole seconds, halves up.
    """
    timestamp_columns = (
        [column for column in FEED_COLUMNS if FEED_FIELDS[column].data_type == TIME]
        if formats
        else []
    )
    return feed.withColumns(
        {
            column: expr(fields.normalize_timestamp(column, formats))
            for column in timestamp_columns
        }
    )


def parse_fields(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse the given raw columns into typed values, applying column defaults."""
    exprs = [
        f"{value_or_default(name)} AS {name}" if name in columns else name
        for name in feed.columns
    ]
    return feed.selectExpr(*exprs)


def valid_rows(
    feed: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return all valid rows, including duplicates, with ``src_pos``, the ``within`` columns and the parsed ``columns``."""
    return parse_fields(
        feed.filter(IS_VALID).selectExpr("src_pos", *within, *columns), columns
    )


def deduplicate_raw_orders(
    feed: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Return the first valid row of each order, with ``src_pos``, the parsed ``order_id`` and the raw columns."""
    return _keep_first_per_order(feed.filter(IS_VALID), columns, within)


def clean_rows(
    feed: DataFrame, columns: Sequence[str] = FEED_COLUMNS, within: Sequence[str] = ()
) -> DataFrame:
    """Clean a feed in a single shuffle, returning ``src_pos`` and the given columns.

    Fields are parsed only after deduplication. Each group defined by the ``within`` columns, such as
    ``batch_no``, is cleaned independently.
    """
    return clean_valid_rows(feed.filter(IS_VALID), columns, within)


def clean_valid_rows(
    valid_df: DataFrame,
    columns: Sequence[str] = FEED_COLUMNS,
    within: Sequence[str] = (),
) -> DataFrame:
    """Like :func:`clean_rows`, for raw rows that are already validated."""
    other_columns = [column for column in columns if column != "order_id"]
    deduplicated_df = _keep_first_per_order(valid_df, other_columns, within)
    return parse_fields(
        deduplicated_df.selectExpr("src_pos", *within, *columns), other_columns
    )


def write_clean_rows(
    valid_df: DataFrame, scratch: Scratch, columns: Sequence[str] = FEED_COLUMNS
) -> DataFrame:
    """Clean and materialize validated raw rows, scanning the input once.

    A small feed takes a single job. For a large feed, only potentially duplicated orders are shuffled.
    """
    if is_small(valid_df):
        return scratch.keep(clean_valid_rows(valid_df, columns))
    parsed_df = scratch.keep(
        parse_fields(valid_df.selectExpr("src_pos", *columns), columns),
        compression="zstd",
    )
    return drop_sparse_duplicates(parsed_df, "order_id", "src_pos", scratch)


def compute_cleaning_funnel(feed: DataFrame) -> DataFrame:
    """Return a single row with the input, missing-key, duplicate and output row counts."""
    order_ids_df = feed.selectExpr(
        f"IF({IS_VALID}, {fields.read_value('order_id')}, NULL) AS valid_id"
    )
    return (
        order_ids_df.groupBy("valid_id")
        .count()
        .selectExpr(
            "coalesce(sum(count), 0) AS n_in",
            "coalesce(sum(count) FILTER (WHERE valid_id IS NULL), 0) AS n_missing_key",
            "coalesce(sum(count - 1) FILTER (WHERE valid_id IS NOT NULL), 0) AS n_duplicate",
            "count(valid_id) AS n_out",
        )
    )


def clean_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the order feed in a folder."""
    return clean_rows(read_order_feed(spark, folder))


def clean_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that cleaning drops from the order feed in a folder."""
    return compute_cleaning_funnel(read_order_feed(spark, folder))


def _keep_first_per_order(
    valid_df: DataFrame, columns: Sequence[str], within: Sequence[str]
) -> DataFrame:
    df = parse_fields(
        valid_df.selectExpr("src_pos", *within, "order_id", *columns), ["order_id"]
    )
    return keep_first_per_key(df, ["order_id", *within], "src_pos")
