"""Individual cleaning steps, for tracing how a field or row is transformed.

Each function applies one step to the order feed in a folder, and returns ``src_pos`` with the
columns relevant to that step. :func:`tiffin.plans.cleaning.clean_rows` applies all steps at once.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from tiffin.functions import fields
from tiffin.plans.cleaning import (
    DEFAULTS,
    KEY_COLUMNS,
    clean_rows,
    valid_rows,
    value_or_default,
)
from tiffin.schema import FEED_COLUMNS, FEED_FIELDS, FLAG, TIME
from tiffin.sources.feeds import read_order_feed

_NUMBER_COLUMNS = list(filter(fields.is_number, FEED_COLUMNS))


def trim_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Trim surrounding whitespace from every field, returning null for missing values."""
    trim_sql = f"transform(array({', '.join(FEED_COLUMNS)}), text -> {fields.read_text('text')})"
    trimmed_df = read_order_feed(spark, folder).selectExpr(
        "src_pos", f"{trim_sql} AS texts"
    )
    return trimmed_df.selectExpr(
        "src_pos", *(f"texts[{i}] AS {column}" for i, column in enumerate(FEED_COLUMNS))
    )


def parse_times(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the order and delivery timestamps, returning null for missing or unparseable values."""
    return _apply_step(
        read_order_feed(spark, folder), fields.read_value, _columns_of_type(TIME)
    )


def parse_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the raw numeric fields as doubles, returning null for missing or unparseable values."""
    return _apply_step(
        read_order_feed(spark, folder), fields.nearest_double, _NUMBER_COLUMNS
    )


def clamp_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Clamp the parsed age, order value, distance and efficiency to their plausible ranges."""
    return _apply_step(
        parse_numbers(spark, folder), fields.clamped, fields.CLAMP_BOUNDS
    )


def fit_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the clamped numbers to their warehouse types, truncating integers and rounding decimals."""
    return _apply_step(
        read_order_feed(spark, folder), fields.read_value, _NUMBER_COLUMNS
    )


def parse_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the four boolean flags. Missing values and anything but a recognized true value become false."""
    return _apply_step(
        read_order_feed(spark, folder), fields.read_value, _columns_of_type(FLAG)
    )


def fill_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Fill missing values in the required columns that have a default."""
    return _apply_step(read_order_feed(spark, folder), value_or_default, DEFAULTS)


def require_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the key fields of rows that have all four, including duplicate orders."""
    return valid_rows(read_order_feed(spark, folder), KEY_COLUMNS)


def drop_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate orders, returning the four key fields of each order's first valid row."""
    return clean_rows(read_order_feed(spark, folder), KEY_COLUMNS)


def _apply_step(
    df: DataFrame, step: Callable[[str], str], columns: Iterable[str]
) -> DataFrame:
    return df.selectExpr(
        "src_pos", *(f"{step(column)} AS {column}" for column in columns)
    )


def _columns_of_type(data_type: DataType) -> list[str]:
    return [
        column for column, field in FEED_FIELDS.items() if field.data_type == data_type
    ]
