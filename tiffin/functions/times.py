"""Date arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, trunc

MICROS_PER_HOUR = 3_600_000_000


def truncate_to_day(column: str) -> Column:
    """Return the date of a timestamp column."""
    return col(column).cast("date")


def truncate_to_month(column: str) -> Column:
    """Truncate a timestamp column to the first day of its month."""
    return trunc(truncate_to_day(column), "month")


def micros_between(start: str, end: str) -> Column:
    """Return the microseconds between two timestamp columns, treating every day as 24 hours."""
    return expr(f"({end} - {start}) div INTERVAL '0.000001' SECOND")
