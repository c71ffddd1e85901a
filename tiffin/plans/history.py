"""Track customer location and loyalty changes, which a load discards by keeping only each customer's first row."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lead, struct

from tiffin.functions import fields
from tiffin.functions.labels import label_key
from tiffin.operators.rows import is_in
from tiffin.operators.runs import number_runs, number_runs_range_partitioned
from tiffin.operators.skew import find_hot_keys
from tiffin.plans.cleaning import deduplicate_raw_orders, parse_fields
from tiffin.sources.feeds import read_order_feed, require_feed_columns
from tiffin.sources.scratch import Scratch
from tiffin.sources.store import publish_table

CUSTOMER_HISTORY = "customer_history"

_HISTORY_KEYS = ("customer_id", "attribute")
_SORT_COLUMNS = ("order_time", "src_pos")


def write_customer_history(feed: DataFrame, location: str) -> DataFrame:
    """Write an SCD Type 2 history of each customer's city and membership to ``customer_history`` and return it.

    Each ``attribute`` (``location`` or ``loyalty_program``) is tracked across the customer's cleaned rows,
    sorted by order time and then source position, skipping missing values. A period is a run of consecutive
    rows with the same value, ignoring case and accents for cities; reverting to an earlier value starts a new
    period. Each period has the ``value`` and timestamp (``valid_from``) of its first row, the start of the next
    period (``valid_to``, null for the last), its order count and its total spend. Any existing history at
    ``location`` is overwritten.
    """
    require_feed_columns(feed)
    with Scratch(feed.sparkSession) as scratch:
        observations_df, hot_keys = _extract_observations(feed), find_hot_keys(
            feed, fields.read_value("customer_id")
        )
        if hot_keys:
            observations_df, is_hot_key = scratch.keep(observations_df), is_in(
                "customer_id", hot_keys
            )
            periods_df = _build_periods(
                observations_df.filter(~is_hot_key)
            ).unionByName(
                _build_periods_for_hot_keys(observations_df.filter(is_hot_key), scratch)
            )
        else:
            periods_df = _build_periods(observations_df)
        columns = (
            "run_no AS period_no",
            "value",
            "valid_from",
            "valid_to",
            "n_orders",
            "total_spend",
        )
        return publish_table(
            periods_df.selectExpr(*_HISTORY_KEYS, *columns), location, CUSTOMER_HISTORY
        )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run :func:`write_customer_history` on the order feed in a folder, writing to scratch space."""
    return write_customer_history(read_order_feed(spark, folder), Scratch(spark).path)


def _extract_observations(feed: DataFrame) -> DataFrame:
    """Return one row per cleaned order and non-null attribute, with the normalized value in ``state``."""
    order_columns = ["customer_id", "order_time", "order_value"]
    deduplicated_df = parse_fields(
        deduplicate_raw_orders(feed, [*order_columns, "location", "loyalty_program"]),
        [*order_columns, "location"],
    )
    is_member = f"IF({fields.is_present('loyalty_program')}, string({fields.read_value('loyalty_program')}), NULL)"
    unpivot_expr = f"stack(2, 'location', location, 'loyalty_program', {is_member}) AS (attribute, value)"
    observations_df = deduplicated_df.selectExpr(
        "src_pos", *order_columns, unpivot_expr
    )
    return observations_df.filter("value IS NOT NULL").withColumn(
        "state", label_key("value")
    )


def _build_periods(observations_df: DataFrame) -> DataFrame:
    """Build validity periods with a single shuffle by customer and attribute."""
    periods_df = _aggregate_runs(
        number_runs(observations_df, _HISTORY_KEYS, _SORT_COLUMNS, "state")
    )
    return periods_df.withColumn(
        "valid_to",
        lead("valid_from").over(Window.partitionBy(*_HISTORY_KEYS).orderBy("run_no")),
    )


def _build_periods_for_hot_keys(
    observations_df: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build validity periods for skewed keys without sending all of a customer's rows or periods to one task."""
    periods_df = scratch.keep(
        _aggregate_runs(
            number_runs_range_partitioned(
                observations_df, _HISTORY_KEYS, _SORT_COLUMNS, "state", scratch
            )
        )
    )
    period_ends_df = periods_df.selectExpr(
        *_HISTORY_KEYS, "run_no - 1 AS run_no", "valid_from AS valid_to"
    )
    return periods_df.join(period_ends_df, [*_HISTORY_KEYS, "run_no"], "left")


def _aggregate_runs(numbered_df: DataFrame) -> DataFrame:
    runs_df = numbered_df.groupBy(*_HISTORY_KEYS, "run_no").agg(
        F.min(struct(*_SORT_COLUMNS, "value")).alias("opening"),
        count("*").alias("n_orders"),
        F.sum("order_value").cast("double").alias("total_spend"),
    )
    return runs_df.selectExpr(
        "* EXCEPT (opening)", "opening.value", "opening.order_time AS valid_from"
    )
