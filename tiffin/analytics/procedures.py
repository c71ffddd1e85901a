"""Dispatch parameterized reports by name, for tools that take the name and argument from user input."""

import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tiffin.analytics import reports
from tiffin.errors import ReportCallError
from tiffin.operators.concurrency import map_concurrently
from tiffin.operators.rows import union_all
from tiffin.sources.warehouse import Source, open_tables

# One sample call per report, used to smoke test a deployment.
SAMPLE_CALLS = {
    "sp_restaurant_report": 1,
    "sp_late_deliveries": 15,
    "sp_customer_profile": "CUST000001",
    "sp_delivery_stats_by_method": None,
    "sp_top_food_items": 10,
}


def _make_int_parser(min_value: int, max_value: int) -> Callable[[object], int]:
    def parse_int(argument: object) -> int:
        if (
            not re.fullmatch(r"[+-]?[0-9]{1,19}", str(argument))
            or not min_value <= int(argument) <= max_value
        ):
            raise ReportCallError(
                f"expected a whole number from {min_value} to {max_value}, got {argument!r}"
            )
        return int(argument)

    return parse_int


def _parse_minutes(argument: object) -> Decimal:
    if not re.fullmatch(r"[+-]?[0-9]{1,6}(\.[0-9]*)?", str(argument)):
        raise ReportCallError(f"expected a number of minutes, got {argument!r}")
    return Decimal(str(argument)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def _parse_text(argument: object) -> str:
    if not isinstance(argument, str):
        raise ReportCallError(f"expected text, got {argument!r}")
    return argument


@dataclass(frozen=True)
class Procedure:
    """A report function, its argument parser (``None`` if it takes no argument), and its sort order."""

    report: Callable[..., DataFrame]
    convert: Callable[[object], object] | None
    row_order: str


PROCEDURES = {
    "sp_restaurant_report": Procedure(
        reports.restaurant_report,
        _make_int_parser(-(2**63), 2**63 - 1),
        "restaurant_id",
    ),
    "sp_late_deliveries": Procedure(
        reports.late_deliveries, _parse_minutes, "delivery_delay DESC, order_id"
    ),
    "sp_customer_profile": Procedure(
        reports.customer_profile, _parse_text, "customer_id"
    ),
    "sp_delivery_stats_by_method": Procedure(
        reports.delivery_stats_by_method, None, "avg_delay_min DESC, delivery_method"
    ),
    "sp_top_food_items": Procedure(
        reports.top_food_items,
        _make_int_parser(0, 2**31 - 1),
        "n_orders DESC, food_item",
    ),
}


def call_report(
    spark: SparkSession, source: Source, name: str, argument: object = None
) -> DataFrame:
    """Run a report by name. Numbers may be passed as strings; arguments are never interpolated into SQL."""
    if name not in PROCEDURES:
        raise ReportCallError(
            f"unknown report {name!r}; choose from {', '.join(PROCEDURES)}"
        )
    procedure = PROCEDURES[name]
    if (argument is None) != (procedure.convert is None):
        raise ReportCallError(
            f"{name} takes {'one' if procedure.convert else 'no'} argument"
        )
    arguments = [procedure.convert(argument)] if procedure.convert else []
    return procedure.report(spark, source, *arguments)


def report_overview(
    spark: SparkSession, source: Source, calls: Mapping[str, object] = SAMPLE_CALLS
) -> DataFrame:
    """Run reports concurrently and return the row number, subject and order count of each result row."""
    tables = open_tables(spark, source)

    def build_overview(name: str) -> DataFrame:
        report_df = call_report(spark, tables, name, calls[name])
        return report_df.select(
            lit(name).alias("report"),
            lit(calls[name]).cast("string").alias("argument"),
            expr(f"row_number() OVER (ORDER BY {PROCEDURES[name].row_order})").alias(
                "row_no"
            ),
            report_df[0].cast("string").alias("subject"),
            (
                "n_orders"
                if "n_orders" in report_df.columns
                else lit(None).cast("bigint").alias("n_orders")
            ),
        )

    return union_all(map_concurrently(spark, build_overview, calls).values())
