"""Report metrics that can be aggregated in stages without losing precision.

A metric is stored as partial sums and counts until it is finalized. A report can therefore
pre-aggregate, per customer before a join or per spelling before labels are merged, and a stream can
merge each batch into its stored state.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def rounded_ratio(numerator: str, denominator: str, places: int = 2) -> str:
    """Return SQL for an exact quotient rounded once, half away from zero; null on division by zero.

    Decimal division would cause double rounding. Truncating at one extra decimal place avoids it.
    """
    unit = Decimal(1).scaleb(-places - 1)
    truncated = f"({numerator}) * {10 ** (places + 1)}BD div nullif({denominator}, 0)"
    return f"CAST(round(({truncated}) * {unit:f}BD, {places}) AS DOUBLE)"


@dataclass(frozen=True)
class PartialAggregate:
    """A SQL aggregate over an input column, and the function that merges its partial results."""

    function: str
    column: str
    merged_by: str = "sum"

    @property
    def name(self) -> str:
        return "_rows" if self.column == "*" else f"_{self.function}_{self.column}"


@dataclass(frozen=True)
class Metric:
    """The partial aggregates a metric needs, and the SQL that computes its final value from them."""

    parts: tuple[PartialAggregate, ...]
    value: str


def row_count() -> Metric:
    """Count rows, giving 0 for a group with no match in an outer join."""
    return _count_metric(PartialAggregate("count", "*"))


def true_count(column: str) -> Metric:
    """Count the rows where a boolean column is true."""
    return _count_metric(PartialAggregate("count_if", column))


def sum_of(column: str) -> Metric:
    """Compute the exact sum of the non-null values."""
    return _distributive_metric("sum", column)


def min_of(column: str) -> Metric:
    """Compute the minimum non-null value."""
    return _distributive_metric("min", column)


def max_of(column: str) -> Metric:
    """Compute the maximum non-null value."""
    return _distributive_metric("max", column)


def mean(column: str, places: int = 2) -> Metric:
    """Compute the exact mean of the non-null values, rounded half away from zero."""
    sum_agg = PartialAggregate("sum", column)
    count_agg = PartialAggregate("count", column)
    return Metric(
        (sum_agg, count_agg), rounded_ratio(sum_agg.name, count_agg.name, places)
    )


def _count_metric(agg: PartialAggregate) -> Metric:
    return Metric((agg,), f"coalesce({agg.name}, 0)")


def _distributive_metric(function: str, column: str) -> Metric:
    agg = PartialAggregate(function, column, merged_by=function)
    return Metric((agg,), f"CAST({agg.name} AS DOUBLE)")


class MetricSet:
    """The named metrics of one report, in output order. ``inputs`` holds the columns they read."""

    def __init__(self, **metrics: Metric):
        self._figures = metrics
        self._parts = list(
            dict.fromkeys(agg for metric in metrics.values() for agg in metric.parts)
        )
        self.inputs = {agg.column for agg in self._parts}

    def partial_sql(self) -> list[str]:
        """Return SQL that computes the partial aggregates from input rows."""
        return [f"{agg.function}({agg.column}) AS {agg.name}" for agg in self._parts]

    def merge_sql(self, times: str | None = None) -> list[str]:
        """Return SQL that merges partial aggregates, optionally weighted by the column ``times``."""
        weights = {"sum": f" * {times}"} if times else {}
        return [
            f"{agg.merged_by}({agg.name}{weights.get(agg.merged_by, '')}) AS {agg.name}"
            for agg in self._parts
        ]

    def partial(self, df: DataFrame, *keys: Column | str) -> DataFrame:
        """Compute one row of partial aggregates per key."""
        return df.groupBy(*keys).agg(*map(expr, self.partial_sql()))

    def mergers(self) -> list[Column]:
        """Return the column expressions that merge partial aggregates."""
        return list(map(expr, self.merge_sql()))

    def merge(self, partials: DataFrame, *keys: Column | str) -> DataFrame:
        """Merge partial aggregates into one row per key."""
        return partials.groupBy(*keys).agg(*self.mergers())

    def values(self) -> list[str]:
        """Return SQL that computes the named metrics from partial aggregates."""
        return [f"{metric.value} AS {name}" for name, metric in self._figures.items()]

    def finish(self, partials: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Select ``passthrough_columns`` followed by the final metric values for each row."""
        return partials.selectExpr(*passthrough_columns, *self.values())

    def combine(self, partials: DataFrame, *keys: str) -> DataFrame:
        """Merge partial aggregates per key and finalize the metrics."""
        return self.finish(self.merge(partials, *keys), *keys)

    def summarize(self, df: DataFrame, *keys: str) -> DataFrame:
        """Compute the final metrics per key directly from input rows."""
        return self.finish(self.partial(df, *keys), *keys)
