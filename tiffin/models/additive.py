"""Least squares for an additive model: target mean + one effect per categorical factor + one slope per measure.

The highest-cardinality factor, the *group*, is absorbed exactly: given the other effects, a group's
effect is its regularized mean residual (Frisch and Waugh, 1933; Lovell, 1963). This leaves one
equation per *level* of the other factors and per measure. The reduced system stays distributed
regardless of its size and is solved with the conjugate gradient method.
"""

from collections.abc import Iterable, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from tiffin.models.linear_systems import conjugate_gradient
from tiffin.operators.concurrency import run_concurrently
from tiffin.operators.skew import find_hot_keys, salted_join
from tiffin.sources.scratch import Scratch


class AdditiveModel:
    """Additive model of observations with a ``group``, a ``levels`` array, a ``target`` and optional ``measures``.

    ``levels`` holds one non-null level per non-group factor, and levels must be unique across factors. Measures
    are non-null double columns; each slope is reported as the effect of a level named after the measure.
    ``penalty`` is the L2 penalty on all effects, relative to the sum of squared errors. ``group_penalty``
    overrides it for group effects.
    """

    def __init__(
        self,
        observations: DataFrame,
        scratch: Scratch,
        penalty: float = 0,
        group_penalty: float | None = None,
        measures: Sequence[str] = (),
    ):
        self._scratch = scratch
        self._penalty = float(penalty)
        stats = _SufficientStatistics(observations, measures, scratch)
        weight = F.sum("n") + float(penalty if group_penalty is None else group_penalty)
        self._groups = stats.rows.groupBy("group").agg(
            *_sum_columns("n", "total"), weight.alias("weight")
        )

        def materialize_links() -> DataFrame:
            groups = self._groups.selectExpr(
                "group", "n AS group_n", "total AS group_total", "weight"
            )
            return scratch.keep(
                salted_join(stats.links(), groups, "group", spread_by="level")
            )

        self._links, self._overlaps, self.mean = run_concurrently(
            observations.sparkSession,
            materialize_links,
            lambda: scratch.keep(stats.overlaps()),
            lambda: stats.rows.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0,
        )
        self._hot_groups, self._hot_levels = run_concurrently(
            observations.sparkSession,
            lambda: find_hot_keys(self._links, "group"),
            lambda: find_hot_keys(self._links, "level"),
        )

    def level_effects(self, is_converged: Column) -> DataFrame:
        """Return each level's observation count ``n``, target sum ``total`` and fitted ``effect``.

        ``is_converged`` is the stopping criterion: an aggregate condition on ``solution``, ``residual``, ``n``,
        ``diagonal`` and, for a single factor, ``slack``. In the single-factor case, the largest ratio of
        residual to slack bounds the error of every effect.
        """
        system = self._scratch.keep(self._reduced_system())
        solution_df = conjugate_gradient(
            system, self._multiply, is_converged, self._scratch
        )
        return solution_df.selectExpr(
            "level", "bigint(n) AS n", "total", "solution AS effect"
        )

    def group_effects(self, level_effects: DataFrame) -> DataFrame:
        """Return ``n``, ``total`` and ``effect`` for each group, as in :meth:`level_effects`."""
        effect = (col("total") - col("n") * self.mean) / col("weight") - col("absorbed")
        absorbed_df = self._absorb(level_effects, "effect")
        return self._groups.join(absorbed_df, "group").select(
            "group", "n", "total", effect.alias("effect")
        )

    def _absorb(self, levels_df: DataFrame, delta_col: str) -> DataFrame:
        """Return the decrease in each group's effect (``absorbed``) when level effects increase by ``delta_col``."""
        deltas = levels_df.select("level", delta_col)
        joined_df = salted_join(
            self._links, deltas, "level", spread_by="group", hot=self._hot_levels
        )
        return joined_df.groupBy("group").agg(
            expr(f"sum(n * {delta_col} / weight) AS absorbed")
        )

    def _reduced_system(self) -> DataFrame:
        """Build the per-level normal equations with groups eliminated, omitting the off-diagonal terms."""
        n = col("n")
        group_share = col("n") / col("weight")
        penalized_diagonal = col("own") + self._penalty
        centred_group_total = col("group_total") - col("group_n") * self.mean
        return (
            self._links.groupBy("level")
            .agg(
                *_sum_columns("n", "total"),
                F.sum(
                    col("total") - n * self.mean - group_share * centred_group_total
                ).alias("rhs"),
                F.sum(group_share * n).alias("diagonal"),
                F.sum(group_share * col("group_n")).alias("slack"),
            )
            .join(
                self._overlaps.filter("level = other").selectExpr("level", "n AS own"),
                "level",
            )
            .withColumns(
                {
                    "diagonal": greatest(
                        penalized_diagonal - col("diagonal"), lit(0.5)
                    ),
                    "slack": penalized_diagonal - col("slack"),
                }
            )
        )

    def _multiply(self, state: DataFrame) -> DataFrame:
        """Add ``product``, the reduced matrix times ``direction``, without materializing the matrix."""
        absorbed_df = self._absorb(state, "direction")
        indirect_df = salted_join(
            self._links, absorbed_df, "group", spread_by="level", hot=self._hot_groups
        )
        other_directions = state.selectExpr("level AS other", "direction")
        direct_df = salted_join(
            self._overlaps,
            other_directions,
            "other",
            spread_by="level",
            hot=self._hot_levels,
        )
        terms = indirect_df.selectExpr("level", "-n * absorbed AS term").union(
            direct_df.selectExpr("level", "n * direction")
        )
        product = col("term") + self._penalty * col("direction")
        term_sums = terms.groupBy("level").agg(*_sum_columns("term"))
        return state.join(term_sums, "level").select(
            *state.columns, product.alias("product")
        )


class _SufficientStatistics:
    """Sufficient statistics for least squares, aggregated by group and combination of levels.

    Each model term multiplies one *variable*: index 0 (the constant 1) for a level, and index 1, 2, ...
    for a measure. ``rows`` holds the sums of products of each pair of variables, and of each variable
    with the target.
    """

    def __init__(
        self, observations: DataFrame, measures: Sequence[str], scratch: Scratch
    ):
        variables = ["1", *measures]
        self._numbers = range(len(variables))
        sum_exprs = {
            _total_column_name(i): f"double(sum({name} * target))"
            for i, name in enumerate(variables)
        }
        for i, j in combinations_with_replacement(self._numbers, 2):
            sum_exprs[_moment_column_name(i, j)] = (
                f"sum({variables[i]} * {variables[j]})"
            )
        self._names = list(sum_exprs)
        aggregates = (expr(sql).alias(name) for name, sql in sum_exprs.items())
        self.rows = scratch.keep(
            observations.groupBy("group", "levels").agg(*aggregates)
        )

        slope_terms = (
            f" || array(struct('{name}' AS level, {i} AS variable))"
            for i, name in enumerate(measures, 1)
        )
        self._terms = f"transform(levels, one -> struct(one AS level, 0 AS variable)){''.join(slope_terms)}"

    def links(self) -> DataFrame:
        """Sum the level's variable (``n``) and its product with the target (``total``) by ``group`` and ``level``."""
        n = _element_at_sql(
            "variable", (_moment_column_name(0, i) for i in self._numbers)
        )
        total = _element_at_sql("variable", map(_total_column_name, self._numbers))
        terms = self.rows.selectExpr("*", f"inline({self._terms})")
        return terms.groupBy("group", "level").agg(
            F.sum(expr(n)).alias("n"), F.sum(expr(total)).alias("total")
        )

    def overlaps(self) -> DataFrame:
        """Return the Gram matrix entry ``n`` for each co-occurring ``level`` and ``other``, including the diagonal."""
        gram_rows = (
            _element_at_sql(
                "other_variable", (_moment_column_name(i, j) for j in self._numbers)
            )
            for i in self._numbers
        )
        return (
            self.rows.groupBy("levels")
            .agg(*_sum_columns(*self._names))
            .selectExpr("*", f"inline({self._terms})")
            .selectExpr("*", f"inline({self._terms}) AS (other, other_variable)")
            .groupBy("level", "other")
            .agg(F.sum(expr(_element_at_sql("variable", gram_rows))).alias("n"))
        )


def _moment_column_name(i: int, j: int) -> str:
    return f"n_{min(i, j)}_{max(i, j)}" if i or j else "n"


def _total_column_name(i: int) -> str:
    return f"total_{i}" if i else "total"


def _element_at_sql(index: str, elements: Iterable[str]) -> str:
    return f"array({', '.join(elements)})[{index}]"


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(column).alias(column) for column in columns]
