"""Distributed solver for linear systems stored with one DataFrame row per unknown."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tiffin.errors import NoConvergenceError
from tiffin.sources.scratch import Scratch


def conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    is_converged: Column,
    scratch: Scratch,
    max_iterations: int = 500,
) -> DataFrame:
    """Solve a symmetric, positive semi-definite system that has one row per unknown.

    ``system`` holds each unknown's right-hand side ``rhs`` and a positive ``diagonal`` used as the
    preconditioner. ``matvec`` adds the column ``product``: the matrix times the column
    ``direction``. ``is_converged`` is an aggregate condition that may use ``solution`` and
    ``residual``. Every iteration is checkpointed, so losing an executor costs at most one iteration.
    """
    solution, residual, direction, product = map(
        col, ("solution", "residual", "direction", "product")
    )
    preconditioned = residual / col("diagonal")
    state = system.withColumns(
        {"solution": lit(0.0), "residual": col("rhs"), "direction": lit(0.0)}
    )
    prev_rho = float("inf")
    for _ in range(max_iterations):
        rho, converged = state.agg(
            F.sum(residual * preconditioned), is_converged
        ).first()
        if converged or not rho:
            return state.select(*system.columns, "solution")
        direction_df = state.withColumn(
            "direction", preconditioned + rho / prev_rho * direction
        )
        state = scratch.keep(matvec(direction_df))
        step_size = rho / state.agg(F.sum(direction * product)).first()[0]
        updates = {
            "solution": solution + step_size * direction,
            "residual": residual - step_size * product,
        }
        state = state.withColumns(updates).drop("product")
        prev_rho = rho
    raise NoConvergenceError(f"no solution within {max_iterations} steps")
