"""A sparse rule ensemble (RuleFit; Friedman and Popescu, 2008).

Gradient-boosted trees generate candidate rules, one for the path to each node. A lasso logistic
regression selects a few of them, which are then evaluated as a native Spark expression.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import add, and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tiffin.errors import NoConvergenceError

_N_BINS = 128
_MIN_LEAF_ROWS = 3
_MIN_GAIN = 0.5
_SHRINKAGE = 0.3
_TOLERANCE = 1e-7
_MAX_STEPS = 1_000


class Condition(NamedTuple):
    feature: str
    is_above: bool
    cut: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        return (
            features[self.feature] > self.cut
            if self.is_above
            else features[self.feature] <= self.cut
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.cut:.4g}"


Rule = tuple[Condition, ...]


def holds(
    rule: Rule, features: Mapping[str, np.ndarray | Column]
) -> np.ndarray | Column:
    """Evaluate whether all of a rule's conditions hold, on either NumPy arrays or Spark columns."""
    return reduce(and_, (condition.holds(features) for condition in rule))


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def probability(self, features: Mapping[str, Column]) -> Column:
        terms = (
            when(holds(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + exp(-reduce(add, terms, lit(self.intercept))))

    def __str__(self) -> str:
        rules = (
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        )
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    penalty: float,
) -> RuleEnsemble:
    """Fit a rule ensemble to labels in [0, 1].

    With no rows the model predicts 0.5, and with a single class it predicts close to that class.
    """
    rules = propose_rules(features, labels, n_trees, depth)
    design = np.column_stack(
        [np.ones(len(labels), bool), *(holds(rule, features) for rule in rules)]
    )
    intercept, *weights = fit_lasso_logistic(design, labels, penalty).tolist()
    sorted_rules = sorted(zip(rules, weights), key=lambda pair: -abs(pair[1]))
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in sorted_rules if weight}
    )


def propose_rules(
    features: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, depth: int
) -> list[Rule]:
    """Extract candidate rules from the paths of boosted trees, each fitted on a random 50% subsample.

    Rules that cover the same rows are deduplicated.
    """
    if not len(labels):
        return []
    split_points = {
        name: _find_split_points(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(split_points[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(0)
    log_odds = np.full(
        len(labels), np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    )

    rules: dict[bytes, Rule] = {}
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        tree = _RegressionTree(split_points, bins, labels - probs, probs * (1 - probs))
        for rule, leaf_value in tree.grow(
            np.flatnonzero(rng.random(len(labels)) < 0.5), (), depth
        ):
            covered = holds(rule, features)
            rules.setdefault(np.packbits(covered).tobytes(), rule)
            log_odds[covered] += _SHRINKAGE * leaf_value
    return list(rules.values())


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the weights that minimize mean log loss plus ``penalty`` times their L1 norm, using proximal Newton steps.

    The first column of the boolean design matrix is the intercept: all true and unpenalized. A
    pseudo-observation with only that column set and label 0.5 keeps the intercept finite for any labels.
    """
    design = np.vstack([design, np.arange(design.shape[1]) == 0])
    labels = np.append(labels, 0.5)
    _, unique_indices, inverse = np.unique(
        np.packbits(design, axis=1), axis=0, return_index=True, return_inverse=True
    )
    unique_rows = design[unique_indices].astype(np.float64)
    row_freqs = np.bincount(inverse) / len(labels)
    positive_freqs = np.bincount(inverse, labels) / len(labels)
    penalties = np.where(np.arange(design.shape[1]) == 0, 0.0, penalty)

    def objective(weights: np.ndarray) -> float:
        log_odds = unique_rows @ weights
        return (
            row_freqs @ np.logaddexp(0, log_odds)
            - positive_freqs @ log_odds
            + penalties @ np.abs(weights)
        )

    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_STEPS):
        probs = _sigmoid(unique_rows @ weights)
        current_loss = objective(weights)
        hessian = (
            unique_rows.T * (row_freqs * np.maximum(probs * (1 - probs), 1e-6))
        ) @ unique_rows
        new_weights = _run_coordinate_descent(
            weights,
            unique_rows.T @ (row_freqs * probs - positive_freqs),
            hessian,
            penalties,
        )
        while objective(new_weights) > current_loss + _TOLERANCE:
            new_weights = (new_weights + weights) / 2
        if objective(new_weights) > current_loss - _TOLERANCE:
            return new_weights
        weights = new_weights
    raise NoConvergenceError(f"the lasso did not settle in {_MAX_STEPS} steps")


@dataclass(frozen=True)
class _RegressionTree:
    """A regression tree fitted to the gradients of the log loss, using binned features."""

    cuts: Mapping[str, np.ndarray]
    bins: Mapping[str, np.ndarray]
    residuals: np.ndarray
    variances: np.ndarray

    def grow(
        self, rows: np.ndarray, path: Rule, depth: int
    ) -> Iterator[tuple[Rule, float]]:
        """Yield the path to every non-root node with its leaf value, or 0 for an internal node."""
        splits = (
            [self._best_split(feature, rows) for feature in self.cuts] if depth else []
        )
        gain, feature, split_bin = max(splits, default=(0.0, "", 0))
        if path:
            yield path, (
                0.0
                if gain > _MIN_GAIN
                else self.residuals[rows].sum() / (self.variances[rows].sum() + 1)
            )
        if gain > _MIN_GAIN:
            for is_above in (False, True):
                condition = Condition(
                    feature, is_above, float(self.cuts[feature][split_bin])
                )
                simplified_path = [
                    ancestor for ancestor in path if ancestor[:2] != condition[:2]
                ]
                child_rows = rows[(self.bins[feature][rows] > split_bin) == is_above]
                yield from self.grow(
                    child_rows, (*simplified_path, condition), depth - 1
                )

    def _best_split(self, feature: str, rows: np.ndarray) -> tuple[float, str, int]:
        bins = self.bins[feature][rows]
        left_counts, residuals, variances = (
            np.bincount(bins, weights, minlength=1).cumsum()
            for weights in (None, self.residuals[rows], self.variances[rows])
        )
        scores = residuals**2 / (variances + 1) + (residuals[-1] - residuals) ** 2 / (
            variances[-1] - variances + 1
        )
        gains = (scores - scores[-1]) * (
            np.minimum(left_counts, len(rows) - left_counts) >= _MIN_LEAF_ROWS
        )
        best_bins = np.flatnonzero(gains == gains.max())
        return float(gains.max()), feature, int(best_bins[len(best_bins) // 2])


def _find_split_points(values: np.ndarray) -> np.ndarray:
    """Return split points near evenly spaced quantiles, each midway between two adjacent distinct values."""
    unique_values = np.unique(values)
    lower_indices = np.unique(
        np.searchsorted(
            unique_values,
            np.quantile(values, np.linspace(0, 1, _N_BINS), method="lower"),
        )
    )[:-1]
    return (unique_values[lower_indices] + unique_values[lower_indices + 1]) / 2


def _run_coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: Sequence[float],
) -> np.ndarray:
    """Minimize an L1-penalized quadratic approximation of the loss, one weight at a time."""
    weights = initial_weights.copy()
    gradient = gradient.copy()
    for _ in range(_MAX_STEPS):
        max_gain = 0.0
        for j in np.flatnonzero(
            (weights != 0) | (np.abs(gradient) > penalties)
        ).tolist():
            rho = hessian[j, j] * weights[j] - gradient[j]
            delta = (
                np.sign(rho) * max(abs(rho) - penalties[j], 0.0) / hessian[j, j]
                - weights[j]
            )
            weights[j] += delta
            gradient += delta * hessian[j]
            max_gain = max(max_gain, hessian[j, j] * delta**2)
        if max_gain < _TOLERANCE / 1000:
            break
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
