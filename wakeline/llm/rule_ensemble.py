"""Sparse rule ensembles (Friedman and Popescu, "Predictive learning via rule ensembles", 2008).

Shallow boosted trees generate candidate rules: the path to each node is a conjunction of thresholds on statistics.
Lasso logistic regression selects a sparse subset. The fitted model is a human-readable Spark column expression.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.3
_MIN_ROWS_PER_LEAF = 2
_MAX_NEWTON_STEPS = 40
_SWEEPS_PER_STEP = 15
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    statistic: str
    is_above: bool
    bound: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.bound:.4g}"

    def holds[Values: (np.ndarray, Column)](self, values: Values) -> Values:
        return values > self.bound if self.is_above else values <= self.bound


Rule = tuple[Condition, ...]


def _evaluate_rule[Values: (np.ndarray, Column)](
    rule: Rule, statistics: Mapping[str, Values] | Column
) -> Values:
    return reduce(
        and_, (condition.holds(statistics[condition.statistic]) for condition in rule)
    )


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log odds for label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        ]
        return "\n".join([f"{self.intercept:+.3f}", *lines])

    def probability(self, statistics: Column) -> Column:
        """Return the probability of label 1, given a struct column with one field per statistic."""
        terms = [
            when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_rule_ensemble(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleEnsemble:
    """Fit an ensemble to 0/1 labels. Single-class input yields no rules, and empty input always predicts 0.5."""
    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(_iter_tree_paths(statistics, labels, n_trees, depth), key=len):
        matches = _evaluate_rule(rule, statistics)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())

    data = np.column_stack(
        [
            labels == 1,
            np.ones(len(labels), bool),
            *[_evaluate_rule(rule, statistics) for rule in rules],
        ]
    )
    # Add one pseudo-observation per label, matching no rules, to keep the intercept finite.
    prior = np.zeros((2, data.shape[1]), bool)
    prior[0, 0] = prior[:, 1] = True
    packed, counts = np.unique(
        np.packbits(np.vstack((data, prior)), axis=1), axis=0, return_counts=True
    )
    data = np.unpackbits(packed, axis=1, count=data.shape[1]).astype(float)
    intercept, *weights = fit_lasso_logistic(
        data[:, 1:], data[:, 0], counts / counts.sum(), penalty
    ).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _iter_tree_paths(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, n_trees: int, depth: int
) -> Iterator[Rule]:
    """Yield the path to each node of gradient-boosted trees. Each tree samples half the features for rule diversity."""
    rng = np.random.default_rng(0)
    log_odds = np.zeros(len(labels))
    for _ in range(n_trees):
        probs = _sigmoid(log_odds)
        residuals, hessians = labels - probs, probs * (1 - probs)
        feature_names = rng.permutation(sorted(statistics))[
            : (len(statistics) + 1) // 2
        ].tolist()
        stack = [((), np.arange(len(labels)))]
        while stack:
            path, rows = stack.pop()
            splits = [
                (
                    *_find_best_split(
                        statistics[name][rows], residuals[rows], hessians[rows]
                    ),
                    name,
                )
                for name in (feature_names if len(path) < depth else ())
            ]
            gain, threshold, name = max(splits, default=(0.0, 0.0, ""))
            if gain <= 0:
                log_odds[rows] += (
                    _LEARNING_RATE * residuals[rows].sum() / (1 + hessians[rows].sum())
                )
                continue
            for condition in (
                Condition(name, False, threshold),
                Condition(name, True, threshold),
            ):
                stack.append(
                    ((*path, condition), rows[condition.holds(statistics[name][rows])])
                )
                yield (*path, condition)


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[float, float]:
    """Return the gain and threshold of the best split. The threshold is the midpoint of two adjacent values."""
    order = np.argsort(values, kind="stable")
    values = values[order]
    cum_res = np.cumsum(residuals[order])
    cum_hess = np.cumsum(hessians[order])
    idx = np.flatnonzero(values[:-1] < values[1:])
    idx = idx[
        (idx + 1 >= _MIN_ROWS_PER_LEAF) & (idx + _MIN_ROWS_PER_LEAF < len(values))
    ]
    if not len(idx):
        return 0.0, 0.0
    gains = cum_res[idx] ** 2 / (1 + cum_hess[idx]) + (
        cum_res[-1] - cum_res[idx]
    ) ** 2 / (1 + cum_hess[-1] - cum_hess[idx])
    best_idx = idx[gains.argmax()]
    return float(gains.max() - cum_res[-1] ** 2 / (1 + cum_hess[-1])), float(
        values[best_idx : best_idx + 2].mean()
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, row_weights: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the logistic loss, weighted by ``row_weights``, with an L1 ``penalty`` on all but the first weight.

    Each Newton step is solved by coordinate descent (Friedman, Hastie and Tibshirani, 2010).
    """
    weights = np.zeros(design.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probs = _sigmoid(design @ weights)
        prev_weights = weights.copy()
        gradient = design.T @ (row_weights * (probs - labels))
        hessian = (
            design.T * (row_weights * np.maximum(probs * (1 - probs), 1e-3))
        ) @ design
        for index in list(range(len(weights))) * _SWEEPS_PER_STEP:
            rho = hessian[index, index] * weights[index] - gradient[index]
            l1_penalty = penalty if index else 0.0
            weight = (rho - min(max(rho, -l1_penalty), l1_penalty)) / hessian[
                index, index
            ]
            if weight != weights[index]:
                gradient += hessian[index] * (weight - weights[index])
                weights[index] = weight
        if np.abs(weights - prev_weights).max() < _TOLERANCE:
            break
    return weights
