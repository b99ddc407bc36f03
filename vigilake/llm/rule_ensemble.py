"""A sparse rule ensemble for binary classification (RuleFit; Friedman and Popescu, 2008).

Shallow boosted trees generate candidate rules, one per root-to-node path. Lasso logistic regression
selects a sparse subset. The model compiles to a sum of ``CASE WHEN`` terms that runs inside a query.
"""

import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_LEARNING_RATE = 0.1
_NEWTON_STEPS = 25
_COORDINATE_DESCENT_SWEEPS = 20
_TOLERANCE = 1e-3


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics):
        """Evaluate the condition on a mapping of names to arrays, or on a struct column."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are ``intercept`` plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    @property
    def statistics(self) -> list[str]:
        return sorted(
            {condition.statistic for rule in self.weights for condition in rule}
        )

    def probability(self, statistics: Column) -> Column:
        """Compile the model into an expression over a struct of statistics."""
        terms = (
            F.when(_evaluate_rule(rule, statistics), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-_balanced_sum([F.lit(self.intercept), *terms])))

    def __str__(self) -> str:
        ranked = sorted(self.weights.items(), key=lambda entry: -abs(entry[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rules(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    n_trees: int = 30,
    depth: int = 3,
    penalty: float = 0.002,
    seed: int = 0,
) -> RuleEnsemble:
    """Fit rules to 0/1 labels, falling back to the smoothed prior if either class is missing."""
    positives = labels.sum()
    prior = float(np.log((positives + 1) / (len(labels) - positives + 1)))
    if positives in (0, len(labels)):
        return RuleEnsemble(prior, {})

    rng = np.random.default_rng(seed)
    candidate_rules = _boosted_paths(statistics, labels, prior, n_trees, depth, rng)
    # Deduplicate rules that split the rows identically, keeping the shortest.
    rules_by_split: dict[bytes, Rule] = {}
    for rule in sorted(candidate_rules, key=len):
        matches = _evaluate_rule(rule, statistics)
        rules_by_split.setdefault(np.packbits(matches ^ matches[0]).tobytes(), rule)
    rules = list(rules_by_split.values())

    design = np.column_stack(
        [np.ones(len(labels)), *(_evaluate_rule(rule, statistics) for rule in rules)]
    )
    intercept, *weights = lasso_logistic(design, labels, penalty).tolist()
    return RuleEnsemble(intercept, {rule: w for rule, w in zip(rules, weights) if w})


def lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise mean log loss plus an L1 ``penalty`` on all weights but the first (the intercept).

    Each Newton step solves its quadratic model by coordinate descent with soft thresholding.
    """
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probabilities = _sigmoid(design @ weights)
        variances = np.maximum(probabilities * (1 - probabilities), 1e-4)
        # Centre the rule columns to decouple the intercept, which would slow convergence.
        means = variances @ design / variances.sum()
        scaled = (design - means) * np.sqrt(variances)[:, None]
        hessian = scaled.T @ scaled / len(labels) + 1e-9 * np.eye(len(weights))
        residuals = labels - probabilities
        neg_gradient = (residuals @ design - residuals.sum() * means) / len(labels)

        new_weights = weights.copy()
        for _ in range(_COORDINATE_DESCENT_SWEEPS):
            active = np.flatnonzero((new_weights != 0) | (abs(neg_gradient) > penalty))
            for j in sorted(active[active > 0], key=lambda j: -abs(neg_gradient[j])):
                correlation = neg_gradient[j] + hessian[j, j] * new_weights[j]
                thresholded = (
                    np.sign(correlation)
                    * max(abs(correlation) - penalty, 0)
                    / hessian[j, j]
                )
                neg_gradient -= hessian[j] * (thresholded - new_weights[j])
                new_weights[j] = thresholded
        step = new_weights - weights
        step[0] = residuals.sum() / variances.sum() - means @ step

        largest_change = abs(design @ step).max()
        weights += step / max(1, largest_change / 4)
        if largest_change < _TOLERANCE:
            break
    return weights


def _boosted_paths(
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prior: float,
    n_trees: int,
    depth: int,
    rng: np.random.Generator,
) -> Iterator[Rule]:
    """Yield rules from trees fit to residuals, each on a random half of the rows and statistics."""

    def grow_tree(
        path: Rule, node_mask: np.ndarray, remaining_depth: int
    ) -> Iterator[Rule]:
        rows = np.flatnonzero(node_mask & sample_mask)
        split = remaining_depth and _best_split(
            {n: statistics[n][rows] for n in sampled_names}, residuals[rows]
        )
        if not split:
            log_odds[node_mask] += (
                _LEARNING_RATE * residuals[rows].sum() / (variances[rows].sum() + 1)
            )
            return
        for above in (False, True):
            condition = Condition(split[0], above, split[1])
            rule = (
                *(ancestor for ancestor in path if ancestor[:2] != condition[:2]),
                condition,
            )
            yield rule
            yield from grow_tree(
                rule, node_mask & condition.holds(statistics), remaining_depth - 1
            )

    log_odds = np.full(len(labels), prior)
    for _ in range(n_trees):
        probabilities = _sigmoid(log_odds)
        residuals, variances = labels - probabilities, probabilities * (
            1 - probabilities
        )
        sample_mask = rng.random(len(labels)) < 0.5
        sampled_names = rng.permutation(list(statistics))[
            : len(statistics) // 2 + 1
        ].tolist()
        yield from grow_tree((), np.ones(len(labels), bool), depth)


def _best_split(
    statistics: Mapping[str, np.ndarray], residuals: np.ndarray
) -> tuple[str, float] | None:
    """Return the statistic and threshold that most reduce squared error, or None if none does."""
    best, best_gain = None, 1e-12
    n_left = np.arange(1, len(residuals))
    for name, values in statistics.items() if len(n_left) else ():
        order = np.argsort(values, kind="stable")
        values = values[order]
        left_sums = np.cumsum(residuals[order] - residuals.mean())[:-1]
        gains = (
            (values[1:] > values[:-1])
            * left_sums**2
            * len(residuals)
            / (n_left * n_left[::-1])
        )
        if gains[idx := gains.argmax()] > best_gain:
            best = (name, float(values[idx] + values[idx + 1]) / 2)
            best_gain = gains[idx]
    return best


def _evaluate_rule(rule: Rule, statistics):
    return reduce(operator.and_, (condition.holds(statistics) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree, so the expression stays shallow even with many rules."""
    mid = len(terms) // 2
    return _balanced_sum(terms[:mid]) + _balanced_sum(terms[mid:]) if mid else terms[0]


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
