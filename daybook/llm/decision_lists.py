"""Learn an ordered list of threshold rules by sequential covering (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np

from daybook.functions.sql import Sql, literal

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: ``>`` if ``above`` is set, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, examples: Examples) -> np.ndarray:
        return (examples[self.statistic] > self.threshold) == self.above

    def sql(self) -> Sql:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold!r}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions that predicts the target class.

    ``right`` and ``wrong`` count its true and false positives among the examples that no earlier rule covers.
    """

    conditions: tuple[Condition, ...]
    right: int
    wrong: int

    def sql(self) -> Sql:
        return " AND ".join(condition.sql() for condition in self.conditions)


@dataclass(frozen=True)
class DecisionList:
    """Rules in evaluation order. A row that matches no rule is classified as negative."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> Sql:
        """Build a CASE expression that returns the SQL text of the first matching rule, or null."""
        branches = " ".join(
            f"WHEN {rule.sql()} THEN {literal(rule.sql())}" for rule in self.rules
        )
        return f"CASE {branches} END" if branches else "CAST(NULL AS string)"


def _simplest_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    candidates = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in candidates
            if abs(value - midpoint) <= (high - low) / 4 and value < high
        ),
        low,
    )


def _find_best_splits(
    examples: Examples, target: np.ndarray, indices: np.ndarray
) -> Iterator[tuple[float, float, Condition]]:
    """Yield (information gain, margin, condition) for the best split of ``indices`` per feature and direction."""
    n_positives = np.count_nonzero(target[indices])
    for feature, values in examples.items():
        order = indices[np.argsort(values[indices])]
        sorted_values = values[order]
        splits = np.flatnonzero(sorted_values[1:] > sorted_values[:-1])
        if not len(splits):
            continue
        positives_below = np.cumsum(target[order])[splits]
        for above, true_positives, n_covered in (
            (True, n_positives - positives_below, len(indices) - splits - 1),
            (False, positives_below, splits + 1),
        ):
            gains = true_positives * (
                np.log2(np.maximum(true_positives, 1) / n_covered)
                - np.log2(n_positives / len(indices))
            )
            best_split = splits[gains.argmax()]
            low, high = sorted_values[best_split : best_split + 2].tolist()
            yield gains.max(), (high - low) / sorted_values.std(), Condition(
                feature, above, _simplest_threshold(low, high)
            )


def _grow_rule(
    examples: Examples, target: np.ndarray, indices: np.ndarray
) -> list[Condition]:
    """Greedily add conditions until the rule covers only the target class or no split has positive gain."""
    conditions = []
    while target[indices].any() and not target[indices].all():
        gain, _, condition = max(
            _find_best_splits(examples, target, indices),
            key=lambda split: split[:2],
            default=(0, 0, None),
        )
        if gain <= 0:
            break
        conditions.append(condition)
        indices = indices[condition.holds(examples)[indices]]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    examples: Examples,
    target: np.ndarray,
    indices: np.ndarray,
) -> list[Condition]:
    """Return the shortest prefix of a rule that maximizes smoothed precision on the held-out ``indices``."""
    scores = []
    for condition in conditions:
        indices = indices[condition.holds(examples)[indices]]
        scores.append((np.count_nonzero(target[indices]) + 1) / (len(indices) + 2))
    return conditions[: int(np.argmax(scores)) + 1]


def learn_decision_list(
    examples: Examples,
    target: np.ndarray,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> DecisionList:
    """Learn rules that predict where ``target`` is true. ``examples`` holds one array per feature.

    Each rule is grown on two thirds of the examples that no earlier rule covers, and pruned on the other
    third. Training stops at the first rule with fewer than ``min_support`` true positives or with precision
    below ``min_precision``. The list is empty unless both classes are present.
    """
    rules: list[Rule] = []
    remaining = np.argsort(target, kind="stable")
    while unpruned := _grow_rule(examples, target, np.delete(remaining, np.s_[2::3])):
        conditions = _prune_rule(unpruned, examples, target, remaining[2::3])
        is_covered = np.logical_and.reduce(
            [condition.holds(examples)[remaining] for condition in conditions]
        )
        true_positives = int(target[remaining[is_covered]].sum())
        n_covered = int(is_covered.sum())
        if true_positives < max(min_support, min_precision * n_covered):
            break
        rules.append(
            Rule(tuple(conditions), true_positives, n_covered - true_positives)
        )
        remaining = remaining[~is_covered]
    return DecisionList(tuple(rules))
