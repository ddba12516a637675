"""Ordered threshold rules, learned by sequential covering (Cohen, "Fast Effective Rule Induction", 1995)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]


@dataclass(frozen=True)
class Condition:
    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    conditions: tuple[Condition, ...]

    def holds(self, statistics: Statistics) -> np.ndarray | Column:
        return reduce(
            lambda acc, x: acc & x,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


def first_matching_rule(
    rules: Sequence[Rule], statistics: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    if not rules:
        return lit(None).cast("string")
    return reduce(
        lambda acc, rule: acc.when(rule.holds(statistics), str(rule)), rules, F
    )


def learn_rules(
    statistics: Mapping[str, np.ndarray],
    target: np.ndarray,
    *,
    min_rows: int = 3,
    min_precision: float = 0.8,
) -> tuple[Rule, ...]:
    """Learn rules that match the rows where ``target`` is true. Rows must be in random order.

    Each rule is grown on two thirds of the rows not yet covered, and pruned on the other third. Learning
    stops at the first rule with fewer than ``min_rows`` true positives or precision below ``min_precision``.
    """
    rules = []
    remaining = np.ones(len(target), bool)
    while (remaining & target).sum() >= max(min_rows, 1):
        prune_mask = np.zeros(len(target), bool)
        for class_mask in (target, ~target):
            prune_mask[np.flatnonzero(remaining & class_mask)[2::3]] = True
        conditions = _grow_rule(statistics, target, remaining & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, statistics, target, prune_mask)
        covered = remaining & rule.holds(statistics)
        if target[covered].sum() < min_rows or target[covered].mean() < min_precision:
            break
        rules.append(rule)
        remaining &= ~covered
    return tuple(rules)


def _grow_rule(
    statistics: Mapping[str, np.ndarray], target: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negative rows are covered or no condition has positive gain."""
    conditions = []
    while not target[covered].all():
        gain, _, condition = max(
            (
                _find_best_split(name, values[covered], target[covered], above)
                for name, values in statistics.items()
                for above in (True, False)
            ),
            key=lambda split: split[:2],
        )
        if gain <= 1e-9:
            break
        conditions.append(condition)
        covered = covered & condition.holds(statistics)
    return conditions


def _find_best_split(
    name: str, values: np.ndarray, target: np.ndarray, above: bool
) -> tuple[float, float, Condition | None]:
    """Return the FOIL gain, relative gap (a tiebreaker) and condition of the best split on one statistic."""
    order = np.argsort(-values if above else values, kind="stable")
    sorted_values = values[order]
    true_positives = np.cumsum(target[order])
    splits = np.flatnonzero(
        (sorted_values[:-1] != sorted_values[1:]) & (true_positives[:-1] > 0)
    )
    if not len(splits):
        return 0.0, 0.0, None
    gains = true_positives[splits] * np.log2(
        true_positives[splits] / (splits + 1) / target.mean()
    )
    best_split = splits[np.argmax(gains)]
    last_covered = sorted_values[best_split]
    first_uncovered = sorted_values[best_split + 1]
    return (
        gains.max(),
        abs(last_covered - first_uncovered) / np.ptp(values),
        Condition(name, above, float(last_covered + first_uncovered) / 2),
    )


def _prune_rule(
    conditions: list[Condition],
    statistics: Mapping[str, np.ndarray],
    target: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the shortest prefix of ``conditions`` that maximizes true minus false positives on the pruning set."""

    def score_rule(rule: Rule) -> int:
        covered_labels = target[prune_mask & rule.holds(statistics)]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
