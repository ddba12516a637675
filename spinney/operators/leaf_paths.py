"""Evaluate every root-to-leaf path of a model against a block of rows, for what-if analysis of features.

The splits on a path reduce to one condition per feature. Shapley values, partial dependence and
scores with missing values are all derived from which rows satisfy each condition.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql.functions import col

from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.scoring import leaf_output
from spinney.operators.tree_arrays import TreeArrays, TreeSource
from spinney.operators.tree_sums import distribute_trees


class Condition(NamedTuple):
    """The constraint that a root-to-leaf path places on one feature: ``low < value <= high``.

    ``met`` is a mask of the rows that satisfy it; NaN satisfies every condition. ``share`` is the
    probability of passing the feature's splits when each child is weighted by its training row count.
    """

    met: np.ndarray | bool = True
    share: float = 1.0
    low: float = -math.inf
    high: float = math.inf


@dataclass(frozen=True)
class LeafPaths:
    """An executor-side model whose score (probability or margin) is the sum of leaf values divided by ``divisor``."""

    trees: TreeSource
    divisor: int

    @classmethod
    def of(cls, model: Ensemble) -> "LeafPaths":
        trees = distribute_trees(model, [leaf_output(model), col("n_rows")])
        return cls(trees, model.n_trees if model.kind == FOREST else 1)

    def by_tree(
        self, x: np.ndarray
    ) -> Iterator[Iterator[tuple[float, dict[int, Condition]]]]:
        """Yield one iterator per tree of (leaf value, conditions by feature index), evaluated on the rows of ``x``."""
        columns = np.ascontiguousarray(x.T)
        for trees in self.trees():
            for root in trees.roots:
                yield _leaves(trees, root, columns)

    def thresholds(self, n_features: int) -> list[np.ndarray]:
        """Return the distinct split thresholds of each feature in ascending order."""
        by_feature = [np.zeros(0)] * n_features
        for trees in self.trees():
            is_split = trees.children[:, 0] != np.arange(len(trees.children))
            feature, threshold = trees.feature[is_split], trees.threshold[is_split]
            by_feature = [
                np.union1d(seen, threshold[feature == idx])
                for idx, seen in enumerate(by_feature)
            ]
        return by_feature


def _leaves(
    trees: TreeArrays, root: int, columns: np.ndarray
) -> Iterator[tuple[float, dict[int, Condition]]]:
    node_values, n_rows = trees.values.T
    stack: list[tuple[int, dict[int, Condition]]] = [(root, {})]
    while stack:
        node, conditions = stack.pop()
        left, right = trees.children[node]
        if left == node:
            yield node_values[node], conditions
            continue
        feature = int(trees.feature[node])
        threshold = trees.threshold[node]
        met, share, low, high = conditions.get(feature, Condition())
        n_total = n_rows[left] + n_rows[right]
        left_prob, right_prob = (
            (n_rows[left] / n_total, n_rows[right] / n_total) if n_total else (0.5, 0.5)
        )
        left_cond = Condition(
            met & ~(columns[feature] > threshold),
            share * left_prob,
            low,
            min(high, threshold),
        )
        right_cond = Condition(
            met & ~(columns[feature] <= threshold),
            share * right_prob,
            max(low, threshold),
            high,
        )
        stack += [
            (left, conditions | {feature: left_cond}),
            (right, conditions | {feature: right_cond}),
        ]
