"""Score rows with missing features, without imputation."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from spinney.operators.ensembles import Ensemble
from spinney.operators.features import validate_features, feature_array
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.tree_arrays import per_row

_RESULT_COLUMN = "_score_range"


def score_with_bounds(model: Ensemble, df: DataFrame) -> DataFrame:
    """Append ``n_missing``, the expected ``score``, and its ``lower_bound`` and ``upper_bound``, without a shuffle.

    Null, NaN and infinite values are treated as missing. At a split on a missing feature, the row follows
    both branches, weighted by their training row counts. The bounds use each tree's minimum and maximum
    reachable leaf values, so they hold for any values of the missing features. The score is a probability
    for forests and a margin for boosted models. For a complete row, all three equal the regular score.
    """
    features = model.feature_names
    validate_features(df, features)
    results = per_row(
        partial(_compute_block_bounds, LeafPaths.of(model)),
        feature_array(features),
        len(features),
    )
    n_missing, score, lower, upper = (get(_RESULT_COLUMN, idx) for idx in range(4))
    output_cols = {
        "n_missing": n_missing.cast("int"),
        "score": score,
        "lower_bound": lower,
        "upper_bound": upper,
    }
    return (
        df.withColumn(_RESULT_COLUMN, results)
        .withColumns(output_cols)
        .drop(_RESULT_COLUMN)
    )


def _compute_block_bounds(paths: LeafPaths, x: np.ndarray) -> np.ndarray:
    is_missing = np.ascontiguousarray(~np.isfinite(x).T)
    expected, lower, upper = sums = np.zeros((3, len(x)))
    for leaves in paths.by_tree(np.where(is_missing.T, np.nan, x)):
        tree_min = np.full(len(x), np.inf)
        tree_max = np.full(len(x), -np.inf)
        for value, conditions in leaves:
            met = np.array([cond.met for cond in conditions.values()], bool).reshape(
                -1, len(x)
            )
            rows = np.flatnonzero(met.all(axis=0))
            weights = [
                np.where(is_missing[feature, rows], cond.share, 1)
                for feature, cond in conditions.items()
            ]
            expected[rows] += value * np.prod(weights, axis=0)
            tree_min[rows], tree_max[rows] = np.minimum(
                tree_min[rows], value
            ), np.maximum(tree_max[rows], value)
        lower += tree_min
        upper += tree_max
    np.clip(expected, lower, upper, out=expected)
    return np.column_stack([is_missing.sum(axis=0), *(sums / paths.divisor)])
