"""Out-of-bag evaluation: score each row with the trees not trained on it, so no holdout set is needed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    col,
    lit,
    size,
    when,
    zip_with,
)

from spinney.functions.columns import safe_divide
from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.many_forests import bootstrap_draws, grow_forests
from spinney.operators.training import ForestParams
from spinney.operators.tree_sums import sum_over_trees

_LEAVES, _UNSEEN = "_leaves", "_unseen"


def train_with_out_of_bag_scores(
    df: DataFrame,
    features: Sequence[str],
    params: ForestParams,
    *,
    seed: int,
    class_labels: Sequence[object] = (0, 1)
) -> tuple[Ensemble, DataFrame]:
    """Train a forest on all of ``df`` and return it with the scored rows.

    ``df`` must have a ``ROW_KEY`` and a 0/1 ``label``. ``probability`` is the mean over all trees.
    ``n_trees_out`` counts the trees for which the row is out-of-bag (about 37% of them), and
    ``oob_probability`` is the mean over those trees, or null if there are none.
    """
    if df.isEmpty():
        raise ValueError("there are no rows to train on")
    nodes = grow_forests(df, lit(FOREST), features, params, seed=seed).drop(
        "model_name"
    )
    forest = Ensemble.from_nodes(FOREST, features, class_labels, nodes)
    tree_scores = sum_over_trees(
        df, forest, {_LEAVES: col("node_value")}, range(1, forest.n_trees + 1)
    )
    oob_scores = zip_with(
        _LEAVES,
        bootstrap_draws(params, seed),
        lambda leaf, n_draws: when(n_draws == 0, leaf),
    )
    output_cols = {
        "probability": _array_mean(_LEAVES),
        "n_trees_out": size(_UNSEEN),
        "oob_probability": _array_mean(_UNSEEN),
    }
    return forest, tree_scores.withColumn(
        _UNSEEN, array_compact(oob_scores)
    ).withColumns(output_cols).drop(_LEAVES, _UNSEEN)


def _array_mean(array_col: str) -> Column:
    return safe_divide(
        aggregate(array_col, lit(0.0), lambda acc, x: acc + x), size(array_col)
    )
