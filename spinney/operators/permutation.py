"""Permutation importance: how much worse a model ranks unseen rows once a feature is shuffled among them.

Unlike the importances that training yields, this does not favour features with many values, and it
needs nothing of the model but its scores.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, sequence

from spinney.functions.columns import column
from spinney.functions.rates import auroc_from_pairs
from spinney.operators import curves, scoring
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, spread_over
from spinney.operators.shuffling import permute
from spinney.operators.splits import ROW_KEY, with_row_key

UNSHUFFLED = -1

# A row is scored once for every feature, and a task counts and ranks about this many of those scores.
SCORES_PER_TASK = 2_000_000

_REPORT = "feature string, n_rows bigint, base_auroc double, shuffled_auroc double, importance double, place int"


def permutation_importances(
    model: Ensemble, df: DataFrame, *, seed: int, label: str = "label"
) -> DataFrame:
    """Per ``feature``: ``n_rows``, ``base_auroc``, ``shuffled_auroc``, the ``importance`` lost, and its ``place``.

    Rows count if their label is 0 or 1 and their features are finite. Pairs are counted in whole
    numbers, so a feature that is constant or never split on loses exactly 0. Equal importances are
    placed in the order of the features. Without positive rows every area is 0, and else without
    negative ones 1.
    """
    half_wins = expr(
        "sum(cast(n_negative AS decimal(19, 0)) * (2 * tp - n_positive))"
    ).cast("double")
    positives = F.sum("n_positive")
    negatives = F.sum("n_negative")
    with spread_over(
        df.sparkSession,
        1 + df.count() * (1 + len(model.feature_names)) // SCORES_PER_TASK,
    ):
        counts = curves.threshold_counts(
            score_permuted_features(model, df, seed=seed, label=label), by=["shuffled"]
        )
        found = counts.groupBy("shuffled").agg(
            positives + negatives, auroc_from_pairs(half_wins / 2, positives, negatives)
        )
        results = {
            shuffled: (n_rows, area) for shuffled, n_rows, area in found.collect()
        }

    n_rows, base = results.get(UNSHUFFLED, (0, 0.0))
    areas = {
        name: results[number][1] if results else base
        for number, name in enumerate(model.feature_names)
    }
    ranked = enumerate(sorted(areas, key=lambda name: areas[name] - base), start=1)
    rows = [
        (name, n_rows, base, areas[name], base - areas[name], place)
        for place, name in ranked
    ]
    return create_local_df(df.sparkSession, rows, _REPORT)


def score_permuted_features(
    model: Ensemble, df: DataFrame, *, seed: int, label: str = "label"
) -> DataFrame:
    """``label`` and ``score`` of every row, once as it is and once for each feature number that is ``shuffled``.

    All features use the same permutation, so a row fetches the values of just one other. Its variants
    are then made and scored in one pass, and none of them is shuffled.
    """
    features = model.feature_names
    validate_features(df, features)
    usable = df.filter(column(label).isin(0, 1) & has_valid_features(df, features))
    keys = [ROW_KEY] if ROW_KEY in df.columns else []
    rows = with_row_key(
        usable.select(
            *keys, column(label).alias("label"), feature_array(features).alias("own")
        )
    )
    inputs = tuple(f"feature_{number}" for number in range(len(features)))
    mixed = [
        f"IF(shuffled = {at}, other[{at}], own[{at}]) AS {name}"
        for at, name in enumerate(inputs)
    ]
    variants = (
        permute(rows, col("own"), key=ROW_KEY, seed=seed, out="other")
        .withColumn(
            "shuffled", explode(sequence(lit(UNSHUFFLED), lit(len(features) - 1)))
        )
        .selectExpr(ROW_KEY, "shuffled", "label", *mixed)
    )
    return scoring.with_rounded_score(
        replace(model, feature_names=inputs), variants
    ).drop(*inputs)
