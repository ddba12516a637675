"""Single-feature counterfactuals and local effects from individual conditional expectation (ICE) curves.

A model is constant between adjacent split thresholds of a feature, so a row's ICE curve has one score per
interval. A single pass over the leaves computes the curves for all features. The curves stay inside the task,
which emits only the changes that flip each row's prediction, or aggregates per threshold.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    get,
    isnan,
    isnotnull,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from spinney.functions.columns import safe_divide
from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import fill_missing_keys
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.scoring import SCORE_DECIMALS
from spinney.operators.tree_arrays import iter_feature_blocks, per_row

# Approximate number of scores, one per row and interval, that a task holds in memory at a time.
MAX_CURVE_POINTS = 1 << 21

# The leaves are rescanned for every chunk of curves, so buffering more rows would only delay the output.
ROWS_PER_BLOCK = 8192

_RESULTS = "_nearest_turns"


def counterfactuals(
    model: Ensemble, df: DataFrame, cutoff: float | None = None
) -> DataFrame:
    """Append the ``score`` and the single-feature ``changes`` that flip the prediction, without a shuffle.

    The prediction is positive if the score (a forest's probability or a boosted model's margin) exceeds
    ``cutoff``, which defaults to the model's decision threshold. Each feature that can flip it has one entry
    for the smallest such change: ``feature`` must move from ``value`` to ``at_most`` or ``above`` (the
    ``direction``) the ``bound``, and ``new_score`` is the score just across that bound. A larger change may flip
    the prediction back. Ties resolve to the decrease. Rows with a null, NaN or infinite feature get nulls.
    """
    features = model.feature_names
    n_features = len(model.feature_names)
    validate_features(df, features)
    find_flips = partial(
        _nearest_turns,
        LeafPaths.of(model),
        _get_decision_threshold(model) if cutoff is None else cutoff,
    )

    def build_change_struct(name: Column, index: Column) -> Column:
        value, bound, new_score = (
            get(_RESULTS, 1 + field_index * n_features + index)
            for field_index in range(3)
        )
        direction = when(bound < value, "at_most").otherwise("above")
        fields = {
            "feature": name,
            "value": value,
            "direction": direction,
            "bound": bound,
            "new_score": new_score,
        }
        return when(
            ~isnan(bound), struct(*[field.alias(key) for key, field in fields.items()])
        )

    is_valid = has_valid_features(df, features)
    nearest_flips = per_row(
        find_flips,
        feature_array(features),
        n_features,
        1 + 3 * n_features,
        ROWS_PER_BLOCK,
    )
    changes = when(
        isnotnull(_RESULTS),
        array_compact(transform(lit(list(features)), build_change_struct)),
    )
    return (
        df.withColumn(_RESULTS, when(is_valid, nearest_flips))
        .withColumns({"score": get(_RESULTS, 0), "changes": changes})
        .drop(_RESULTS)
    )


def local_effects(model: Ensemble, df: DataFrame) -> DataFrame:
    """Compute accumulated local effects (Apley and Zhu, 2020), one row per ``feature`` and split ``threshold``.

    ``local_effect`` is the mean score change across the threshold, over the ``n_rows`` rows whose value falls in
    either adjacent interval, or null if there are none. ``accumulated_effect`` is its cumulative sum.
    Unlike partial dependence, this only perturbs values locally, so it remains valid for correlated features.
    Rows with a null, NaN or infinite feature are excluded. It takes one scan and shuffles only partial aggregates.
    """
    features = model.feature_names
    validate_features(df, features)
    features_df = df.filter(has_valid_features(df, features)).select(
        feature_array(features).alias("values")
    )
    aggregate_partition = partial(
        _aggregate_local_effects, LeafPaths.of(model), len(features)
    )
    totals_df = (
        features_df.mapInArrow(
            aggregate_partition,
            "feature_no long, threshold double, n_rows long, total double",
        )
        .groupBy("feature_no", "threshold")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("total").alias("total"))
    )
    splits_df = (
        model.nodes.filter(col("left_no") >= 0)
        .select("feature_no", "threshold")
        .distinct()
    )
    local_effect = safe_divide(col("total"), col("n_rows"))
    feature_window = Window.partitionBy("feature_no").orderBy("threshold")
    return fill_missing_keys(splits_df, totals_df, zero=["n_rows"]).select(
        get(lit(list(features)), "feature_no").alias("feature"),
        "threshold",
        "n_rows",
        local_effect.alias("local_effect"),
        F.sum(zeroifnull(local_effect))
        .over(feature_window)
        .alias("accumulated_effect"),
    )


def _get_decision_threshold(model: Ensemble) -> float:
    probability = (
        model.thresholds[model.positive_class] / sum(model.thresholds)
        if model.thresholds
        else 0.5
    )
    with np.errstate(divide="ignore"):
        return (
            probability
            if model.kind == FOREST
            else float(np.arctanh(2 * probability - 1))
        )


def _split_into_chunks(x: np.ndarray, thresholds: list[np.ndarray]) -> list[np.ndarray]:
    chunk_size = max(
        1, MAX_CURVE_POINTS // sum(len(splits) + 1 for splits in thresholds)
    )
    return [x[start : start + chunk_size] for start in range(0, len(x), chunk_size)]


def _compute_ice_curves(
    paths: LeafPaths, x: np.ndarray, thresholds: list[np.ndarray]
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the rows' original scores and, for each feature, their ICE curves with shape (intervals, rows)."""
    scores = np.zeros(len(x))
    dependent_sums = np.zeros(x.shape[::-1])
    curves = [np.zeros((len(splits) + 1, len(x))) for splits in thresholds]
    for leaf_value, conditions in chain.from_iterable(paths.by_tree(x)):
        n_unmet = sum(
            (~condition.met for condition in conditions.values()),
            np.zeros(len(x), np.uint16),
        )
        candidate_rows = np.flatnonzero(n_unmet <= 1)
        reaches_leaf = n_unmet[candidate_rows] == 0
        scores[candidate_rows[reaches_leaf]] += leaf_value
        for feature, (met, _, low, high) in conditions.items():
            first = np.searchsorted(thresholds[feature], low, "right")
            last = np.searchsorted(thresholds[feature], high)
            curves[feature][
                first : last + 1, candidate_rows[reaches_leaf | ~met[candidate_rows]]
            ] += leaf_value
            dependent_sums[feature, candidate_rows[reaches_leaf]] += leaf_value
    # Leaves whose path does not split on a feature contribute regardless of its value.
    for curve, dependent_sum in zip(curves, dependent_sums, strict=True):
        curve += scores - dependent_sum
        curve /= paths.divisor
    return scores / paths.divisor, curves


def _nearest_turns(paths: LeafPaths, cutoff: float, block: np.ndarray) -> np.ndarray:
    """Return each row's score, values, nearest flipping bound per feature (or NaN) and scores across those bounds."""
    thresholds = paths.thresholds(block.shape[1])
    results = np.full((len(block), 1 + 3 * block.shape[1]), np.nan)
    for chunk, chunk_results in zip(
        _split_into_chunks(block, thresholds),
        _split_into_chunks(results, thresholds),
        strict=True,
    ):
        x = np.where(np.isfinite(chunk), chunk, 0)
        scores, curves = _compute_ice_curves(paths, x, thresholds)
        is_positive = scores.round(SCORE_DECIMALS) > cutoff
        values, bounds, new_scores = np.hsplit(chunk_results[:, 1:], 3)
        chunk_results[:, 0], values[:] = scores, x
        for feature in np.flatnonzero(list(map(len, thresholds))):
            splits = thresholds[feature]
            curve = curves[feature]
            is_below = splits[:, None] < x[:, feature]
            candidate_scores = np.where(is_below, curve[:-1], curve[1:])
            flips = (candidate_scores.round(SCORE_DECIMALS) > cutoff) != is_positive
            lower = len(splits) - 1 - (flips & is_below)[::-1].argmax(axis=0)
            upper = (flips & ~is_below).argmax(axis=0)
            upper_is_nearer = (flips & ~is_below).any(axis=0) & (
                splits[upper] - x[:, feature] < x[:, feature] - splits[lower]
            )
            rows = np.flatnonzero(flips.any(axis=0))
            nearest = np.where(
                (flips & is_below).any(axis=0) & ~upper_is_nearer, lower, upper
            )[rows]
            bounds[rows, feature], new_scores[rows, feature] = (
                splits[nearest],
                candidate_scores[nearest, rows],
            )
    return results


def _aggregate_local_effects(
    paths: LeafPaths, n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """For each threshold, count a partition's rows in the adjacent intervals and sum their score changes across it."""
    thresholds = paths.thresholds(n_features)
    counts, totals = (
        [np.zeros(len(splits), dtype) for splits in thresholds]
        for dtype in (np.int64, float)
    )
    for block in iter_feature_blocks(
        (batch["values"] for batch in batches), n_features
    ):
        for x in _split_into_chunks(block, thresholds):
            for feature, curve in enumerate(
                _compute_ice_curves(paths, x, thresholds)[1]
            ):
                bin_edges = np.concatenate([[-np.inf], thresholds[feature], [np.inf]])[
                    :, None
                ]
                is_adjacent = (bin_edges[:-2] < x[:, feature]) & (
                    x[:, feature] <= bin_edges[2:]
                )
                counts[feature] += is_adjacent.sum(axis=1)
                totals[feature] += np.diff(curve, axis=0).sum(axis=1, where=is_adjacent)
    for feature, (splits, count, total) in enumerate(
        zip(thresholds, counts, totals, strict=True)
    ):
        key_cols = {"feature_no": np.full(len(splits), feature), "threshold": splits}
        yield pa.record_batch(key_cols | {"n_rows": count, "total": total})
