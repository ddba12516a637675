"""Compute pairwise feature interactions using the exact Shapley interaction index.

The index measures how including one feature changes the marginal contribution of the other, averaged over
permutations of the remaining features. For a leaf, in the notation of :mod:`spinney.operators.attribution`,
it is the product of both features' ``met - share`` and the integral over the remaining features.
Each feature's contribution includes half of the pair's interaction.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit, struct, transform, when

from spinney.operators.attribution import compute_leaf_contributions, quadrature
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, fill_missing_keys
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.tree_arrays import iter_feature_blocks, per_row

# Approximate number of interaction values a task holds in memory, regardless of the number of feature pairs.
VALUES_AT_ONCE = 1 << 22

_RESULTS = "_interactions"
_TALLY = "pair long, n_rows long, total double, absolute_total double, largest double"


def strongest_interactions(model: Ensemble, df: DataFrame, n: int = 3) -> DataFrame:
    """Append each row's top ``n`` interactions by absolute value as ``interactions``, without a shuffle.

    Each entry has ``feature_a``, ``feature_b`` (later in the model's feature order) and ``interaction``, which is
    positive if the two raise the score more jointly than separately. Ties are broken by pair order. Pairs
    with zero interaction are omitted, and rows with a null, NaN or infinite feature get null.
    """
    if n < 1:
        raise ValueError("n must be positive")
    features = model.feature_names
    validate_features(df, features)
    n = min(n, len(features) * (len(features) - 1) // 2)
    results = per_row(
        partial(_select_top_interactions, LeafPaths.of(model), n),
        feature_array(features),
        len(features),
    )

    def build_entry(value: Column, idx: Column) -> Column:
        a, b = (
            get(lit(list(features)), get(_RESULTS, idx + offset).cast("int"))
            for offset in (n, 2 * n)
        )
        return struct(
            a.alias("feature_a"), b.alias("feature_b"), value.alias("interaction")
        )

    entries = transform(
        F.filter(F.slice(_RESULTS, 1, n), lambda value: value != 0), build_entry
    )
    results_df = df.withColumn(
        _RESULTS, when(has_valid_features(df, features), results)
    )
    return results_df.withColumn("interactions", entries).drop(_RESULTS)


def interaction_summary(model: Ensemble, df: DataFrame) -> DataFrame:
    """Summarize interactions per feature pair in a single scan, shuffling only partial aggregates.

    ``feature_a`` precedes ``feature_b`` in the model's feature order. ``mean_interaction``,
    ``mean_absolute_interaction`` and ``max_absolute_interaction`` are computed over the ``n_rows`` rows with
    finite features, and are null if there are none. They are exactly 0 for two features that never
    appear on the same root-to-leaf path.
    """
    features = model.feature_names
    validate_features(df, features)
    valid_df = df.filter(has_valid_features(df, features)).select(
        feature_array(features).alias("values")
    )
    n_rows = F.sum("n_rows")
    summary_df = (
        valid_df.mapInArrow(
            partial(_aggregate_partition, LeafPaths.of(model), len(features)), _TALLY
        )
        .groupBy("pair")
        .agg(
            n_rows.alias("n_rows"),
            (F.sum("total") / n_rows).alias("mean_interaction"),
            (F.sum("absolute_total") / n_rows).alias("mean_absolute_interaction"),
            F.max("largest").alias("max_absolute_interaction"),
        )
    )
    indexed_pairs = [(idx, *pair) for idx, pair in enumerate(combinations(features, 2))]
    pairs_df = create_local_df(
        df.sparkSession, indexed_pairs, "pair long, feature_a string, feature_b string"
    )
    return fill_missing_keys(pairs_df, summary_df, zero=["n_rows"]).drop("pair")


def _select_top_interactions(paths: LeafPaths, n: int, x: np.ndarray) -> np.ndarray:
    """Return each row's top ``n`` interaction values, then their ``feature_a`` indexes, then ``feature_b`` indexes."""
    idx_a, idx_b = np.triu_indices(x.shape[1], 1)
    results = []
    for values in _interactions(paths, x):
        top_pairs = np.argsort(-np.abs(values.T), axis=1, kind="stable")[:, :n]
        results.append(
            np.hstack(
                [
                    np.take_along_axis(values.T, top_pairs, axis=1),
                    idx_a[top_pairs],
                    idx_b[top_pairs],
                ]
            )
        )
    return np.concatenate(results)


def _aggregate_partition(
    paths: LeafPaths, n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_feature_blocks(
        (batch["values"] for batch in batches), n_features
    ):
        total = abs_total = abs_max = 0.0
        for values in _interactions(paths, block):
            total = total + values.sum(axis=1)
            np.abs(values, out=values)
            abs_total = abs_total + values.sum(axis=1)
            abs_max = np.maximum(abs_max, values.max(axis=1))
        pair_counts = {
            "pair": np.arange(len(total)),
            "n_rows": np.full(len(total), len(block)),
        }
        yield pa.record_batch(
            pair_counts
            | {"total": total, "absolute_total": abs_total, "largest": abs_max}
        )


def _interactions(paths: LeafPaths, x: np.ndarray) -> Iterator[np.ndarray]:
    """Yield a (pairs, rows) interaction matrix for each chunk of rows, with pairs in ``combinations`` order."""
    idx_a, idx_b = np.triu_indices(x.shape[1], 1)
    pair_idx = np.zeros((x.shape[1], x.shape[1]), int)
    pair_idx[idx_a, idx_b] = pair_idx[idx_b, idx_a] = np.arange(len(idx_a))
    chunk_size = VALUES_AT_ONCE // (len(idx_a) + 1) + 1
    for chunk in np.split(x, range(chunk_size, len(x), chunk_size)):
        values = np.zeros((len(idx_a), len(chunk)))
        for value, conditions in chain.from_iterable(paths.by_tree(chunk)):
            if len(conditions) > 1:
                met = np.array([condition.met for condition in conditions.values()])
                shares = np.array(
                    [condition.share for condition in conditions.values()]
                )
                contribs = compute_leaf_contributions(
                    _pairwise_interaction_values, value / paths.divisor, met, shares
                )
                for pair, contrib in zip(
                    combinations(conditions, 2), contribs, strict=True
                ):
                    values[pair_idx[pair]] += contrib
        yield values


def _pairwise_interaction_values(met: np.ndarray, shares: np.ndarray) -> np.ndarray:
    idx_a, idx_b = np.triu_indices(len(shares), 1)
    deltas = met - shares[:, None]
    integrals = np.zeros((len(idx_a), met.shape[1]))
    for point, weight in quadrature(len(shares) // 2):
        factors = shares[:, None] + point * deltas
        # A factor is 0 only when its delta is also 0, so any nonzero divisor gives the same result.
        slopes = deltas / np.where(factors > 0, factors, 1)
        integrals += weight * factors.prod(axis=0) * slopes[idx_a] * slopes[idx_b]
    return integrals
