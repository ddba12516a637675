"""Partial dependence: the mean score as one feature varies while the others keep their observed values.

A model is constant between adjacent split thresholds of a feature, so one value per interval gives the
exact curve. Rows are not rescored for each interval. As a feature varies, a row reaches every leaf
whose *other* conditions it satisfies, over the range allowed by the leaf's condition on that feature.
Each task therefore counts those rows per leaf and adds the leaf's contribution to that range of intervals.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, get, lag, lit, row_number

from spinney.functions.columns import safe_divide
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, union_all, fill_missing_keys
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.tree_arrays import iter_feature_blocks

_PARTIAL_SUMS_SCHEMA = (
    "feature_no long, interval_no long, total double, n_rows long, n_positive long"
)


def partial_dependence(
    model: Ensemble, df: DataFrame, *, label: str = "label"
) -> DataFrame:
    """Return one row per ``feature`` and threshold interval, using a single scan that shuffles only partial sums.

    ``interval_no`` is 0-based. ``lower_bound`` is exclusive and ``upper_bound`` inclusive; an unbounded
    end is null, so an unused feature has one interval with null bounds. ``mean_score`` is the mean
    probability (mean margin for a boosted model) over all rows with the feature set to a value in the
    interval, or null for empty input. ``n_rows`` counts rows whose observed value is in the interval, and
    ``n_positive`` those among them with label 1. Rows with a null, NaN or infinite feature are excluded.
    """
    features = model.feature_names
    validate_features(df, features)
    values_df = df.filter(has_valid_features(df, features)).select(
        feature_array([*features, label])
    )
    sums = (
        values_df.toDF("values")
        .mapInArrow(
            partial(_aggregate_partition, LeafPaths.of(model), len(features)),
            _PARTIAL_SUMS_SCHEMA,
        )
        .groupBy("feature_no", "interval_no")
        .agg(*[F.sum(name).alias(name) for name in ("total", "n_rows", "n_positive")])
    )
    return fill_missing_keys(
        _build_intervals(model), sums, zero=["n_rows", "n_positive"]
    ).select(
        get(lit(list(features)), "feature_no").alias("feature"),
        "interval_no",
        "lower_bound",
        "upper_bound",
        safe_divide(
            col("total"), F.sum("n_rows").over(Window.partitionBy("feature_no"))
        ).alias("mean_score"),
        "n_rows",
        "n_positive",
    )


def _build_intervals(model: Ensemble) -> DataFrame:
    bounded_df = model.nodes.filter(col("left_no") >= 0).select(
        "feature_no", col("threshold").alias("upper_bound")
    )
    unbounded_df = create_local_df(
        model.nodes.sparkSession, zip(range(len(model.feature_names))), "feature_no int"
    )
    window = Window.partitionBy("feature_no").orderBy(asc_nulls_last("upper_bound"))
    return union_all([bounded_df.distinct(), unbounded_df]).withColumns(
        {
            "interval_no": row_number().over(window) - 1,
            "lower_bound": lag("upper_bound").over(window),
        }
    )


def _aggregate_partition(
    paths: LeafPaths, n_features: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial sums per interval. Each input row is an array of features followed by the label."""
    thresholds = paths.thresholds(n_features)
    totals = [np.zeros(len(edges) + 1) for edges in thresholds]
    counts = [np.zeros((len(edges) + 1, 2), np.int64) for edges in thresholds]
    for block in iter_feature_blocks(
        (batch["values"] for batch in batches), n_features + 1
    ):
        _accumulate_scores(paths, block, thresholds, totals)
        for feature, edges in enumerate(thresholds):
            flat_indices = 2 * np.searchsorted(edges, block[:, feature]) + (
                block[:, -1] == 1
            )
            counts[feature] += np.bincount(
                flat_indices, minlength=counts[feature].size
            ).reshape(-1, 2)
    for feature, (total, count) in enumerate(zip(totals, counts, strict=True)):
        keys = {
            "feature_no": np.full(len(total), feature),
            "interval_no": np.arange(len(total)),
        }
        sums = {
            "total": total / paths.divisor,
            "n_rows": count.sum(axis=1),
            "n_positive": count[:, 1],
        }
        yield pa.record_batch(keys | sums)


def _accumulate_scores(
    paths: LeafPaths,
    block: np.ndarray,
    thresholds: list[np.ndarray],
    totals: list[np.ndarray],
) -> None:
    constant_offsets = np.zeros(len(totals))
    for leaf_value, conditions in chain.from_iterable(paths.by_tree(block)):
        n_unmet = sum(
            (~condition.met for condition in conditions.values()),
            np.zeros(len(block), np.uint16),
        )
        n_leaf_rows = np.full(len(totals), np.count_nonzero(n_unmet == 0))
        n_leaf_rows[list(conditions)] = 0
        constant_offsets += leaf_value * n_leaf_rows
        for feature, (met, _, low, high) in conditions.items():
            first = np.searchsorted(thresholds[feature], low, "right")
            last = np.searchsorted(thresholds[feature], high)
            totals[feature][first : last + 1] += leaf_value * np.count_nonzero(
                n_unmet == ~met
            )
    for total, offset in zip(totals, constant_offsets, strict=True):
        total += offset
