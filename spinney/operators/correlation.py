"""Pearson and Spearman correlations for all feature pairs, using exact ranks.

Ranks are computed per distinct value, not per row. A feature's most frequent values (all of them, for a
low-cardinality feature) are resolved from an in-memory lookup in each task. Only rarer values get their
rank through a join, so a common sentinel value cannot become a hot key. Each task then reduces its
rows to a small matrix of cross-product sums.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    desc,
    min_by,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, top_n_per_group
from spinney.operators.running import running_totals
from spinney.shipping import ship_package
from spinney.storage import stage

COMMON_VALUES = 1000

_REPORT = (
    "feature_a string, feature_b string, n_rows bigint, pearson double, spearman double"
)


@dataclass(frozen=True)
class _FeatureProfile:
    """Each feature's ``median`` for centring, ``unit`` for scaling, and most frequent values with their ranks."""

    median: np.ndarray
    unit: np.ndarray
    common_values: list[np.ndarray]
    common_ranks: list[np.ndarray]


def correlations(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute ``pearson`` and ``spearman`` for each ``feature_a`` and later ``feature_b``, over the same ``n_rows``.

    Rows with a null, NaN or infinite feature are excluded. Tied values get their average rank, and
    -0.0 equals 0.0. Both correlations are null if either feature has fewer than two distinct values.
    """
    validate_features(df, features)
    spark = df.sparkSession
    valid_df = df.filter(has_valid_features(df, features))
    values_df = stage(
        valid_df.select(
            monotonically_increasing_id().alias("row"),
            feature_array(features).alias("values"),
        )
    )
    n_rows = values_df.count()
    matrices = (
        _compute_correlation_matrices(values_df, len(features))
        if n_rows
        else np.full((2, len(features), len(features)), np.nan)
    )
    pairs = [
        (
            features[a],
            features[b],
            n_rows,
            *(None if np.isnan(corr) else float(corr) for corr in matrices[:, a, b]),
        )
        for a, b in combinations(range(len(features)), 2)
    ]
    return create_local_df(spark, pairs, _REPORT)


def _compute_correlation_matrices(rows: DataFrame, width: int) -> np.ndarray:
    """Return the stacked Pearson and Spearman matrices, with NaN for constant features."""
    ship_package(rows.sparkSession)
    unpivoted_df = rows.select("row", posexplode("values").alias("position", "value"))
    ranks = stage(_compute_scaled_ranks(unpivoted_df))
    summary = ranks.groupBy("position").agg(
        count("*"), min_by("value", F.abs("rank")), F.max(F.abs("value"))
    )
    _, n_distinct, median, max_abs = np.array(sorted(summary.collect())).T

    common_df = stage(
        top_n_per_group(
            ranks, ["position"], [desc("count"), col("value")], COMMON_VALUES
        )
    )
    common_table = (
        common_df.select("position", "value", "rank").toArrow().sort_by("value")
    )
    position, value, rank = (array.to_numpy() for array in common_table.columns)
    feature_masks = [position == index for index in range(width)]
    # Scale by a power of two to avoid losing precision.
    scale = np.ldexp(1.0, np.frexp(max_abs)[1] - 1)
    profile = _FeatureProfile(
        median,
        scale,
        [value[mask] for mask in feature_masks],
        [rank[mask] for mask in feature_masks],
    )

    rare_ranks = (
        unpivoted_df.filter(
            col("position").isin(np.flatnonzero(n_distinct > COMMON_VALUES).tolist())
        )
        .join(broadcast(common_df), ["position", "value"], "left_anti")
        .join(ranks, ["position", "value"])
        .groupBy("row")
        .agg(collect_list(struct("position", "rank")).alias("rare"))
    )
    partial_sums = rows.join(rare_ranks, "row", "left").mapInArrow(
        partial(_sum_cross_products, profile), "cell long, total double"
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("cell")
    )
    return np.stack(
        [
            _sums_to_correlations(sums)
            for sums in totals["total"].to_numpy().reshape(2, width + 1, width + 1)
        ]
    )


def _compute_scaled_ranks(unpivoted_df: DataFrame) -> DataFrame:
    """Compute the ``count`` and average ``rank``, scaled to [-1, 1], per ``position`` and ``value``."""
    counts = unpivoted_df.groupBy(
        "position", (col("value") + 0.0).alias("value")
    ).count()
    totals = running_totals(counts, by=["position"], order="value", sums=["count"])
    n_below = col("count_total") - col("count_running")
    n_above = col("count_running") - col("count")
    return totals.select(
        "position",
        "value",
        "count",
        ((n_below - n_above) / col("count_total")).alias("rank"),
    )


def _sum_cross_products(
    profile: _FeatureProfile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's cross products of values and of ranks. A trailing ones column gives the sums and row count."""
    width = len(profile.median)
    sums = np.zeros((2, width + 1, width + 1))
    for batch in batches:
        x = batch["values"].flatten().to_numpy().reshape(-1, width)
        values, ranks = stacked = np.ones((2, len(x), width + 1))
        values[:, :width] = x / profile.unit - profile.median / profile.unit
        for feature, (common_values, rank) in enumerate(
            zip(profile.common_values, profile.common_ranks, strict=True)
        ):
            ranks[:, feature] = rank.take(
                np.searchsorted(common_values, x[:, feature]), mode="clip"
            )
        position, rank = (
            field.to_numpy() for field in batch["rare"].flatten().flatten()
        )
        ranks[pc.list_parent_indices(batch["rare"]).to_numpy(), position] = rank
        sums += stacked.transpose(0, 2, 1) @ stacked
    yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})


def _sums_to_correlations(sums: np.ndarray) -> np.ndarray:
    products = sums[:-1, :-1]
    totals = sums[-1, :-1]
    n_rows = sums[-1, -1]
    centred = products - np.outer(totals, totals) / n_rows
    norms = np.sqrt(np.where(centred.diagonal() > 0, centred.diagonal(), np.nan))
    return np.clip(centred / np.outer(norms, norms), -1, 1)
