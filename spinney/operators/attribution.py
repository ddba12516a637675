"""Attribute a row's score to its features using exact Shapley values (path-dependent TreeSHAP).

Given a subset of known features, a row follows the splits on those features; other splits are weighted by
the training distribution (Lundberg et al., 2020). Each leaf contributes its value times a product with one
factor per feature on its path: ``met`` (1 if the row meets the condition, else 0) if the feature is known, and
otherwise ``share`` (the training fraction). For such a product, the Shapley value of a feature is

    (met - share) * integral over t from 0 to 1 of the product over other features of (share + t * (met - share))

The integrand is a polynomial, so Gauss-Legendre quadrature is exact and avoids enumerating subsets.
"""

from collections.abc import Callable
from functools import cache, partial
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
)

from spinney.operators.ensembles import Ensemble
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, fill_missing_keys
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.tree_arrays import per_row

_RESULT_COLUMN = "_explanation"


def explain(model: Ensemble, df: DataFrame) -> DataFrame:
    """Append ``contributions`` (one per model feature), ``baseline`` and ``score``, without a shuffle.

    The score is a forest's probability or a boosted model's margin, and the baseline is the expected score
    with no features known. Contributions sum to ``score - baseline``. A feature that no tree splits on
    gets exactly 0, and identical rows get identical results. Rows with a null, NaN or infinite feature get nulls.
    """
    features = model.feature_names
    validate_features(df, features)
    explain_block = partial(_explain_block, LeafPaths.of(model))
    results = per_row(
        explain_block, feature_array(features), len(features), 2 + len(features)
    )
    columns = {
        "contributions": F.slice(_RESULT_COLUMN, 1, len(features)),
        "baseline": get(_RESULT_COLUMN, len(features)),
        "score": get(_RESULT_COLUMN, len(features) + 1),
    }
    return (
        df.withColumn(_RESULT_COLUMN, when(has_valid_features(df, features), results))
        .withColumns(columns)
        .drop(_RESULT_COLUMN)
    )


def named_contributions(model: Ensemble) -> Column:
    """Return an array of ``(feature, value, contribution)`` structs per explained row, in the model's feature order."""
    names = lit(list(model.feature_names))
    values = feature_array(model.feature_names)
    zipped = arrays_zip(names, values, col("contributions"))
    return zipped.cast(
        "array<struct<feature: string, value: double, contribution: double>>"
    )


def top_reasons(model: Ensemble, n: int) -> Column:
    """Return the ``n`` largest positive entries of :func:`named_contributions`, breaking ties by feature order."""
    positive = F.filter(
        named_contributions(model), lambda entry: entry["contribution"] > 0
    )
    sortable = transform(
        positive,
        lambda entry, index: struct(
            -entry["contribution"], index, entry.alias("entry")
        ),
    )
    return F.slice(sort_array(sortable), 1, n)["entry"]


def summarise_contributions(model: Ensemble, explained: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the mean, mean absolute, min and max contribution per ``feature`` and ``position``."""
    contribution = col("contribution")
    summary = (
        explained.select(posexplode("contributions").alias("position", "contribution"))
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            avg(contribution).alias("mean_contribution"),
            avg(F.abs(contribution)).alias("mean_absolute_contribution"),
            F.min(contribution).alias("min_contribution"),
            F.max(contribution).alias("max_contribution"),
        )
    )
    names = create_local_df(
        explained.sparkSession,
        enumerate(model.feature_names),
        "position int, feature string",
    )
    return fill_missing_keys(names, summary, zero=["n_rows"])


def _explain_block(paths: LeafPaths, x: np.ndarray) -> np.ndarray:
    results = np.zeros((x.shape[1] + 2, len(x)))
    baseline, score = results[-2:]
    for leaf_value, conditions in chain.from_iterable(paths.by_tree(x)):
        met = np.array(
            [condition.met for condition in conditions.values()], bool
        ).reshape(-1, len(x))
        shares = np.array([condition.share for condition in conditions.values()])
        baseline += leaf_value * shares.prod()
        score += leaf_value * met.all(axis=0)
        if conditions:
            for feature, contributions in zip(
                conditions,
                compute_leaf_contributions(_shapley_values, leaf_value, met, shares),
                strict=True,
            ):
                results[feature] += contributions
    return results.T / paths.divisor


def compute_leaf_contributions(
    attribution_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    leaf_value: float,
    met: np.ndarray,
    shares: np.ndarray,
) -> np.ndarray:
    """Return ``leaf_value * attribution_fn(met, shares)``, via a lookup table unless ``met`` patterns outnumber rows."""
    n_conditions, n_rows = met.shape
    if 2**n_conditions > n_rows:
        return leaf_value * attribution_fn(met, shares)
    patterns = np.arange(2**n_conditions, dtype=np.min_scalar_type(2**n_conditions))
    bits = np.arange(n_conditions, dtype=patterns.dtype)[:, None]
    return (leaf_value * attribution_fn(patterns >> bits & 1, shares)).take(
        np.bitwise_or.reduce(met << bits), axis=1
    )


def _shapley_values(met: np.ndarray, shares: np.ndarray) -> np.ndarray:
    deltas = met - shares[:, None]
    integrals = np.zeros(met.shape)
    for point, weight in quadrature(len(shares) // 2 + 1):
        factors = shares[:, None] + point * deltas
        # A factor is 0 only where its delta is also 0, so the substitute divisor does not affect the result.
        integrals += weight * factors.prod(axis=0) / np.where(factors > 0, factors, 1)
    return deltas * integrals


@cache
def quadrature(n_points: int) -> list[tuple[float, float]]:
    """Return Gauss-Legendre points and weights on [0, 1], exact for polynomials of degree below ``2 * n_points``."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return list(zip((points + 1) / 2, weights / 2, strict=True))
