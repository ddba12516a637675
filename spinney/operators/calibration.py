"""Measure score calibration and convert scores to calibrated probabilities."""

import math
from collections.abc import Sequence
from itertools import pairwise

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, expr, greatest, least, lit

from spinney.functions.columns import column, is_finite, safe_divide
from spinney.operators import curves
from spinney.operators.frames import create_local_df
from spinney.storage import broadcast_if_small, checkpoint

MAX_BROADCAST_SEGMENTS = 500_000

_KNOT_SCHEMA = "score double, probability double"
_SEGMENT, _POSITION = "_segment", "_position"
_ENDPOINT_COLUMNS = ["_from_score", "_from_probability", "_to_score", "_to_probability"]


def compute_calibration_bins(
    df: DataFrame,
    *,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    n_bands: int = 10,
) -> DataFrame:
    """Split each group into ``n_bands`` quantile bins by score, and compare scores with labels in each bin.

    A row's 1-based ``band`` is derived from the exact fraction of its group with a lower score. Tied
    scores therefore share a bin, and bins left empty by ties are omitted. Returns ``n_rows``,
    ``n_positive``, ``min_score``, ``max_score``, ``mean_score`` and ``positive_rate``. Only rows with
    a 0/1 label and a finite score are included.
    """
    counts = curves.threshold_counts(
        df.filter(is_finite(column(score))), label=label, score=score, by=by
    )
    n_rows = expr("n_positive + n_negative")
    total = expr("total_positive + total_negative")
    band = 1 + call_function(
        "div", n_bands * (total - col("tp") - col("fp")), total
    ).cast("int")
    # Weighting by fraction of the group avoids overflow, but rounding can push the mean just outside the bin.
    mean = F.sum(col("threshold") * (n_rows / total)) / F.sum(n_rows / total)
    min_score = F.min("threshold")
    max_score = F.max("threshold")
    return counts.groupBy(*by, band.alias("band")).agg(
        F.sum(n_rows).alias("n_rows"),
        F.sum("n_positive").alias("n_positive"),
        min_score.alias("min_score"),
        max_score.alias("max_score"),
        least(greatest(mean, min_score), max_score).alias("mean_score"),
        (F.sum("n_positive") / F.sum(n_rows)).alias("positive_rate"),
    )


def fit_calibration(
    df: DataFrame, *, label: str = "label", score: str = "score"
) -> DataFrame:
    """Fit a least-squares isotonic regression of the label on the score and return its knots.

    Rows are aggregated per distinct score, and Spark ML pools those in parallel over range partitions.
    A knot (``score``, ``probability``) is kept only where the fitted rate changes, so ``n`` rows
    typically give about ``n ** (1 / 3)`` knots. Empty input gives no knots.
    """
    counts = curves.count_labels_by_score(
        df.filter(is_finite(column(score))), label=label, score=score
    )
    weight = expr("double(n_positive + n_negative)")
    rates = checkpoint(
        counts.select(
            "threshold",
            weight.alias("weight"),
            (col("n_positive") / weight).alias("rate"),
        )
    )
    if rates.isEmpty():
        return create_local_df(df.sparkSession, [], _KNOT_SCHEMA)
    model = IsotonicRegression(
        featuresCol="threshold", labelCol="rate", weightCol="weight"
    ).fit(rates)
    return create_local_df(
        df.sparkSession,
        zip(model.boundaries.toArray(), model.predictions.toArray(), strict=True),
        _KNOT_SCHEMA,
    )


def apply_calibration(
    df: DataFrame, knots: DataFrame, *, score: str = "score"
) -> DataFrame:
    """Append ``probability``, linearly interpolated between knots and constant outside their range.

    It is null where the score is null or NaN, and for all rows if there are no knots.
    """
    points = sorted(map(tuple, knots.select("score", "probability").collect()))
    if not points:
        return df.withColumn("probability", lit(None).cast("double"))
    endpoints = [
        (index, *low, *high)
        for index, (low, high) in enumerate(pairwise([points[0], *points, points[-1]]))
    ]
    segments = create_local_df(
        df.sparkSession,
        endpoints,
        ", ".join(f"{name} double" for name in [_SEGMENT, *_ENDPOINT_COLUMNS]),
    )
    splits = [-math.inf, *(knot for knot, _ in points), math.inf]
    bucketizer = Bucketizer(
        splits=splits, inputCol=_POSITION, outputCol=_SEGMENT, handleInvalid="keep"
    )

    from_score, from_probability, to_score, to_probability = map(col, _ENDPOINT_COLUMNS)
    fraction = safe_divide(col(_POSITION) - from_score, to_score - from_score, 0.0)
    probability = least(
        from_probability + fraction * (to_probability - from_probability),
        to_probability,
    )
    return (
        bucketizer.transform(
            df.withColumn(_POSITION, column(score).cast("double") + 0.0)
        )
        .join(broadcast_if_small(segments, MAX_BROADCAST_SEGMENTS), _SEGMENT, "left")
        .withColumn("probability", probability)
        .drop(_SEGMENT, _POSITION, *_ENDPOINT_COLUMNS)
    )
