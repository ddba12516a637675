"""Exact threshold curves.

A row is predicted positive if its score is at or above the threshold. Every distinct score is a
threshold, with no rounding or binning. :func:`threshold_counts` does the aggregation; the other
functions are projections of its result and keep its group columns.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, floor, inline, lit, struct, when

from spinney.functions.columns import column, safe_divide
from spinney.functions.rates import f_beta
from spinney.operators.running import running_totals

_COUNT_COLUMNS = (
    "threshold",
    "n_positive",
    "n_negative",
    "tp",
    "fp",
    "total_positive",
    "total_negative",
    "point_no",
    "n_thresholds",
)


def filter_valid_scores(
    df: DataFrame, *, label: str = "label", score: str = "score"
) -> DataFrame:
    """Keep rows with a 0/1 label and a score that is neither null nor NaN."""
    # Spark orders NaN above infinity, so one comparison filters out both null and NaN.
    return df.filter(column(label).isin(0, 1) & (column(score) <= math.inf))


def count_labels_by_score(
    df: DataFrame,
    *,
    label: str = "label",
    score: str = "score",
    by: Sequence[str] = (),
    **extra_aggs: Column
) -> DataFrame:
    """Count positive and negative rows per group and distinct score, along with any ``extra_aggs``."""
    threshold = (column(score).cast("double") + 0.0).alias("threshold")
    return (
        filter_valid_scores(df, label=label, score=score)
        .groupBy(*by, threshold)
        .agg(
            count_if(column(label) == 1).alias("n_positive"),
            count_if(column(label) == 0).alias("n_negative"),
            *[aggregate.alias(name) for name, aggregate in extra_aggs.items()],
        )
    )


def add_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add running and grand totals to the result of :func:`count_labels_by_score`."""
    sum_columns = ["n_positive", "n_negative", "point"]
    totals = running_totals(
        counts.withColumn("point", lit(1)), by=by, order="threshold", sums=sum_columns
    )
    return totals.select(
        *counts.columns,
        col("n_positive_running").alias("tp"),
        col("n_negative_running").alias("fp"),
        col("n_positive_total").alias("total_positive"),
        col("n_negative_total").alias("total_negative"),
        col("point_running").alias("point_no"),
        col("point_total").alias("n_thresholds"),
    )


def threshold_counts(
    df: DataFrame, *, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return one row of label counts per group and threshold.

    ``n_positive`` and ``n_negative`` count rows scoring exactly the threshold, ``tp`` and ``fp`` rows
    at or above it, and ``total_positive`` and ``total_negative`` all rows in the group. ``point_no``
    runs from 1 at the highest threshold to ``n_thresholds``.
    """
    return add_cumulative_counts(
        count_labels_by_score(df, label=label, score=score, by=by), by
    )


def precision() -> Column:
    """Return the fraction of predicted positives that are true positives."""
    return safe_divide(col("tp"), col("tp") + col("fp"))


def recall() -> Column:
    """Return the fraction of positives predicted positive, or 0 if there are no positives."""
    return safe_divide(col("tp"), col("total_positive"), 0.0)


def false_positive_rate() -> Column:
    """Return the fraction of negatives predicted positive, or 0 if there are no negatives."""
    return safe_divide(col("fp"), col("total_negative"), 0.0)


def f_measure(beta: float) -> Column:
    """Return the F-measure for the given ``beta``."""
    return f_beta(col("tp"), col("fp"), col("total_positive"), beta)


def rates_by_threshold(counts: DataFrame, **rates: Column) -> DataFrame:
    """Return the given rates at every threshold."""
    return counts.select(
        *_get_group_columns(counts),
        "threshold",
        *[rate.alias(name) for name, rate in rates.items()],
    )


def thresholds(counts: DataFrame) -> DataFrame:
    """Return the distinct scores used as thresholds."""
    return rates_by_threshold(counts)


def precision_by_threshold(counts: DataFrame) -> DataFrame:
    """Return ``precision`` at every threshold."""
    return rates_by_threshold(counts, precision=precision())


def recall_by_threshold(counts: DataFrame) -> DataFrame:
    """Return ``recall`` at every threshold."""
    return rates_by_threshold(counts, recall=recall())


def f1_by_threshold(counts: DataFrame) -> DataFrame:
    """Return ``f1`` at every threshold."""
    return rates_by_threshold(counts, f1=f_measure(1))


def fbeta_by_threshold(counts: DataFrame, beta: float) -> DataFrame:
    """Return ``fbeta`` at every threshold. A ``beta`` below 1 favours precision."""
    return rates_by_threshold(counts, fbeta=f_measure(beta))


def pr_curve(counts: DataFrame) -> DataFrame:
    """Return numbered precision-recall points. Point 0 has recall 0 and the precision of point 1."""
    point = _curve_point(
        col("point_no"), col("threshold"), recall=recall(), precision=precision()
    )
    start = _curve_point(lit(0), lit(None), recall=lit(0.0), precision=precision())
    points = when(col("point_no") == 1, array(start, point)).otherwise(array(point))
    return counts.select(*_get_group_columns(counts), inline(points))


def roc_curve(counts: DataFrame) -> DataFrame:
    """Return numbered ROC points, with (0, 0) added as the first point and (1, 1) as the last."""
    point = _curve_point(
        col("point_no"), col("threshold"), fpr=false_positive_rate(), tpr=recall()
    )
    start = _curve_point(lit(0), lit(None), fpr=lit(0.0), tpr=lit(0.0))
    end = _curve_point(col("n_thresholds") + 1, lit(None), fpr=lit(1.0), tpr=lit(1.0))
    points = when(col("point_no") == 1, array(start, point, end)).otherwise(
        array(point)
    )
    return counts.select(*_get_group_columns(counts), inline(points))


def downsample_roc_curve(counts: DataFrame, max_points: int = 1000) -> DataFrame:
    """Return at most ``max_points`` exact ROC points per group, including the highest and lowest thresholds.

    ``fpr + tpr`` increases from 0 to 2. That range is split into equal-width buckets and the first point in
    each is kept, so every dropped point is within ``2 / (max_points - 3)`` of a kept point in both rates.
    """
    if max_points < 4:
        raise ValueError("a thinned curve needs at least four points")

    def get_bucket(tp: Column, fp: Column) -> Column:
        rate_sum = safe_divide(tp, col("total_positive"), 0.0) + safe_divide(
            fp, col("total_negative"), 0.0
        )
        return floor(rate_sum * ((max_points - 2) // 2))

    tp = col("tp")
    fp = col("fp")
    point_no = col("point_no")
    is_first_in_bucket = get_bucket(tp, fp) > get_bucket(
        tp - col("n_positive"), fp - col("n_negative")
    )
    sampled_df = counts.filter(
        is_first_in_bucket | (point_no == 1) | (point_no == col("n_thresholds"))
    )
    return rates_by_threshold(sampled_df, fpr=false_positive_rate(), tpr=recall())


def find_best_thresholds(counts: DataFrame, betas: dict[str, float]) -> DataFrame:
    """Find the threshold that maximises each named F-measure per group. Ties go to the highest threshold."""
    detail_columns = [
        col("threshold"),
        precision().alias("precision"),
        recall().alias("recall"),
        (col("tp") + col("fp")).alias("n_flagged"),
    ]
    maxima = [
        F.max(struct(f_measure(beta).alias("f_value"), *detail_columns)).withField(
            "measure", lit(name)
        )
        for name, beta in betas.items()
    ]
    group_columns = _get_group_columns(counts)
    # A threshold that adds no true positives cannot improve on the next higher one.
    candidates = counts.filter((col("n_positive") > 0) | (col("point_no") == 1))
    return (
        candidates.groupBy(*group_columns)
        .agg(array(*maxima).alias("peaks"))
        .select(*group_columns, inline("peaks"))
        .filter(col("measure").isNotNull())
        .select(
            *group_columns,
            "measure",
            "threshold",
            "f_value",
            "precision",
            "recall",
            "n_flagged",
        )
    )


def _get_group_columns(counts: DataFrame) -> list[str]:
    return [name for name in counts.columns if name not in _COUNT_COLUMNS]


def _curve_point(point_no: Column, threshold: Column, **rates: Column) -> Column:
    return struct(
        point_no.cast("bigint").alias("point_no"),
        threshold.cast("double").alias("threshold"),
        *[rate.alias(name) for name, rate in rates.items()],
    )
