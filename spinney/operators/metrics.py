"""Classification metrics for a scored DataFrame, overall or per group.

Class 1 is positive. Rows with an invalid label, prediction or score are excluded, and rows
are not deduplicated. Column names are keyword-only, because swapping label and
prediction silently swaps precision and recall.
"""

import math
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    percentile,
    percentile_approx,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from spinney.functions.columns import column, is_finite, safe_divide
from spinney.functions.rates import f_beta, auroc_from_pairs
from spinney.operators import curves
from spinney.operators.frames import get_target_partitions
from spinney.storage import broadcast_if_small

BINARY = (0, 1)

# Number of positive-class score quantiles used as bin boundaries for approximate AUC, and the accuracy
# of the quantile sketch. Together they leave at most 0.1% of the positives between two boundaries.
APPROXIMATION_QUANTILES = 2000
APPROXIMATION_ACCURACY = 8000
MAX_SKETCH_LOTS = 256
MAX_BROADCAST_GROUPS = 2000


def is_evaluable(
    label: str = "label", prediction: str = "prediction", classes: Sequence = BINARY
) -> Column:
    """Return whether both the label and the prediction are in ``classes``."""
    return column(label).isin(*classes) & column(prediction).isin(*classes)


def confusion_counts(label: Column, predicted_positive: Column) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates for a 0/1 label and a boolean prediction."""
    return [
        count_if((label == 1) & predicted_positive).alias("tp"),
        count_if((label == 0) & predicted_positive).alias("fp"),
        count_if((label == 1) & ~predicted_positive).alias("fn"),
        count_if((label == 0) & ~predicted_positive).alias("tn"),
    ]


def confusion_accuracy() -> Column:
    """Compute accuracy from the columns produced by :func:`confusion_counts`."""
    n_correct = col("tp") + col("tn")
    return safe_divide(n_correct, n_correct + col("fp") + col("fn"))


def accuracy(
    df: DataFrame,
    *,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    classes: Sequence = BINARY,
) -> DataFrame:
    """Compute ``n_rows``, ``n_correct``, ``accuracy`` and ``error_rate``."""
    n_rows = col("n_rows")
    n_correct = col("n_correct")
    return (
        df.filter(is_evaluable(label, prediction, classes))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            count_if(column(label) == column(prediction)).alias("n_correct"),
        )
        .withColumns(
            {
                "accuracy": safe_divide(n_correct, n_rows),
                "error_rate": safe_divide(n_rows - n_correct, n_rows),
            }
        )
    )


def error_rate(
    df: DataFrame,
    *,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    classes: Sequence = BINARY,
) -> DataFrame:
    """Return only ``error_rate``, the fraction of incorrect predictions, for each group."""
    return accuracy(
        df, label=label, prediction=prediction, by=by, classes=classes
    ).select(*by, "error_rate")


def confusion_matrix(
    df: DataFrame,
    *,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
    classes: Sequence = BINARY,
) -> DataFrame:
    """Return ``n_rows`` for every pair of actual and predicted class, including zero counts."""
    cells = [
        struct(
            lit(actual).alias("label"),
            lit(predicted).alias("prediction"),
            count_if(
                (column(label) == actual) & (column(prediction) == predicted)
            ).alias("n_rows"),
        )
        for actual, predicted in product(classes, repeat=2)
    ]
    valid_df = df.filter(is_evaluable(label, prediction, classes))
    return (
        valid_df.groupBy(*by)
        .agg(array(*cells).alias("cells"))
        .select(*by, inline("cells"))
    )


def compute_prediction_metrics(
    df: DataFrame,
    *,
    label: str = "label",
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, precision, recall, F1, F0.5, AUROC and AUPR from 0/1 predictions.

    Using the prediction as the score gives at most two thresholds, so AUROC and AUPR have closed
    forms. Ratios with a zero denominator are 0.
    """
    valid_df = df.filter(is_evaluable(label, prediction))
    counts = valid_df.groupBy(*by).agg(
        *confusion_counts(column(label), column(prediction) == 1)
    )
    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    positives, negatives = tp + fn, fp + tn
    recall = safe_divide(tp, positives, 0.0)
    base_rate = safe_divide(positives, positives + negatives, 0.0)
    first_precision = coalesce(safe_divide(tp, tp + fp), base_rate)
    u_statistic = tp * (tn + fp / 2) + fn * (tn / 2)
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp, 0.0),
            "recall": recall,
            "f1": f_beta(tp, fp, positives, 1),
            "f05": f_beta(tp, fp, positives, 0.5),
            "auroc": auroc_from_pairs(u_statistic, positives, negatives),
            "aupr": recall * first_precision
            + (1 - recall) * (first_precision + base_rate) / 2,
        }
    )


def compute_auc_metrics(
    df: DataFrame, *, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative``, ``n_thresholds`` and the exact ``auroc`` and ``aupr``."""
    return _aggregate_auc(
        curves.threshold_counts(df, label=label, score=score, by=by), by
    )


def area_under_roc(
    df: DataFrame, *, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute AUROC: the probability that a positive row scores above a negative one, counting ties as half."""
    return compute_auc_metrics(df, label=label, score=score, by=by).select(
        *by, "n_positive", "n_negative", "auroc"
    )


def area_under_pr(
    df: DataFrame, *, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute the trapezoidal area under the precision-recall curve (not step-wise average precision)."""
    return compute_auc_metrics(df, label=label, score=score, by=by).select(
        *by, "n_positive", "n_thresholds", "aupr"
    )


def evaluation_report(
    df: DataFrame,
    *,
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n_rows``, ``n_positive``, ``accuracy``, ``auroc`` and ``aupr`` over the same rows in one scan."""
    n_correct = count_if(column(label) == column(prediction))
    valid_df = df.filter(is_evaluable(label, prediction))
    counts = curves.count_labels_by_score(
        valid_df, label=label, score=score, by=by, correct=n_correct
    )
    totals = _aggregate_auc(
        curves.add_cumulative_counts(counts, by), by, F.sum("correct").alias("correct")
    )
    n_rows = col("n_positive") + col("n_negative")
    return totals.select(
        *by,
        n_rows.alias("n_rows"),
        "n_positive",
        safe_divide(col("correct"), n_rows).alias("accuracy"),
        "auroc",
        "aupr",
    )


def approximate_auc_metrics(
    df: DataFrame, *, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Approximate AUROC and AUPR in two scans, shuffling a few thousand bins per group instead of every score.

    Bin boundaries are quantiles of the group's positive-class scores. Each boundary gets its own
    bin, so heavily tied scores stay exact, and all counts are exact. Only the order within a bin is
    lost, which changes ``auroc`` by at most 0.0005 and ``aupr`` by less than 0.01.
    """
    rows = curves.filter_valid_scores(df, label=label, score=score).select(
        struct(*by, lit(0).alias("_any")).alias("_group"),
        column(label).alias("label"),
        (column(score).cast("double") + 0.0).alias("score"),
    )
    boundaries = _compute_bin_boundaries(rows.filter(col("label") == 1))
    binned = _with_bins(
        rows.join(
            broadcast_if_small(boundaries, MAX_BROADCAST_GROUPS), "_group", "left"
        )
    )

    cumulative_window = Window.partitionBy("_group").orderBy(desc("threshold"))
    counts = curves.count_labels_by_score(binned, score="bin", by=["_group"]).select(
        "_group.*",
        "n_positive",
        "n_negative",
        F.sum("n_positive").over(cumulative_window).alias("tp"),
        F.sum("n_negative").over(cumulative_window).alias("fp"),
    )
    return _aggregate_auc(counts, by).drop("n_thresholds")


def _compute_bin_boundaries(positives: DataFrame) -> DataFrame:
    """Compute quantiles of ``score`` per ``_group`` without reducing scan parallelism.

    Per-task sketches are merged in several buckets, so no single task merges them all. Each bucket yields
    a fixed number of finer quantiles, which are weighted by its row count to compute the group's quantiles.
    """

    def build_quantile_levels(n_steps: int) -> Column:
        return expr(
            f"array({', '.join(f'{step / n_steps}D' for step in range(n_steps + 1))})"
        )

    n_buckets = min(get_target_partitions(positives.sparkSession), MAX_SKETCH_LOTS)
    fine_quantiles = percentile_approx(
        "score",
        build_quantile_levels(4 * APPROXIMATION_QUANTILES),
        APPROXIMATION_ACCURACY,
    )
    buckets = (
        positives.withColumn("lot", spark_partition_id() % n_buckets)
        .groupBy("_group", "lot")
        .agg(count("*").alias("weight"), fine_quantiles.alias("scores"))
    )
    # Keep only finite scores, since interpolating next to an infinite one would give NaN.
    points = buckets.select(
        "_group", "weight", explode("scores").alias("score")
    ).filter(is_finite(col("score")))
    quantiles = percentile(
        "score", build_quantile_levels(APPROXIMATION_QUANTILES), col("weight")
    )
    outer_bounds = array(lit(-math.inf), lit(math.inf))
    return points.groupBy("_group").agg(
        sort_array(array_union(quantiles, outer_bounds)).alias("boundaries")
    )


def _with_bins(rows: DataFrame) -> DataFrame:
    """Add ``bin`` by binary search for ``score`` in ``boundaries``. Odd bins are boundaries; even bins lie between."""
    rows = rows.withColumn("below", lit(0))
    for power in reversed(range((APPROXIMATION_QUANTILES + 3).bit_length())):
        step = 2**power
        rows = rows.withColumn(
            "below",
            expr(f"below + IF(get(boundaries, below + {step - 1}) < score, {step}, 0)"),
        )
    return rows.withColumn(
        "bin", expr("2 * below + int(get(boundaries, below) <=> score)")
    )


def _aggregate_auc(
    counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Aggregate AUROC and AUPR as plain sums, since each threshold's trapezoid depends only on its own row."""
    n_positive, n_negative, tp, fp = (
        col(name) for name in ("n_positive", "n_negative", "tp", "fp")
    )
    previous_precision = coalesce(
        safe_divide(tp - n_positive, tp + fp - n_positive - n_negative),
        curves.precision(),
    )
    totals = counts.groupBy(*by).agg(
        coalesce(F.sum(n_positive), lit(0)).alias("n_positive"),
        coalesce(F.sum(n_negative), lit(0)).alias("n_negative"),
        count("*").alias("n_thresholds"),
        F.sum(n_negative * (tp - n_positive / 2)).alias("wins"),
        F.sum(n_positive * (curves.precision() + previous_precision) / 2).alias(
            "precision_mass"
        ),
        *extra_aggs,
    )
    has_rows = col("n_thresholds") > 0
    return totals.withColumns(
        {
            "auroc": when(
                has_rows, auroc_from_pairs(col("wins"), n_positive, n_negative)
            ),
            "aupr": when(has_rows, safe_divide(col("precision_mass"), n_positive, 0.0)),
        }
    ).drop("wins", "precision_mass")
