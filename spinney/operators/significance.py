"""DeLong's test for comparing the ROC AUC of two models on the same rows (DeLong et al., 1988).

A row's *placement value* is the fraction of the opposite class that it is correctly ranked against. The AUC
is the mean placement value of either class, and the variance of an AUC difference is derived from the per-row
differences in placement values. These are computed per distinct score, which avoids a pairwise join of rows.
"""

import math
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, get

from spinney.functions.columns import column, safe_divide
from spinney.operators import curves
from spinney.storage import checkpoint


class AucComparison(NamedTuple):
    """Paired AUC comparison. The AUCs require one row per class; the gain and its standard error require two."""

    n_positive: int
    n_negative: int
    new_auroc: float | None = None
    old_auroc: float | None = None
    auroc_gain: float | None = None
    standard_error: float | None = None

    def is_better(self, z_threshold: float) -> bool:
        """Return whether the new AUC exceeds the old one by more than ``z_threshold`` standard errors."""
        return (
            self.auroc_gain is not None
            and self.auroc_gain > z_threshold * self.standard_error
        )


def compare_areas(
    df: DataFrame, *, new: str, old: str, label: str = "label"
) -> AucComparison:
    """Compare the AUCs of two score columns on rows with both scores and a 0/1 label. Ties count as 0.5."""
    valid_df = curves.filter_valid_scores(
        curves.filter_valid_scores(df, label=label, score=new), label=label, score=old
    )
    scores = [
        (column(name).cast("double") + 0.0).alias(side)
        for side, name in (("new", new), ("old", old))
    ]
    score_counts_df = checkpoint(
        valid_df.groupBy(column(label).cast("int").alias("label"), *scores).count()
    )
    class_counts = dict(score_counts_df.groupBy("label").sum("count").collect())
    n_positive = class_counts.get(1, 0)
    n_negative = class_counts.get(0, 0)
    if not n_positive or not n_negative:
        return AucComparison(n_positive, n_negative)

    placements_df = checkpoint(_with_placements(score_counts_df))
    count = col("count")
    means = [F.sum(count * col(side)) / n_positive for side in ("new", "old")]
    new_auroc, old_auroc = placements_df.filter("label = 1").agg(*means).first()
    if min(class_counts.values()) < 2:
        return AucComparison(n_positive, n_negative, new_auroc, old_auroc)

    gain = new_auroc - old_auroc
    sums_of_squares = (
        placements_df.groupBy("label")
        .agg(F.sum(count * (col("new") - col("old") - gain) ** 2))
        .collect()
    )
    variance = sum(
        sum_sq / (class_counts[label] - 1) / class_counts[label]
        for label, sum_sq in sums_of_squares
    )
    return AucComparison(
        n_positive, n_negative, new_auroc, old_auroc, gain, math.sqrt(variance)
    )


def _with_placements(df: DataFrame) -> DataFrame:
    """Replace the ``new`` and ``old`` scores in the aggregated counts with their placement values."""
    unpivoted_df = df.selectExpr(
        "label", "count", "stack(2, 'new', new, 'old', old) AS (side, threshold)"
    )
    counts_df = unpivoted_df.groupBy("side", "threshold").agg(
        expr("sum(count * label) AS n_positive"),
        expr("sum(count * (1 - label)) AS n_negative"),
    )
    negatives_below = 1 - safe_divide(
        expr("fp - n_negative / 2"), col("total_negative")
    )
    positives_above = safe_divide(expr("tp - n_positive / 2"), col("total_positive"))
    lookup_df = curves.add_cumulative_counts(counts_df, ["side"]).withColumn(
        "by_label", array(positives_above, negatives_below)
    )
    for side in ("new", "old"):
        placements_df = lookup_df.filter(col("side") == side).select(
            col("threshold").alias(side), "by_label"
        )
        df = (
            df.join(placements_df, side)
            .withColumn(side, get("by_label", "label"))
            .drop("by_label")
        )
    return df
