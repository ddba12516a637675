"""Class-conditional conformal prediction with guaranteed error rates (Vovk, 2012).

A class is rejected for a row if very few calibration rows of that class have an equally nonconforming
score. The guarantee holds for any model, provided it was not trained on the calibration set and new rows
are exchangeable with calibration rows of the same class. Class proportions may change.

Both tables are reduced to their distinct scores, which are ranked together across range partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from spinney.functions.columns import column, is_finite
from spinney.operators.curves import count_labels_by_score
from spinney.operators.frames import union_all
from spinney.operators.running import running_totals
from spinney.storage import broadcast_if_small

MAX_BROADCAST_SCORES = 500_000

_CLASSES = ["n_negative", "n_positive"]
_SCORE = "_ranked_score"


def conformal_p_values(
    df: DataFrame,
    calibration_df: DataFrame,
    *,
    label: str = "label",
    score: str = "score",
) -> DataFrame:
    """Append ``p_negative`` and ``p_positive`` to ``df``, which is read twice.

    ``p_negative`` is the fraction of negative calibration rows with an equal or higher score, and
    ``p_positive`` the fraction of positive ones with an equal or lower score. The row itself is counted in
    both, so a class with no calibration rows gets 1. Only calibration rows with a 0/1 label and a finite
    score are used. Rows of ``df`` without a finite score get nulls.
    """
    finite_score = when(is_finite(column(score)), column(score).cast("double") + 0.0)
    counts = count_labels_by_score(
        calibration_df.filter(finite_score.isNotNull()), label=label, score=score
    )
    query_scores = df.select(
        finite_score.alias("threshold"), lit(True).alias("wanted")
    ).dropna()
    combined_df = (
        union_all([counts, query_scores])
        .groupBy("threshold")
        .agg(
            F.max("wanted").alias("wanted"),
            *[zeroifnull(F.sum(name)).alias(name) for name in _CLASSES],
        )
    )
    p_values = (
        running_totals(combined_df, by=[], order="threshold", sums=_CLASSES)
        .filter("wanted")
        .selectExpr(
            f"threshold AS {_SCORE}",
            "(1 + n_negative_running) / (1 + n_negative_total) AS p_negative",
            "(1 + n_positive_total - n_positive_running + n_positive) / (1 + n_positive_total) AS p_positive",
        )
    )
    lookup_df = broadcast_if_small(p_values, MAX_BROADCAST_SCORES)
    return (
        df.drop("p_negative", "p_positive")
        .join(lookup_df, finite_score == col(_SCORE), "left")
        .drop(_SCORE)
    )


def conformal_verdict(
    miss_rate: float = 0.05, false_alarm_rate: float = 0.05
) -> Column:
    """Map p-values to ``yes`` or ``no`` if one class is rejected, ``open`` if neither is, ``unusual`` if both are.

    In expectation, the positive class is rejected for at most ``miss_rate`` of positive rows, and the
    negative class for at most ``false_alarm_rate`` of negative rows. Null p-values give null.
    """
    if not (0 < miss_rate < 1 and 0 < false_alarm_rate < 1):
        raise ValueError("both error rates must lie between 0 and 1")
    positive = col("p_positive") > miss_rate
    negative = col("p_negative") > false_alarm_rate
    return (
        when(positive & negative, "open")
        .when(positive, "yes")
        .when(negative, "no")
        .when(~positive, "unusual")
    )
