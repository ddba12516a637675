"""Compare scores across months, models, columns and hyperparameter search candidates."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    trunc,
    when,
    year,
)

from spinney.functions.columns import column, quote_identifier, safe_divide
from spinney.functions.rates import auroc_from_pairs
from spinney.operators import curves, metrics
from spinney.operators.frames import latest_per_key, create_local_df, fill_missing_keys
from spinney.operators.running import number_rows, running_totals
from spinney.storage import checkpoint


def evaluate_by_month(
    df: DataFrame,
    *,
    time: str,
    by: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
    score: str = "score",
) -> DataFrame:
    """Compute ``n_rows``, ``error_rate``, ``auroc`` and the cumulative ``auroc_to_date`` per group and month.

    Re-ranking the full history for every month would take quadratic time. Instead, count the concordant
    pairs that each month adds, within the month and against earlier months, and take a running sum.
    """
    valid_df = df.filter(
        metrics.is_evaluable(label, prediction) & column(time).isNotNull()
    )
    valid_df = valid_df.withColumn(
        "month_start", trunc(column(time).cast("date"), "month")
    )
    n_wrong = count_if(column(label) != column(prediction))
    counts = checkpoint(
        curves.count_labels_by_score(
            valid_df, label=label, score=score, by=[*by, "month_start"], n_wrong=n_wrong
        )
    )

    n_positive = col("n_positive")
    n_negative = col("n_negative")
    monthly_counts = _count_concordant_pairs_by_month(counts, by)

    def running_sum(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy(*by).orderBy("month_start"))

    return monthly_counts.select(
        *by,
        "month_start",
        (n_positive + n_negative).alias("n_rows"),
        safe_divide(col("n_wrong"), n_positive + n_negative).alias("error_rate"),
        auroc_from_pairs(col("own_wins"), n_positive, n_negative).alias("auroc"),
        auroc_from_pairs(
            running_sum(col("added_wins")),
            running_sum(n_positive),
            running_sum(n_negative),
        ).alias("auroc_to_date"),
    )


def _count_concordant_pairs_by_month(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count pairs where the positive row scores higher, both within each month and including earlier months.

    Months are grouped into blocks of size 1, 2, 4, ... and the later half of each block is ranked against its
    earlier half. Any two months are compared in exactly one block, and each row is replicated once per level.
    """
    month = 12 * year("month_start") + F.month("month_start")
    first_month, last_month = counts.agg(F.min(month), F.max(month)).first()
    n_levels = 1 + ((last_month or 0) - (first_month or 0)).bit_length()

    is_same_month = col("level") == 0
    is_later_half = is_same_month | (expr("shiftright(month_no, level - 1)") % 2 == 1)
    n_positive = col("n_positive")
    n_negative = col("n_negative")
    exploded_df = (
        counts.withColumn("month_no", month - (first_month or 0))
        .withColumn("level", explode(sequence(lit(0), lit(n_levels - 1))))
        .withColumns(
            {
                "block": expr("shiftright(month_no, level)"),
                "rival_positive": when(is_later_half, 0).otherwise(n_positive),
                "rival_negative": when(is_later_half & ~is_same_month, 0).otherwise(
                    n_negative
                ),
            }
        )
    )
    sum_columns = ["rival_positive", "rival_negative"]
    ranked_df = running_totals(
        exploded_df, by=[*by, "level", "block"], order="threshold", sums=sum_columns
    )
    negatives_below = expr(
        "rival_negative_total - rival_negative_running + rival_negative_tied / 2"
    )
    positives_above = expr("rival_positive_running - rival_positive_tied / 2")
    n_concordant = n_positive * negatives_below + n_negative * positives_above
    return (
        ranked_df.filter(is_later_half)
        .groupBy(*by, "month_start")
        .agg(
            *[
                F.sum(when(is_same_month, col(name))).alias(name)
                for name in ("n_positive", "n_negative", "n_wrong")
            ],
            F.sum(when(is_same_month, n_concordant)).alias("own_wins"),
            F.sum(n_concordant).alias("added_wins"),
        )
    )


def compare_model_pairs(
    df: DataFrame,
    *,
    model: str,
    item: str,
    recency: Sequence[str],
    label: str = "label",
    prediction: str = "prediction",
) -> DataFrame:
    """Compare the accuracy of each pair of models on the items both scored, using their latest predictions.

    Items are first counted by outcome pattern, an array with one entry per model. Model pairs
    are then generated once per distinct pattern rather than once per item.
    """
    is_correct = (column(label) == column(prediction)).alias("is_right")
    outcomes = df.filter(metrics.is_evaluable(label, prediction)).select(
        model, item, *recency, is_correct
    )
    outcome = struct(column(model).alias("model"), "is_right")
    patterns = (
        latest_per_key(outcomes, [model, item], recency)
        .groupBy(item)
        .agg(sort_array(collect_list(outcome)).alias("verdicts"))
        .groupBy("verdicts")
        .agg(count("*").alias("n_items"))
    )
    pairs = patterns.select(
        "n_items", "verdicts", posexplode("verdicts").alias("position", "a")
    ).select(
        "n_items",
        "a",
        explode(F.slice("verdicts", col("position") + 2, size("verdicts"))).alias("b"),
    )

    def count_items(a_correct: bool, b_correct: bool) -> Column:
        is_match = (col("a.is_right") == a_correct) & (col("b.is_right") == b_correct)
        return F.sum(when(is_match, col("n_items")).otherwise(0))

    return (
        pairs.groupBy(col("a.model").alias("model_a"), col("b.model").alias("model_b"))
        .agg(
            F.sum("n_items").alias("n_items"),
            count_items(True, True).alias("both_right"),
            count_items(True, False).alias("only_a_right"),
            count_items(False, True).alias("only_b_right"),
            count_items(False, False).alias("both_wrong"),
        )
        .withColumn(
            "accuracy_gap",
            safe_divide(col("only_a_right") - col("only_b_right"), col("n_items")),
        )
    )


def compute_univariate_auroc(
    df: DataFrame, columns: Sequence[str], *, label: str
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and ``auroc`` for each column, using it alone as the score."""
    values = expr(
        f"array({', '.join(f'cast({quote_identifier(name)} AS double)' for name in columns)})"
    )
    unpivoted_df = df.filter(column(label).isin(0, 1)).select(
        column(label).alias("label"), posexplode(values).alias("position", "score")
    )
    names_df = create_local_df(
        df.sparkSession, enumerate(columns), "position int, column_name string"
    )
    auroc_df = metrics.area_under_roc(unpivoted_df, by=["position"])
    return fill_missing_keys(
        names_df, auroc_df, zero=["n_positive", "n_negative", "auroc"]
    ).drop("position")


def rank_candidates(
    fold_metrics: DataFrame,
    *,
    candidate: Sequence[str],
    folds: int,
    tie_order: Sequence[Column],
) -> DataFrame:
    """Rank candidates by mean ``auroc`` over folds 0 to ``folds - 1``, rounded to nine decimals.

    ``mean_auroc`` and ``place`` are null for a candidate with a missing fold.
    """
    has_all_folds = col("n_folds") == folds
    means = (
        fold_metrics.filter(col("fold").between(0, folds - 1))
        .groupBy(*candidate)
        .agg(count("*").cast("int").alias("n_folds"), avg("auroc").alias("mean_auroc"))
        .withColumn("mean_auroc", when(has_all_folds, col("mean_auroc")))
    )
    ranked_df = number_rows(
        means,
        by=[],
        order=[F.round("mean_auroc", 9).desc_nulls_last(), *tie_order],
        out="place",
    )
    return ranked_df.withColumn("place", when(has_all_folds, col("place").cast("int")))
