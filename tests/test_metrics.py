"""Test metrics and curves against hand-computed values, brute-force references and Spark ML evaluators."""

import math
import random
from datetime import date, datetime
from functools import partial

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.ml.evaluation import (
    BinaryClassificationEvaluator,
    MulticlassClassificationEvaluator,
)
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, randn

from spinney.operators import comparison, curves, metrics
from spinney.operators.frames import create_local_df, union_all
from spinney.operators.running import number_rows, running_totals
from tests.helpers import (
    brute_force_aupr,
    brute_force_auroc,
    collect_sorted_rows,
    session_settings,
)

TIED_SCORES = [
    (0.9, 1),
    (0.9, 0),
    (0.8, 1),
    (0.6, 1),
    (0.6, 1),
    (0.6, 0),
    (0.4, 0),
    (0.2, 1),
    (0.1, 0),
    (0.1, 0),
]

# Holdout results of a diagnosis random forest: row count per (label, prediction) pair.
DIAGNOSIS_CONFUSION_COUNTS = {(0, 0): 122, (0, 1): 6, (1, 0): 2, (1, 1): 77}


def make_scores_df(spark, pairs):
    return create_local_df(spark, pairs, "score double, label int")


def approx(expected):
    return pytest.approx(expected, abs=1e-6)


@pytest.fixture(scope="module")
def tie_counts(spark):
    return curves.threshold_counts(make_scores_df(spark, TIED_SCORES))


@pytest.fixture(scope="module")
def diagnoses(spark):
    rows = [
        pair for pair, count in DIAGNOSIS_CONFUSION_COUNTS.items() for _ in range(count)
    ]
    return create_local_df(spark, rows, "label int, prediction int")


@pytest.mark.parametrize(
    ("curve", "expected"),
    [
        (curves.thresholds, [0.9, 0.8, 0.6, 0.4, 0.2, 0.1]),
        (
            curves.precision_by_threshold,
            [0.5, 0.666667, 0.666667, 0.571429, 0.625, 0.5],
        ),
        (curves.recall_by_threshold, [0.2, 0.4, 0.8, 0.8, 1.0, 1.0]),
        (
            curves.f1_by_threshold,
            [0.285714, 0.5, 0.727273, 0.666667, 0.769231, 0.666667],
        ),
        (
            partial(curves.fbeta_by_threshold, beta=0.5),
            [0.384615, 0.588235, 0.689655, 0.606061, 0.675676, 0.555556],
        ),
    ],
)
def test_rates_by_threshold(tie_counts, curve, expected):
    assert [
        row[-1] for row in sorted(curve(tie_counts).collect(), reverse=True)
    ] == approx(expected)


def test_curves_include_endpoints(tie_counts):
    pr, roc = (
        sorted(map(tuple, curve(tie_counts).collect()))
        for curve in (curves.pr_curve, curves.roc_curve)
    )
    assert (len(pr), pr[0]) == (7, (0, None, 0.0, 0.5))
    assert (len(roc), roc[0], roc[-2:]) == (
        8,
        (0, None, 0.0, 0.0),
        [(6, 0.1, 1.0, 1.0), (7, None, 1.0, 1.0)],
    )


@pytest.mark.parametrize(
    ("pairs", "auroc", "aupr"),
    [
        (TIED_SCORES, 0.7, 0.602976),
        ([(0.3, 1), (0.7, 1)], 1.0, 1.0),
        ([(0.3, 0), (0.7, 0)], 0.0, 0.0),
        ([(0.5, 1), (0.5, 0), (0.5, 0), (0.5, 0)], 0.5, 0.25),
        (
            [(0.0, 1), (-0.0, 0), (math.nan, 1), (None, 0), (0.9, 9), (0.9, None)],
            0.5,
            0.5,
        ),
    ],
)
def test_auc_metrics(spark, pairs, auroc, aupr):
    actual = metrics.compute_auc_metrics(make_scores_df(spark, pairs)).first()
    assert (actual.auroc, actual.aupr) == approx((auroc, aupr))


def test_empty_input_returns_null_metrics_and_empty_curves(spark):
    empty_df = make_scores_df(spark, []).withColumn("prediction", lit(0))
    assert collect_sorted_rows(metrics.evaluation_report(empty_df)) == [
        (0, 0, None, None, None)
    ]
    counts_df = curves.threshold_counts(empty_df)
    assert curves.roc_curve(counts_df).isEmpty()
    assert curves.find_best_thresholds(counts_df, {"f1": 1}).isEmpty()


def test_hard_prediction_metrics(diagnoses):
    actual = metrics.compute_prediction_metrics(diagnoses).first()
    assert (actual.precision, actual.recall, actual.auroc, actual.aupr) == approx(
        (0.927711, 0.974684, 0.963904, 0.920799)
    )
    assert metrics.accuracy(diagnoses).first().accuracy == approx(0.961353)
    assert metrics.error_rate(diagnoses).first().error_rate == approx(8 / 207)
    assert collect_sorted_rows(metrics.confusion_matrix(diagnoses)) == [
        (*cell, count) for cell, count in DIAGNOSIS_CONFUSION_COUNTS.items()
    ]


def test_swapping_label_and_prediction_swaps_precision_and_recall(diagnoses):
    actual = metrics.compute_prediction_metrics(
        diagnoses, label="prediction", prediction="label"
    ).first()
    assert (actual.precision, actual.recall, actual.auroc, actual.aupr) == approx(
        (0.974684, 0.927711, 0.955791, 0.953947)
    )


def test_confusion_matrix_with_three_string_classes(spark):
    df = create_local_df(
        spark,
        [("a", "a"), ("a", "c"), ("b", "c"), ("z", "a")],
        "truth string, guess string",
    )
    options = {"label": "truth", "prediction": "guess", "classes": ("a", "b", "c")}
    cells = collect_sorted_rows(metrics.confusion_matrix(df, **options))
    assert (len(cells), [cell for cell in cells if cell[2]]) == (
        9,
        [("a", "a", 1), ("a", "c", 1), ("b", "c", 1)],
    )
    assert metrics.accuracy(df, **options).first().accuracy == approx(1 / 3)


def test_evaluation_report_matches_exact_spark_evaluators(spark):
    df = spark.range(20_000, numPartitions=5).select(
        F.round(randn(1), 3).alias("score"), randn(2).alias("noise")
    )
    df = df.selectExpr(
        "score",
        "double(score + noise > 1) AS label",
        "double(score > 0.5) AS prediction",
    )
    actual = metrics.evaluation_report(df).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0)
    assert actual.auroc == pytest.approx(
        evaluator.setMetricName("areaUnderROC").evaluate(df), abs=1e-12
    )
    assert actual.aupr == pytest.approx(
        evaluator.setMetricName("areaUnderPR").evaluate(df), abs=1e-12
    )
    assert actual.accuracy == pytest.approx(
        MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df)
    )


SCORES = st.one_of(st.floats(allow_nan=False), st.sampled_from([0.0, -0.0, 0.5, 1.0]))


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.lists(st.tuples(SCORES, st.integers(0, 1)), min_size=1, max_size=25),
        min_size=10,
        max_size=20,
    )
)
def test_grouped_auc_matches_brute_force(spark, groups):
    rows = [
        (group_id or None, *pair)
        for group_id, pairs in enumerate(groups)
        for pair in pairs
    ]
    for actual in metrics.compute_auc_metrics(
        create_local_df(spark, rows, "part int, score double, label int"), by=["part"]
    ).collect():
        pairs = groups[actual.part or 0]
        assert (actual.auroc, actual.aupr) == pytest.approx(
            (brute_force_auroc(pairs), brute_force_aupr(pairs))
        )


@pytest.fixture(scope="module")
def hard_to_bin(spark):
    """Binning edge cases: rare positives, many ties, narrow and wide ranges, a single class and inverted scores."""
    distributions = {
        "rare": ("u < 0.002", "IF(label = 1, 2.5, 0) + z"),
        "tied": ("u < 0.3", "IF(v < 0.6, 0D, round(label + z))"),
        "narrow": ("u < 0.5", "0.5 + (label + z) * 1e-13"),
        "wide": (
            "u < 0.4",
            "IF(v < 0.01, double('inf'), sign(z) * exp(150 * abs(label + z)))",
        ),
        "no positives": ("false", "z"),
        "no negatives": ("true", "z"),
        "reversed": ("u < 0.1", "z - 3 * label"),
    }
    random_df = spark.range(30_000, numPartitions=3).selectExpr(
        "rand(1) AS u", "rand(20) AS v", "randn(300) AS z"
    )
    dfs = [
        random_df.selectExpr("*", f"int({label_expr}) AS label").selectExpr(
            f"'{name}' AS shape", "label", f"{score_expr} AS score"
        )
        for name, (label_expr, score_expr) in distributions.items()
    ]
    return union_all(dfs)


def test_approximate_auc_is_within_error_bounds(hard_to_bin):
    exact_by_shape = {
        row.shape: row
        for row in metrics.compute_auc_metrics(hard_to_bin, by=["shape"]).collect()
    }
    approximate_rows = metrics.approximate_auc_metrics(
        hard_to_bin, by=["shape"]
    ).collect()
    assert len(approximate_rows) == len(exact_by_shape)
    for actual in approximate_rows:
        expected = exact_by_shape[actual.shape]
        assert (actual.n_positive, actual.n_negative) == (
            expected.n_positive,
            expected.n_negative,
        )
        assert abs(actual.auroc - expected.auroc) <= 0.0005, actual.shape
        assert abs(actual.aupr - expected.aupr) <= 0.01, actual.shape


def test_approximate_auc_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(metrics, "MAX_BROADCAST_GROUPS", 0)
    actual = metrics.approximate_auc_metrics(make_scores_df(spark, TIED_SCORES)).first()
    assert (actual.auroc, actual.aupr) == approx((0.7, 0.602976))


def test_downsampled_roc_curve_is_subset_with_bounded_size_and_error(hard_to_bin):
    counts_df = curves.threshold_counts(hard_to_bin, by=["shape"])
    full_pdf = curves.rates_by_threshold(
        counts_df, fpr=curves.false_positive_rate(), tpr=curves.recall()
    ).toPandas()
    downsampled_pdf = curves.downsample_roc_curve(counts_df).toPandas()
    for shape, curve in full_pdf.sort_values("threshold", ascending=False).groupby(
        "shape"
    ):
        sampled_curve = downsampled_pdf[downsampled_pdf["shape"] == shape].set_index(
            "threshold"
        )[["fpr", "tpr"]]
        curve = curve.set_index("threshold")[["fpr", "tpr"]]
        assert len(sampled_curve) <= 1000
        assert {curve.index[0], curve.index[-1]} <= set(sampled_curve.index)
        assert curve.loc[sampled_curve.index].equals(sampled_curve)
        assert (
            curve - sampled_curve.reindex(curve.index).ffill()
        ).abs().max().max() <= 0.005


def test_cumulative_auroc_matches_pooled_months(spark):
    rng = random.Random(7)
    months = [
        date(1999, 12, 1),
        *(date(2024, month, 1) for month in (1, 2, 3, 5, 8, 9, 12)),
    ]
    rows = [
        (rng.choice(months), round(rng.random(), 1), rng.randrange(2))
        for _ in range(300)
    ]
    df = create_local_df(
        spark,
        [
            ("m", datetime(month.year, month.month, 28, 23), score, label, 1)
            for month, score, label in rows
        ],
        "model string, time timestamp_ntz, score double, label int, prediction int",
    )
    actual = comparison.evaluate_by_month(df, time="time", by=["model"]).collect()
    assert sorted(row.month_start for row in actual) == months
    for row in actual:
        assert row.auroc == pytest.approx(
            brute_force_auroc([r[1:] for r in rows if r[0] == row.month_start])
        )
        assert row.auroc_to_date == pytest.approx(
            brute_force_auroc([r[1:] for r in rows if r[0] <= row.month_start])
        )


def test_running_totals_with_ties_and_null_group(spark):
    rows = [
        (None, 1.0, 1),
        (None, 1.0, 2),
        (None, math.inf, 4),
        ("a", -math.inf, 8),
        ("a", 0.0, 16),
    ]
    df = create_local_df(spark, rows, "key string, at double, x int")
    totals_df = running_totals(df, by=["key"], order="at", sums=["x"])
    assert sorted(
        map(tuple, totals_df.select("x", "x_running", "x_tied", "x_total").collect())
    ) == [
        (1, 7, 3, 7),
        (2, 7, 3, 7),
        (4, 4, 4, 7),
        (8, 24, 8, 24),
        (16, 16, 16, 24),
    ]


def test_rows_are_numbered_across_partitions(spark):
    df = spark.range(5000, numPartitions=7).withColumn("part", col("id") % 2)
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        numbered_rows = number_rows(
            df, by=["part"], order=[desc("id")], out="place"
        ).collect()
    assert sorted((row.id, row.place) for row in numbered_rows) == [
        (n, 2500 - n // 2) for n in range(5000)
    ]
