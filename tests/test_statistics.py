"""Test drift, correlation, calibration and AUROC comparison against reference implementations."""

import math
import random
from collections import Counter
from fractions import Fraction
from statistics import correlation, fmean, variance

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spinney.operators import correlation as correlation_module
from spinney.operators import running
from spinney.operators.calibration import apply_calibration, fit_calibration
from spinney.operators.correlation import correlations
from spinney.operators.drift import ks_critical_value, feature_drift
from spinney.operators.frames import create_local_df
from spinney.operators.significance import compare_areas
from tests.helpers import reference_isotonic_fit, session_settings

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def table(spark, columns):
    return create_local_df(
        spark,
        zip(*columns.values(), strict=True),
        ", ".join(f"`{name}` double" for name in columns),
    )


def compute_reference_drift(before, after):
    samples = [
        [value for value in sample if value is not None and math.isfinite(value)]
        for sample in (before, after)
    ]
    counts = (
        *map(len, samples),
        len(before) - len(samples[0]),
        len(after) - len(samples[1]),
    )
    if not all(samples):
        return *counts, None, None

    def compute_ecdf_distance(threshold):
        before_cdf, after_cdf = (
            Fraction(sum(value <= threshold for value in sample), len(sample))
            for sample in samples
        )
        return abs(before_cdf - after_cdf)

    ks_location = max(sorted(samples[0] + samples[1]), key=compute_ecdf_distance)
    return *counts, float(compute_ecdf_distance(ks_location)), ks_location


def test_drift_matches_brute_force_with_ties_signed_zeros_and_empty_sample(spark):
    rng = random.Random(1)
    edge_values = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, -1.0, 5e-324, 1e308]
    columns = {
        "odd": [rng.choices(edge_values, k=size) for size in (120, 60)],
        "a.b": [
            [rng.gauss(mean, 1) for _ in range(size)]
            for mean, size in ((0, 120), (0.5, 60))
        ],
        "zeros": [[0.0] * 120, [-0.0] * 60],
        "value": [[1.0, 2.0, 3.0] * 40, [3.0, 2.0, 1.0] * 20],
        "apart": [[1.0, 2.0] * 60, [3.0] * 60],
        "side": [[1.0] * 120, [math.nan] * 60],
    }
    columns["stretched"] = [list(map(math.exp, sample)) for sample in columns["a.b"]]
    before_df, after_df = (
        table(spark, {name: samples[idx] for name, samples in columns.items()})
        for idx in (0, 1)
    )
    actual = {
        row.feature: row[1:]
        for row in feature_drift(before_df, after_df, list(columns)).collect()
    }
    assert actual == {
        name: compute_reference_drift(*samples) for name, samples in columns.items()
    }
    assert [actual[name][4] for name in ("zeros", "value", "apart", "stretched")] == [
        0,
        0,
        1,
        actual["a.b"][4],
    ]


def test_grouped_drift_matches_brute_force_with_null_and_unmatched_groups(spark):
    rng = random.Random(4)
    values = [None, math.nan, -0.0, 0.0, 1.0, 2.0, 2.5]
    samples = [
        [
            (rng.choice(forms), rng.randrange(2), rng.choice(values), rng.random())
            for _ in range(150)
        ]
        for forms in (["a", "b", None], ["b", "c", None])
    ]
    samples[1].append(("only missing", 0, None, math.inf))
    before_df, after_df = (
        create_local_df(
            spark, sample, "`f.m` string, position int, value double, x double"
        )
        for sample in samples
    )
    actual = feature_drift(
        before_df, after_df, ["value", "x"], by=["f.m", "position"]
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        (
            *group_key,
            feature,
            *compute_reference_drift(
                *[
                    [row[idx] for row in sample if row[:2] == group_key]
                    for sample in samples
                ]
            ),
        )
        for group_key in {row[:2] for sample in samples for row in sample}
        for idx, feature in ((2, "value"), (3, "x"))
    )


def test_grouped_drift_detects_shifts_that_cancel_out_overall(spark):
    df = spark.range(8000, numPartitions=2).selectExpr("id % 20 AS form", "id")
    before_df, after_df = (
        df.selectExpr(
            "form", f"pmod(xxhash64(id, {form}), 1000) + IF(form = {form}, 300, 0) AS x"
        )
        for form in (0, 1)
    )
    has_drift = col("distance") > ks_critical_value(0.001)
    assert feature_drift(before_df, after_df, ["x"]).filter(has_drift).isEmpty()
    assert {
        row.form
        for row in feature_drift(before_df, after_df, ["x"], by=["form"])
        .filter(has_drift)
        .collect()
    } == {0, 1}


def test_drift_avoids_skew_for_high_cardinality_feature(spark, monkeypatch):
    original_with_slices = running._with_slices
    sliced_dfs = []

    def spy_with_slices(*args):
        sliced_dfs.append(original_with_slices(*args))
        return sliced_dfs[-1]

    monkeypatch.setattr(running, "_with_slices", spy_with_slices)
    before_df, after_df = (
        spark.range(start, start + 40_000).selectExpr("id AS x", "true AS y")
        for start in (0, 10_000)
    )
    assert dict(
        feature_drift(before_df, after_df, ["x", "y"])
        .select("feature", "distance")
        .collect()
    ) == {"x": 0.25, "y": 0}
    assert (
        sliced_dfs[0].groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 50_000 / 16
    )


def test_correlations_with_common_and_rare_values_offsets_and_extremes(
    spark, monkeypatch
):
    monkeypatch.setattr(correlation_module, "COMMON_VALUES", 4)
    rng = random.Random(2)
    base_values = [round(rng.gauss(0, 1), 2) for _ in range(400)]
    reference_data = {
        "row": base_values,
        "a.b": [
            -1.0 if n % 3 == 0 else value**3 for n, value in enumerate(base_values)
        ],
        "zeros": [
            1.0 if value > 0.5 else rng.choice([0.0, -0.0]) for value in base_values
        ],
        "far": [float(round(value)) for value in base_values],
        "huge": [-value for value in base_values],
    }
    input_data = reference_data | {
        "far": [1e15 + x for x in reference_data["far"]],
        "huge": [1e307 * x for x in reference_data["huge"]],
    }
    input_data = {
        name: [*values, math.nan]
        for name, values in (input_data | {"constant": [0.1] * 400}).items()
    }
    actual = correlations(table(spark, input_data), list(input_data)).collect()
    assert len(actual) == 15
    for a, b, n_rows, *coefficients in actual:
        methods = [] if b == "constant" else ["linear", "ranked"]
        expected = [
            correlation(reference_data[a], reference_data[b], method=method)
            for method in methods
        ] or [None, None]
        assert (n_rows, coefficients) == (400, pytest.approx(expected, abs=1e-12))


def test_calibration_matches_isotonic_regression_across_partitions(spark):
    rng = random.Random(3)
    scores = [round(rng.random(), rng.choice([1, 3])) for _ in range(3000)]
    pairs = [(score, int(rng.random() < abs(score - 0.3))) for score in scores]
    df = create_local_df(
        spark,
        [*pairs, (math.nan, 1), (math.inf, 0), (0.5, 9), (None, 0)],
        "score double, label int",
    )
    with session_settings(spark, NO_COALESCE_CONF):
        knots = fit_calibration(df)
    query_scores = sorted(
        {*scores, -math.inf, -1.0, -0.0, 0.12345, 0.98765, 7.0, math.inf}
    )
    actual = dict(
        apply_calibration(
            create_local_df(spark, zip(query_scores), "score double"), knots
        ).collect()
    )
    reference_fit = reference_isotonic_fit(pairs)
    probabilities = [actual[score] for score in query_scores]
    assert (
        probabilities
        == sorted(probabilities)
        == pytest.approx(
            np.interp(query_scores, list(reference_fit), list(reference_fit.values()))
        )
    )
    assert fmean(actual[score] for score in scores) == pytest.approx(
        fmean(label for _, label in pairs)
    )
    unscored_df = df.filter("score IS NULL OR isnan(score)")
    assert [
        row.probability for row in apply_calibration(unscored_df, knots).collect()
    ] == [None, None]


def test_auroc_comparison_matches_pairwise_delong_formula(spark):
    rng = random.Random(4)
    labels = [int(n % 3 == 0) for n in range(240)]
    rows = [
        (
            label,
            round(rng.gauss(label, 1), 1),
            rng.choice([-0.0, 0.0, 1.0, float(label)]),
        )
        for label in labels
    ]
    positives, negatives = (
        [row for row in rows if row[0] == label] for label in (1, 0)
    )

    def compute_concordance_gain(positive, negative):
        new, old = (
            (positive[idx] > negative[idx]) + (positive[idx] == negative[idx]) / 2
            for idx in (1, 2)
        )
        return new - old

    gain_by_positive = [
        fmean(compute_concordance_gain(positive, negative) for negative in negatives)
        for positive in positives
    ]
    gain_by_negative = [
        fmean(compute_concordance_gain(positive, negative) for positive in positives)
        for negative in negatives
    ]
    standard_error = math.sqrt(
        variance(gain_by_positive) / 80 + variance(gain_by_negative) / 160
    )
    scored_df = create_local_df(
        spark,
        [*rows, (9, 1.0, 1.0), (1, None, 1.0)],
        "label int, mine double, theirs double",
    )
    actual = compare_areas(scored_df, new="mine", old="theirs")
    assert (*actual[:2], *actual[4:]) == pytest.approx(
        (80, 160, fmean(gain_by_positive), standard_error)
    )
    assert actual.is_better(
        actual.auroc_gain / standard_error - 0.01
    ) and not actual.is_better(actual.auroc_gain / standard_error + 0.01)


@pytest.mark.parametrize("labels", [[], [0, 0, 0], [0, 0, 1]])
def test_auroc_comparison_requires_two_rows_per_class(spark, labels):
    scored_df = create_local_df(spark, zip(labels), "label int").selectExpr(
        "label", "label AS new", "0 AS old"
    )
    actual = compare_areas(scored_df, new="new", old="old")
    assert actual[:2] == (Counter(labels)[1], Counter(labels)[0])
    assert (actual.auroc_gain, actual.standard_error, actual.is_better(0)) == (
        None,
        None,
        False,
    )
