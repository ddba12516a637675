"""Test conformal p-values against a reference implementation, and verdicts against the guaranteed error rates."""

import math
import random

import pytest

from spinney.operators import conformal
from spinney.operators.conformal import conformal_p_values, conformal_verdict
from spinney.operators.frames import create_local_df

SCORES = [None, math.nan, math.inf, -0.0, 0.0, -3.0, 0.25, 0.5, 1.0]


def is_finite(score):
    return score is not None and math.isfinite(score)


def reference_p_values(score, calibration_rows):
    if not is_finite(score):
        return None, None
    negatives, positives = (
        [
            score,
            *(
                x
                for label, x in calibration_rows
                if label == class_label and is_finite(x)
            ),
        ]
        for class_label in (0, 1)
    )
    return sum(x >= score for x in negatives) / len(negatives), sum(
        x <= score for x in positives
    ) / len(positives)


@pytest.mark.parametrize(
    ("labels", "max_broadcast"), [([0, 0, 1, 9, None], 100), ([0], 0), ([None], 100)]
)
def test_p_values_match_reference_with_ties_non_finite_scores_and_missing_classes(
    spark, monkeypatch, labels, max_broadcast
):
    monkeypatch.setattr(conformal, "MAX_BROADCAST_SCORES", max_broadcast)
    rng = random.Random(5)
    scores = [*SCORES, *SCORES, -9.0, 0.3, 9.0]
    calibration_rows = [(rng.choice(labels), rng.choice(SCORES)) for _ in range(200)]
    calibration_df = create_local_df(
        spark, calibration_rows, "failed int, `risk.1` double"
    )
    test_df = create_local_df(
        spark, enumerate(scores), "threshold int, `risk.1` double"
    )
    result_df = conformal_p_values(
        test_df, calibration_df, label="failed", score="risk.1"
    )
    assert result_df.columns == [*test_df.columns, "p_negative", "p_positive"]
    assert [row[2:] for row in result_df.orderBy("threshold").collect()] == [
        reference_p_values(x, calibration_rows) for x in scores
    ]


def test_error_rates_hold_on_new_rows_under_label_shift(spark):
    def make_scored_df(start, positive_interval):
        df = spark.range(start, start + 30_000).selectExpr(
            "id", f"int(id % {positive_interval} = 0) AS label"
        )
        return df.selectExpr(
            "label", "pmod(xxhash64(id), 100000) / 1e5 + 0.4 * label AS score"
        )

    verdicts_df = conformal_p_values(
        make_scored_df(30_000, 2), make_scored_df(0, 5)
    ).withColumn("verdict", conformal_verdict(0.02, 0.1))
    rates = {
        row[:2]: row[2] / 15_000
        for row in verdicts_df.groupBy("label", "verdict").count().collect()
    }
    assert (rates[1, "no"], rates[0, "yes"]) == pytest.approx((0.02, 0.1), abs=0.008)
    assert rates[0, "no"] > 0.4 and rates[1, "yes"] > 0.45


def test_class_is_rejected_when_p_value_equals_error_rate(spark):
    cases = {
        (0.5, 0.5): "open",
        (0.05, 0.5): "yes",
        (0.5, 0.05): "no",
        (0.01, 0.01): "unusual",
        (None, None): None,
    }
    p_values_df = create_local_df(spark, cases, "p_negative double, p_positive double")
    assert {
        row[:2]: row[2]
        for row in p_values_df.withColumn("verdict", conformal_verdict()).collect()
    } == cases
    with pytest.raises(ValueError, match="between 0 and 1"):
        conformal_verdict(miss_rate=5)
