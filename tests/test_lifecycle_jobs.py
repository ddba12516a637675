"""Tests for model lifecycle jobs: extracts, backtests, inspection, promotion and calibration."""

import csv
import math
from collections import Counter
from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from spinney import storage
from spinney.operators import backtesting
from spinney.operators.ensembles import export_ensemble
from spinney.operators.features import ColumnRoles
from spinney.operators.frames import create_local_df
from spinney.operators.splits import ROW_KEY, assign_split
from spinney.operators.training import ForestParams, train
from spinney.plans import audit_forest, calibrated_scoring, promotion
from spinney.plans.audit_forest_sql import BACKTEST_SIZES
from spinney.plans.model_reports_sql import AUDITS
from spinney.plans.review_scoring_sql import FOREST_SOFT_SCORES, tree_traversal_ctes
from spinney.sources import model_store
from spinney.sources.model_store import current_version, load_ensemble, save_ensemble
from spinney.sources.tables import read_keyed_parquet, read_table
from tests.helpers import (
    assert_matches_sql,
    brute_force_auroc,
    reference_isotonic_fit,
    read_report,
    collect_sorted_rows,
    sql_rows,
    count_usable_audits,
)

SMALL_FOREST = ForestParams(num_trees=4, max_depth=3)


def test_split_ignores_file_name_codec_and_row_groups_and_assigns_duplicates_independently(
    spark, awkward_dir, tmp_path
):
    audits = pq.read_table(f"{awkward_dir}/claim_audits.parquet")
    pq.write_table(audits, tmp_path / "first.parquet", compression="snappy")
    pq.write_table(
        audits, tmp_path / "renamed.parquet", compression="zstd", row_group_size=50
    )
    first, second = (
        collect_sorted_rows(
            assign_split(read_keyed_parquet(spark, str(path)), ROW_KEY, seed=1).select(
                "id_audit_ticket", "split"
            )
        )
        for path in tmp_path.iterdir()
    )
    assert first == second
    most_duplicated_ticket = Counter(ticket for ticket, _ in first).most_common(1)[0][0]
    assert 0.6 < first.count((most_duplicated_ticket, "train")) / 201 < 0.8


def test_row_keys_support_map_columns(spark, tmp_path):
    spark.range(5).selectExpr("map('k', id) AS `a.b`").write.parquet(f"{tmp_path}/maps")
    assert (
        read_keyed_parquet(spark, f"{tmp_path}/maps").select(ROW_KEY).distinct().count()
        == 5
    )


def test_temporary_scratch_removes_only_files_created_in_its_context(spark):
    existing_df = storage.stage(spark.range(3))
    with storage.temporary_scratch(spark):
        path = storage.scratch_path(spark, "inner")
        storage.write_table(existing_df, path)
    assert not storage.list_folder(spark, path) and existing_df.count() == 3


def test_audit_forest_backtest(spark, small_dir):
    quarters_df = storage.checkpoint(audit_forest.qa_backtest_job(spark, small_dir))
    assert_matches_sql(
        quarters_df.drop("accuracy", "auroc", "aupr"), BACKTEST_SIZES, small_dir
    )
    for row in quarters_df.collect():
        has_both_classes = (
            0 < row.n_train_failures < row.n_train
            and 0 < row.n_test_failures < row.n_test
        )
        assert [value is not None for value in row[-3:]] == [has_both_classes] * 3
        assert row.n_train < 2000 or row.n_test < 500 or row.auroc > 0.8


def test_backtest_handles_empty_input(spark, empty_dir):
    assert audit_forest.qa_backtest_job(spark, empty_dir).isEmpty()


def test_time_splits_read_input_once_and_train_only_on_available_labels(
    spark, tmp_path
):
    march = datetime(1969, 3, 31, 23, 59, 59, 999_999)
    april = datetime(1969, 4, 1)
    july = datetime(2024, 7, 1)
    timestamp_pairs = [
        (march, march),
        (march, april),
        (march, None),
        (None, march),
        (april, march),
        (july, july),
    ]
    schema = "id int, label int, seen timestamp_ntz, judged timestamp_ntz"
    df = create_local_df(
        spark, [(i, i % 2, *pair) for i, pair in enumerate(timestamp_pairs)], schema
    )
    splits = backtesting.build_expanding_splits(
        storage.write_table(df, f"{tmp_path}/t"), time="seen", known=["judged"]
    )
    for file in tmp_path.glob("t/*.parquet"):
        file.write_bytes(b"")
    periods = splits.periods
    ids = [
        [
            sorted(row.id for row in get_split(period).collect())
            for get_split in (splits.train, splits.test)
        ]
        for period in periods
    ]
    assert ids == [[[], [0, 1, 2]], [[0], [4]], [[0, 1, 4], [5]]]
    assert [
        (period.n_train, period.n_train_positive, period.n_test) for period in periods
    ] == [(0, 0, 3), (1, 0, 1), (3, 1, 1)]


def test_backtest_has_no_future_leakage_and_returns_nulls_for_single_class_periods(
    spark,
):
    df = spark.range(1000).selectExpr(
        f"id AS {ROW_KEY}",
        "make_date(2020 + int(id % 5), 1 + int(id % 12), 1) AS day",
        "abs(hash(id)) % 10 AS x",
        "IF(id % 5 = 3, 0, int(x + abs(hash(id, 1)) % 6 > 7)) AS label",
    )

    def run_backtest(input_df):
        return collect_sorted_rows(
            backtesting.backtest(
                input_df, ["x"], SMALL_FOREST, time="day", period="year", seed=1
            )
        )

    early_results = run_backtest(df.filter("year(day) < 2023"))
    full_results = run_backtest(df.repartition(3))
    assert full_results[:3] == early_results
    assert [(row[0], row[-2] is None) for row in full_results] == [
        (date(2020 + n, 1, 1), n in (0, 3)) for n in range(5)
    ]


def test_only_better_forest_is_promoted_and_interrupted_run_publishes_nothing(
    spark, tmp_path, monkeypatch
):
    df = spark.range(900).selectExpr(
        f"id AS {ROW_KEY}", "id % 10 AS x", "int(x + abs(hash(id)) % 5 > 6) AS failed"
    )
    baseline_model = train(
        df, ["x"], ForestParams(num_trees=1, max_depth=0), label="failed", seed=1
    )
    save_ensemble(export_ensemble(spark, baseline_model), f"{tmp_path}/first", "mine")
    publish_dir = f"{tmp_path}/published"
    options = {"params": SMALL_FOREST}

    def run_promotion(model_dir):
        return promotion.retrain_and_promote(
            df, ColumnRoles("failed"), model_dir, "mine", publish_dir, **options
        ).collect()

    assert current_version(spark, publish_dir) is None
    test_rows = [
        row for row in run_promotion(f"{tmp_path}/first") if row.split == "test"
    ]
    auroc = brute_force_auroc([(row.new_score, row.label) for row in test_rows])
    assert test_rows[0].promoted and test_rows[0].auroc_gain == pytest.approx(
        auroc - 0.5
    )
    promoted_version = current_version(spark, publish_dir)
    decision = spark.read.parquet(f"{promoted_version}/decision").first()
    assert decision.n_test_positive + decision.n_test_negative == len(test_rows)
    assert (decision.new_auroc, decision.old_auroc) == pytest.approx((auroc, 0.5))

    def write_nodes_then_fail(_, nodes_df, model_dir):
        storage.write_table(nodes_df, f"{model_dir}/ensemble_nodes.parquet")
        raise InterruptedError

    options["params"] = ForestParams(num_trees=1, max_depth=1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(model_store, "save_model_tables", write_nodes_then_fail)
        run_promotion(promoted_version)
    assert current_version(spark, publish_dir) == promoted_version

    assert not run_promotion(promoted_version)[0].promoted
    latest_version = current_version(spark, publish_dir)
    assert (
        latest_version.endswith("version-000003")
        and load_ensemble(spark, latest_version, "mine").n_trees
        == SMALL_FOREST.num_trees
    )


def test_calibrated_scores_match_isotonic_fit_on_audits(spark, awkward_dir, tmp_path):
    actual = calibrated_scoring.qa_calibrated_scoring_job(
        spark, awkward_dir, output=str(tmp_path)
    ).collect()
    scored_sql = f"WITH RECURSIVE {AUDITS}, {tree_traversal_ctes('audits', 'qa_forest')} FROM audits JOIN scores USING (row_id)"
    isotonic_fit = reference_isotonic_fit(
        sql_rows(f"{scored_sql} SELECT round(share, 9), label", awkward_dir)
    )
    scores = {
        row[1:3]: round(row[5], 9)
        for row in sql_rows(FOREST_SOFT_SCORES, awkward_dir)
        if row[0] == "qa_forest"
    }
    assert len(actual) == len(scores)
    for row in actual:
        expected = scores[row[:2]], np.interp(
            scores[row[:2]], list(isotonic_fit), list(isotonic_fit.values())
        )
        assert (row.score, row.probability) == pytest.approx(expected)
    n_audits = read_table(spark, awkward_dir, "claim_audits").count()
    assert (
        read_report(spark, tmp_path, "unusable_audits").count()
        == n_audits - count_usable_audits(awkward_dir).total()
    )
    assert not {
        row[:2] for row in read_report(spark, tmp_path, "unusable_reviews").collect()
    } & set(scores)
    with pytest.raises(ValueError, match="calibrates 'qa_forest', not 'qa_boost'"):
        calibrated_scoring.score_calibrated(
            spark.range(1), [], awkward_dir, "qa_boost", f"{tmp_path}/calibration"
        )


def test_calibration_handles_empty_input(spark, empty_dir):
    assert calibrated_scoring.qa_calibrated_scoring_job(spark, empty_dir).isEmpty()
