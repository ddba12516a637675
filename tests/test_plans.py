"""Test physical plan properties whose effects are only visible at scale."""

import re

import pytest
from pyspark.sql import functions as F

from spinney.operators import curves, metrics, running, scoring
from spinney.plans import (
    intake,
    model_reports,
    preparation,
    review_scoring,
    score_reports,
)
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import AUDIT_FEATURES, read_table
from spinney.storage import broadcast_if_small, checkpoint
from tests.helpers import get_query_plan, session_settings


@pytest.mark.parametrize(
    "query",
    [
        intake.biopsy_labeled_points,
        intake.audit_required_not_null,
        intake.audit_feature_vectors,
        preparation.seeded_train_test_split,
        review_scoring.forest_hard_votes,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, capsys, query
):
    assert not re.search(
        "Exchange|Python|Arrow", get_query_plan(query(spark, tiny_dir), capsys)
    )


@pytest.mark.parametrize(
    "query",
    [
        score_reports.roc_curve,
        score_reports.evaluation_by_month,
        score_reports.paired_model_comparison,
        review_scoring.forest_soft_scores,
        model_reports.leaf_audit_counts,
    ],
)
def test_reports_avoid_single_partition_stages_and_cross_joins(
    spark, tiny_dir, capsys, query
):
    assert not re.search(
        "SinglePartition|Cartesian|NestedLoop|Python",
        get_query_plan(query(spark, tiny_dir), capsys),
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, capsys):
    plan = get_query_plan(score_reports.accuracy_and_error(spark, tiny_dir), capsys)
    assert "ReadSchema: struct<model_name:string,prediction:int,label:int>" in plan
    assert "PushedFilters: [In(label, [0,1]), In(prediction, [0,1])]" in plan
    plan = get_query_plan(
        model_reports.boosted_class_thresholds(spark, tiny_dir), capsys
    )
    assert re.search(r"PushedFilters: .*IsNotNull\(i_27\)", plan)
    assert "cnt_muts" not in plan


def test_riskiest_reviews_applies_window_limit_before_shuffle(spark, tiny_dir, capsys):
    assert re.search(
        r"row_number\(\), 10, Partial",
        get_query_plan(review_scoring.riskiest_reviews(spark, tiny_dir), capsys),
    )


def test_lines_are_split_once(spark, tiny_dir, capsys):
    assert (
        get_query_plan(intake.biopsy_labeled_points(spark, tiny_dir), capsys).count(
            "split("
        )
        == 1
    )


def test_score_filter_does_not_duplicate_tree_expressions(spark, tiny_dir, capsys):
    scored_df = scoring.score(
        load_ensemble(spark, tiny_dir, "qa_boost"),
        read_table(spark, tiny_dir, "pending_reviews"),
    )
    renamed_df = scored_df.withColumnsRenamed(
        {name: f"{name}_" for name in AUDIT_FEATURES}
    )
    high_risk_df = renamed_df.filter("probability > 0.5")
    assert get_query_plan(high_risk_df, capsys).count("SPARK_PARTITION_ID()") == 1
    assert (
        checkpoint(high_risk_df).count() == scored_df.filter("prediction = 1").count()
    )


def test_large_group_with_narrow_score_range_avoids_skew(spark):
    df = spark.range(200_000).selectExpr(
        "'only' AS model", "int(id % 2) AS label", "0.5 + id * 1e-15 AS score"
    )
    sliced_df = running._with_slices(
        curves.count_labels_by_score(df, by=["model"]), "threshold"
    )
    assert (
        sliced_df.groupBy("_slice").count().agg(F.max("count")).first()[0]
        < 200_000 / 16
    )


def test_threshold_counts_are_readable_after_source_and_cache_loss(spark, tmp_path):
    source_dir = tmp_path / "scores"
    spark.range(1000).selectExpr(
        "int(id % 2) AS label", "id / 7 AS score"
    ).write.parquet(str(source_dir))
    counts_df = curves.threshold_counts(spark.read.parquet(str(source_dir)))
    for file in source_dir.glob("*.parquet"):
        file.write_bytes(b"")
    spark.catalog.clearCache()
    assert counts_df.agg(F.max("tp"), F.max("point_no")).first() == (500, 1000)


def test_large_join_side_is_not_broadcast(spark, capsys):
    for limit, strategy in [(100, "BroadcastHashJoin"), (99, "SortMergeJoin")]:
        assert strategy in get_query_plan(
            spark.range(1000).join(broadcast_if_small(spark.range(100), limit), "id"),
            capsys,
        )


def test_label_lookup_is_broadcast_with_auto_broadcast_disabled(
    spark, tiny_dir, capsys
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "SortMergeJoin" not in get_query_plan(
            preparation.label_index_and_decode(spark, tiny_dir), capsys
        )


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (review_scoring.forest_soft_scores, "pending_reviews"),
        (model_reports.soft_versus_hard_voting, "claim_audits"),
        (model_reports.leaf_audit_counts, "claim_audits"),
    ],
)
def test_multiple_models_share_one_scan(spark, tiny_dir, capsys, query, table):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        assert (
            get_query_plan(query(spark, tiny_dir), capsys).count(f"{table}.parquet]")
            == 1
        )


def test_quantile_sketch_preserves_scan_parallelism(spark, capsys):
    positives_df = spark.range(100_000, numPartitions=40).selectExpr(
        "0 AS _group", "double(id) AS score"
    )
    boundaries_df = metrics._compute_bin_boundaries(positives_df)
    assert "Coalesce" not in get_query_plan(boundaries_df, capsys)
    finite_boundaries = boundaries_df.first().boundaries[1:-1]
    assert (
        max(
            high - low
            for low, high in zip(
                [0, *finite_boundaries], [*finite_boundaries, 99_999], strict=True
            )
        )
        <= 100
    )
