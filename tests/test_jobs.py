"""End-to-end tests of training jobs, covering row counts, reports and accuracy on held-out rows."""

import bz2
import math
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from spinney import cli, storage
from spinney.operators import scoring
from spinney.operators.ensembles import get_input_features
from spinney.operators.features import ColumnRoles
from spinney.operators.splits import ROW_KEY
from spinney.operators.training import BoostingParams
from spinney.plans import audit_boosting, audit_forest, diagnosis
from spinney.plans.intake_sql import BIOPSY_LABELED_POINTS, FINITE_FEATURES
from spinney.plans.preparation import audit_examples, extract_examples
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import (
    AUDIT_FEATURES,
    EXTRACT_ROLES,
    HEADER_NAMES,
    to_header_roles,
    read_keyed_table,
    read_table,
)
from tests.helpers import (
    brute_force_auroc,
    held_out,
    read_report,
    collect_sorted_rows,
    run_sql,
    sql_rows,
    count_usable_audits,
)

TOP_FEATURES = {"confirmed_matches_alleged_injury", "i_27"}


def export_csv(spark, data_dir, table_name, **options):
    path = storage.scratch_path(spark, table_name)
    read_table(spark, data_dir, table_name).withColumnsRenamed(HEADER_NAMES).write.csv(
        path, header=True, **options
    )
    return path


def test_diagnosis_from_files(spark, small_dir, tmp_path):
    lines = pq.read_table(f"{small_dir}/biopsy_lines.parquet")["line"].to_pylist()
    output_dir = tmp_path / "out"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.data").write_bytes(
        "".join(f"{line}\n" for line in lines[:3000]).encode()
    )
    (tmp_path / "in" / "b.data.bz2").write_bytes(
        bz2.compress("".join(f"{line}\n" for line in lines[3000:]).encode())
    )
    metrics = diagnosis.run_diagnosis(
        spark, str(tmp_path / "in"), output=str(output_dir)
    ).first()

    labels = run_sql(BIOPSY_LABELED_POINTS, small_dir)["label"].to_pylist()
    assert (metrics.n_lines, metrics.n_usable, metrics.n_positive) == (
        len(lines),
        len(labels),
        sum(labels),
    )
    assert (
        metrics.n_usable - metrics.n_train
        == metrics.n_test
        == metrics.tp + metrics.fp + metrics.fn + metrics.tn
    )
    assert metrics.accuracy > 0.85
    recall = metrics.tp / (metrics.tp + metrics.fn)
    precision = metrics.tp / (metrics.tp + metrics.fp)
    base_rate = (metrics.tp + metrics.fn) / metrics.n_test
    assert metrics.auroc == pytest.approx(
        (recall + metrics.tn / (metrics.tn + metrics.fp)) / 2
    )
    assert metrics.aupr == pytest.approx(
        recall * precision + (1 - recall) * (precision + base_rate) / 2
    )

    assert (
        read_report(spark, output_dir, "rejected_lines").count()
        == metrics.n_lines - metrics.n_usable
    )
    cells = collect_sorted_rows(read_report(spark, output_dir, "confusion_matrix"))
    assert [cell[-1] for cell in cells] == [
        metrics.tn,
        metrics.fp,
        metrics.fn,
        metrics.tp,
    ]
    threshold_metrics = (
        read_report(spark, output_dir, "threshold_metrics")
        .filter("threshold = 1")
        .first()
    )
    assert threshold_metrics.f05 == pytest.approx(
        1.25 * precision * recall / (0.25 * precision + recall)
    )
    assert [
        read_report(spark, output_dir, name).count()
        for name in ("pr_curve", "roc_curve")
    ] == [3, 4]
    assert (
        load_ensemble(spark, str(output_dir / "model"), "diagnosis_forest").n_trees
        == 20
    )
    with pytest.raises(FileExistsError, match="choose a new folder"):
        diagnosis.run_diagnosis(spark, str(tmp_path / "in"), output=str(output_dir))


def test_single_class_diagnosis_has_null_auroc_and_aupr(spark):
    lines_df = spark.range(60).selectExpr(
        "concat(id, ',1,2,3,4,5,6,7,8,', id % 9, ',2') AS line"
    )
    metrics = diagnosis.forest_from_lines(lines_df).table.first()
    assert (metrics.n_positive, metrics.accuracy, metrics.auroc, metrics.aupr) == (
        0,
        1.0,
        None,
        None,
    )


def test_diagnosis_votes(spark, small_dir):
    rows = diagnosis.diagnosis_forest_votes(spark, small_dir).collect()
    points = {
        point["line_id"]: point
        for point in run_sql(BIOPSY_LABELED_POINTS, small_dir).to_pylist()
    }
    assert sorted(row[:2] for row in rows) == sorted(
        (key, point["label"]) for key, point in points.items()
    )
    test_rows = held_out(rows, "votes", "prediction")
    assert all(
        0 <= row.votes <= 20 and row.prediction == (row.votes > 10) for row in test_rows
    )
    assert sum(row.prediction == row.label for row in test_rows) > 0.85 * len(test_rows)
    votes = {(tuple(points[row.line_id]["features"]), row.votes) for row in test_rows}
    assert len(votes) == len(dict(votes))

    curve = {
        point.threshold: point
        for point in diagnosis.diagnosis_vote_curves(spark, small_dir).collect()
    }
    assert set(curve) == {row.votes for row in test_rows}
    for threshold, point in curve.items():
        flagged_labels = [row.label for row in test_rows if row.votes >= threshold]
        assert point.precision == pytest.approx(
            sum(flagged_labels) / len(flagged_labels)
        )
        assert point.recall == pytest.approx(
            sum(flagged_labels) / sum(row.label for row in test_rows)
        )


def test_diagnosis_curves(spark, small_dir):
    points = (
        diagnosis.diagnosis_probability_curves(spark, small_dir)
        .orderBy(desc("threshold"))
        .collect()
    )
    roc_points = [(0, 0), *((point.fpr, point.recall) for point in points)]
    assert roc_points[-1] == (1, 1)
    assert (
        sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in pairwise(roc_points))
        > 0.9
    )


def test_default_forest(spark, small_dir, tmp_path):
    rows = audit_forest.qa_default_forest_job(
        spark, small_dir, output=str(tmp_path)
    ).collect()
    assert Counter(
        (row.id_audit_ticket, row.label) for row in rows
    ) == count_usable_audits(small_dir)
    test_rows = held_out(rows, "probability", "prediction")
    assert all(row.prediction == (row.probability > 0.5) for row in test_rows)
    auroc = brute_force_auroc([(row.probability, row.label) for row in test_rows])
    assert auroc > 0.8
    assert read_report(spark, tmp_path, "test_metrics").first().auroc == pytest.approx(
        auroc
    )
    assert {
        row.feature
        for row in read_report(spark, tmp_path, "feature_importances").collect()
    } == set(AUDIT_FEATURES)
    assert {row.feature for row in read_report(spark, tmp_path, "trees").collect()} <= {
        None,
        *AUDIT_FEATURES,
    }
    n_audits = read_table(spark, small_dir, "claim_audits").count()
    assert len(rows) + read_report(spark, tmp_path, "unusable_rows").count() == n_audits


def test_feature_importances(spark, small_dir):
    ranked = (
        audit_forest.forest_feature_importances(spark, small_dir)
        .orderBy("place")
        .collect()
    )
    assert {row.feature for row in ranked[:2]} == TOP_FEATURES
    assert [
        row.feature for row in sorted(ranked, key=lambda row: row.position)
    ] == AUDIT_FEATURES
    assert sum(row.importance for row in ranked) == pytest.approx(1)
    assert next(row.importance for row in ranked if row.feature == "i_13") == 0


def test_tree_listing_of_newly_trained_forest(spark, awkward_dir):
    nodes = {
        (row.tree_no, row.path): row
        for row in audit_forest.forest_tree_listing(spark, awkward_dir).collect()
    }
    assert {tree for tree, _ in nodes} == set(range(20))
    for (tree, path), node in nodes.items():
        assert node.parent_no == (nodes[tree, path[:-1]].node_no if path else None)
        leaf_counts = (
            [nodes[tree, path + side].n_leaves for side in "LR"]
            if node.feature
            else [1]
        )
        assert node.n_leaves == sum(leaf_counts)


def test_feature_elimination(spark, small_dir):
    steps = (
        audit_forest.forest_feature_elimination(spark, small_dir)
        .orderBy("round_no")
        .collect()
    )
    assert [step.n_features for step in steps] == [32, 16, 8, 4]
    for previous_features, step in zip(
        [AUDIT_FEATURES, *(step.features for step in steps)], steps, strict=False
    ):
        assert step.features == [
            name for name in previous_features if name in step.features
        ]
        assert TOP_FEATURES <= set(step.features)
        assert step.test_auroc > 0.78


def test_learning_curve_increases_training_fraction_with_fixed_test_set(
    spark, small_dir
):
    points = (
        audit_forest.forest_learning_curve(spark, small_dir, percents=(2, 50, 100))
        .orderBy("n_train")
        .collect()
    )
    sizes = audit_examples(spark, small_dir).split(1234).sizes()
    assert [point.n_test for point in points] == [sizes["n_test"]] * 3
    assert [point.n_train / sizes["n_train"] for point in points] == pytest.approx(
        [0.02, 0.5, 1], abs=0.02
    )
    assert points[-1].auroc > max(points[0].auroc, 0.8)


def test_both_learners_beat_majority_class_baseline(spark, small_dir):
    metrics_by_learner = {
        row.learner: row
        for row in audit_forest.forest_versus_boosting(spark, small_dir).collect()
    }
    baseline = metrics_by_learner.pop("majority")
    assert baseline.n_usable == count_usable_audits(small_dir).total()
    assert (baseline.auroc, baseline.aupr) == pytest.approx(
        (0.5, baseline.n_test_positive / baseline.n_test)
    )
    assert sorted(metrics_by_learner) == ["boosted", "forest"]
    for metrics in metrics_by_learner.values():
        assert metrics[1:4] == baseline[1:4]
        assert metrics.accuracy > baseline.accuracy
        assert metrics.auroc > 0.8


def test_reloaded_pipeline_scores_every_revision_once(spark, awkward_dir, tmp_path):
    scores_df = audit_forest.train_save_and_score(
        spark, awkward_dir, output=str(tmp_path)
    )
    sql = (
        f"SELECT DISTINCT id_review, id_version, {FINITE_FEATURES} FROM pending_reviews"
    )
    expected = sorted(sql_rows(sql, awkward_dir))
    assert sorted(row[:3] for row in collect_sorted_rows(scores_df)) == expected
    assert scores_df.filter(
        "scorable <> (probability IS NOT NULL) OR prediction <> int(probability > 0.5)"
    ).isEmpty()

    reviews_df = read_table(spark, awkward_dir, "pending_reviews")
    in_memory_model = audit_forest.forest_on_all_audits(spark, awkward_dir)
    assert get_input_features(in_memory_model) == AUDIT_FEATURES
    columns = ["id_review", "id_version", "probability"]
    assert collect_sorted_rows(
        scoring.score(in_memory_model, reviews_df).select(columns).distinct()
    ) == collect_sorted_rows(scores_df.select(columns))
    with pytest.raises(ValueError, match="missing from the table: i_3"):
        audit_forest.score_with_saved_pipeline(
            reviews_df.drop("i_3"), str(tmp_path / "pipeline"), ["id_review"]
        )


def test_boosting_decodes_a_majority_positive_label(spark, small_dir, tmp_path):
    path = export_csv(spark, small_dir, "claim_audits_clean")
    rows = audit_boosting.run_boosted_trees(
        spark, path, to_header_roles(EXTRACT_ROLES), output=str(tmp_path)
    ).collect()
    assert {(row.HasQAFailure, row.label_index) for row in rows} == {
        ("yes", 0),
        ("no", 1),
    }
    test_rows = held_out(rows, "prediction", "predicted_label")
    assert {(row.predicted_label, row.prediction) for row in test_rows} == {
        ("yes", 0),
        ("no", 1),
    }
    error_rate = sum(
        row.predicted_label != row.HasQAFailure for row in test_rows
    ) / len(test_rows)
    assert error_rate < 0.28
    assert [*{row.test_error for row in rows}] == pytest.approx([error_rate])
    assert [
        len(row.features) for row in read_report(spark, tmp_path, "preview").collect()
    ] == [32] * 5
    assert load_ensemble(
        spark, str(tmp_path / "model"), "boosted_trees"
    ).class_labels == ("yes", "no")


def test_reloaded_booster_matches_job_predictions_and_scores_positive_class(
    spark, tiny_dir, tmp_path
):
    extract_df = read_keyed_table(spark, tiny_dir, "claim_audits_clean")
    extract_df = extract_df.filter("has_qa_failure = 'yes' OR id_audit_ticket % 3 > 0")
    job = audit_boosting.boosted_trees(
        extract_df,
        EXTRACT_ROLES,
        params=audit_boosting.CAUTIOUS_BOOSTING,
        keep=[ROW_KEY],
    )
    test_df = job.save(str(tmp_path)).filter("split = 'test'")
    model = load_ensemble(spark, str(tmp_path / "model"), "boosted_trees")
    assert (model.class_labels, model.positive_class) == (("yes", "no"), 0)

    scored_df = scoring.score(model, extract_df.join(test_df, ROW_KEY, "left_semi"))
    assert collect_sorted_rows(
        scored_df.select(ROW_KEY, "predicted_label")
    ) == collect_sorted_rows(test_df.select(ROW_KEY, "predicted_label"))
    rows = scored_df.collect()
    assert all(
        (row.predicted_label == "yes") == row.prediction == (row.probability > 0.3)
        for row in rows
    )
    assert any(0.3 < row.probability < 0.5 for row in rows)


@pytest.mark.parametrize("name", ["ok", "label"])
def test_boosting_accepts_boolean_label(spark, name):
    df = spark.range(400).selectExpr("id % 10 AS x", f"id % 10 < 7 AS {name}")
    result = audit_boosting.boosted_trees(
        df, ColumnRoles(name), params=BoostingParams(num_trees=2)
    )
    test_df = result.table.filter("split = 'test'").select(
        name, "label_index", "predicted_label", "test_error"
    )
    assert collect_sorted_rows(test_df.distinct()) == [
        (False, 1, "false", 0.0),
        (True, 0, "true", 0.0),
    ]


def test_boosting_on_single_class_predicts_that_class(spark):
    df = spark.range(100).selectExpr("id AS x", "'yes' AS y")
    roles = ColumnRoles("y", classes=("no", "yes"))
    test_df = audit_boosting.boosted_trees(
        df, roles, params=BoostingParams(num_trees=2)
    ).table.filter("split = 'test'")
    assert collect_sorted_rows(
        test_df.select("predicted_label", "test_error").distinct()
    ) == [("yes", 0)]


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to train on"):
        audit_forest.forest_feature_importances(spark, empty_dir)


def test_boosted_listing_counts_rows_exactly(spark, awkward_dir):
    listing_df = audit_boosting.boosted_tree_listing(spark, awkward_dir)
    nodes = {(row.tree_no, row.node_no): row for row in listing_df.collect()}
    targets_by_node = {key: [] for key in nodes}
    for row in extract_examples(spark, awkward_dir).rows.collect():
        for tree in range(10):
            node = nodes[tree, 0]
            while True:
                targets_by_node[tree, node.node_no].append(2 * row.label - 1)
                if node.feature is None:
                    break
                node = nodes[
                    tree,
                    (
                        node.left_no
                        if row[node.feature] <= node.threshold
                        else node.right_no
                    ),
                ]
    for key, node in nodes.items():
        assert node.n_rows == len(targets_by_node[key]) >= 10
        assert node.tree_weight == (0.1 if node.tree_no else 1)
        if node.tree_no == 0 and node.feature is None:
            assert node.leaf_value == pytest.approx(
                sum(targets_by_node[key]) / node.n_rows
            )


def test_boosting_with_options(spark, small_dir):
    rows = audit_boosting.boosted_trees_with_options(spark, small_dir).collect()
    assert Counter(
        (row.id_audit_ticket, row.label) for row in rows
    ) == count_usable_audits(small_dir)
    test_rows = held_out(rows, "margin", "probability", "prediction")
    assert [row.probability for row in test_rows] == pytest.approx(
        [1 / (1 + math.exp(-2 * row.margin)) for row in test_rows]
    )
    assert all(row.prediction == (row.probability > 0.3) for row in test_rows)
    assert brute_force_auroc([(row.margin, row.label) for row in test_rows]) > 0.8


def assert_only_best_candidate_tested(candidates):
    (best,) = [row for row in candidates if row.is_best]
    assert best.cv_auroc == max(row.cv_auroc or 0 for row in candidates)
    assert all(
        (row.test_auroc is None) == (row.test_aupr is None) == (row != best)
        for row in candidates
    )
    assert best.test_auroc > 0.8
    return best


def test_cli_trains_scores_and_evaluates(spark, tmp_path, monkeypatch, capsys):
    # Use a separate scratch directory for the CLI, since other tests still need this process's default one.
    monkeypatch.setattr(storage, "_SCRATCH_NAME", "command-line")
    df = spark.range(600).selectExpr(
        "id", "id % 7 AS x", "IF(id % 7 > 3, 'bad', 'fine') AS verdict"
    )
    df.write.csv(str(tmp_path / "in"), header=True)
    source_dir, trained_dir, scored_dir = (
        str(tmp_path / name) for name in ("in", "trained", "scored")
    )

    cli.main(
        [
            "forest",
            source_dir,
            trained_dir,
            "--label",
            "verdict",
            "--classes",
            "fine",
            "bad",
            "--keep",
            "id",
        ]
    )
    cli.main(
        [
            "score",
            source_dir,
            scored_dir,
            "--model",
            f"{trained_dir}/model",
            "--name",
            "default_forest",
        ]
    )
    cli.main(["evaluate", f"{trained_dir}/result", str(tmp_path / "report")])
    assert (
        read_report(spark, tmp_path, "scored")
        .filter("predicted_label = verdict")
        .count()
        == 600
    )
    assert read_report(spark, tmp_path, "report").first()[2:] == (1.0, 1.0, 1.0)
    assert "auroc" in capsys.readouterr().out
    assert (
        storage.list_committed_tables(
            spark, f"{storage.get_shared_folder(spark)}/command-line"
        )
        == []
    )


def test_clear_scratch_removes_only_its_own_checkpoints(spark, monkeypatch):
    def list_checkpoints():
        return set(storage.list_folder(spark, spark.sparkContext.getCheckpointDir()))

    monkeypatch.setattr(storage, "_SCRATCH_NAME", "cleared")
    external_df = spark.range(3).checkpoint()
    initial_checkpoints = list_checkpoints()
    storage.checkpoint(spark.range(5))
    assert list_checkpoints() > initial_checkpoints
    storage.clear_scratch(spark)
    assert list_checkpoints() == initial_checkpoints
    assert external_df.count() == 3
