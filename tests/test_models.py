"""Test training, export, scoring and tuning against Spark ML and pure Python tree traversal."""

import math
from dataclasses import replace

import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import col, expr

from spinney import shipping
from spinney.operators import scoring, tree_sums
from spinney.operators.ensembles import (
    get_classifier,
    export_ensemble,
    merge_forests,
    with_truncated_scores,
)
from spinney.operators.splits import assign_folds
from spinney.operators.training import (
    BoostingParams,
    ForestParams,
    choose_fit_parallelism,
    train,
    train_forest,
    train_gbt,
)
from spinney.sources.model_store import load_ensemble, save_ensemble
from spinney.storage import checkpoint
from tests.helpers import find_leaf, collect_sorted_rows, collect_trees

FEATURES = ["x:1", "x.2", "flag", "constant"]
NO_SHARED_STORAGE = {"tasks_can_read": lambda _: False}


@pytest.fixture(scope="module")
def noisy(spark):
    df = spark.range(900, numPartitions=2).selectExpr(
        "id",
        "round(randn(1), 1) AS `x:1`",
        "int(rand(20) * 6) AS `x.2`",
        "rand(300) < 0.4 AS flag",
        "0 AS constant",
        "randn(4000) AS noise",
    )
    df = df.withColumn(
        "label", expr("int(`x:1` + `x.2` / 3 + int(flag) + noise > 1.5)")
    ).drop("noise")
    return checkpoint(assign_folds(df, "id", seed=1))


@pytest.fixture(scope="module")
def forest(noisy):
    return train_forest(noisy, FEATURES, seed=7, num_trees=6, max_depth=4)


@pytest.fixture(scope="module")
def booster(noisy):
    return train_gbt(noisy, FEATURES, seed=7, num_trees=4)


def collect_column_by_id(df, column):
    return [row[column] for row in df.select("id", column).orderBy("id").collect()]


def collect_feature_vectors(df):
    return [
        [float(row[name]) for name in FEATURES] for row in df.orderBy("id").collect()
    ]


@pytest.mark.parametrize(
    "params", [ForestParams(max_depth=3), BoostingParams(num_trees=3)]
)
def test_classifies_separable_data_perfectly(spark, params):
    df = spark.range(4000).selectExpr(
        "id", "id % 11 AS a", "id % 9 AS b", "int(id % 11 > 4 AND id % 9 < 5) AS label"
    )
    scored_df = scoring.score(
        train(df.filter("id < 3000"), ["a", "b"], params, seed=1),
        df.filter("id >= 3000"),
    )
    assert scored_df.filter("prediction <> label").isEmpty()


@pytest.mark.parametrize(
    "params",
    [
        ForestParams(max_depth=31),
        ForestParams(num_trees=0),
        ForestParams(impurity="variance"),
        BoostingParams(max_bins=0),
        BoostingParams(step_size=0.0),
        BoostingParams(subsampling_rate=0.0),
        BoostingParams(thresholds=()),
        BoostingParams(thresholds=(0.0, 0.0)),
        BoostingParams(loss="squared"),
    ],
)
def test_rejects_invalid_params_before_fitting(noisy, params):
    with pytest.raises(ValueError, match="must"):
        train(noisy, FEATURES, params, seed=1)


@pytest.mark.parametrize(
    "limits",
    [
        {},
        {"MAX_INLINE_NODES": 0},
        {"MAX_INLINE_NODES": 0} | NO_SHARED_STORAGE,
        {"MAX_BROADCAST_NODES": 40},
        {"MAX_INLINE_NODES": 0, "MAX_BROADCAST_NODES": 40} | NO_SHARED_STORAGE,
        {"MAX_BROADCAST_NODES": 9},
    ],
    ids=[
        "expression",
        "shards",
        "arrays",
        "expression passes",
        "array passes",
        "trees in pieces",
    ],
)
@pytest.mark.parametrize(("model", "raw"), [("forest", "raw_1"), ("booster", "margin")])
def test_node_table_scores_match_spark_ml(
    spark, request, monkeypatch, noisy, model, raw, limits
):
    for name, limit in limits.items():
        monkeypatch.setattr(tree_sums, name, limit)
    pipeline = request.getfixturevalue(model)
    df = noisy.withColumn(
        "x:1", expr("CASE id WHEN 0 THEN NULL WHEN 1 THEN double('nan') ELSE `x:1` END")
    )
    actual, expected = (
        scoring.score(scoring_model, df)
        .select("id", raw, "probability", "prediction")
        .orderBy("id")
        .collect()
        for scoring_model in (export_ensemble(spark, pipeline), pipeline)
    )
    assert [tuple(row) for row in actual[:2]] == [
        (0, None, None, None),
        (1, None, None, None),
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert tuple(actual_row) == pytest.approx(tuple(expected_row))


def test_partitioned_tree_supports_children_numbered_before_parents(
    spark, monkeypatch, noisy, booster
):
    model = export_ensemble(spark, booster)
    reversed_id_cols = {
        name: expr(f"IF({name} > 0, 99 - {name}, {name})")
        for name in ("node_no", "left_no", "right_no")
    }
    value_cols = {"margin": scoring.leaf_output(model), "size": col("n_rows")}
    expected = collect_sorted_rows(
        tree_sums.sum_over_trees(noisy, model, value_cols, [1, 2])
    )
    monkeypatch.setattr(tree_sums, "MAX_BROADCAST_NODES", 16)
    assert max(model.tree_sizes[0], model.tree_sizes[1]) > 8
    renumbered_model = replace(model, nodes=model.nodes.withColumns(reversed_id_cols))
    assert (
        collect_sorted_rows(
            tree_sums.sum_over_trees(noisy, renumbered_model, value_cols, [1, 2])
        )
        == expected
    )


def test_votes_match_individual_tree_predictions(spark, noisy, forest):
    sample_df = noisy.filter("id < 120")
    trees = get_classifier(forest).trees
    expected_votes = [
        sum(int(tree.predict(Vectors.dense(x))) for tree in trees)
        for x in collect_feature_vectors(sample_df)
    ]
    scored_df = scoring.score_by_vote(export_ensemble(spark, forest), sample_df)
    assert collect_column_by_id(scored_df, "votes") == expected_votes
    assert 3 in expected_votes
    assert collect_column_by_id(scored_df, "prediction") == [
        int(count > 3) for count in expected_votes
    ]


def test_class_thresholds_shift_decision_boundary(noisy):
    scored_df = scoring.score(
        train_gbt(noisy, FEATURES, seed=1, num_trees=2, thresholds=(0.7, 0.3)), noisy
    )
    assert scored_df.filter("prediction <> int(probability > 0.3)").isEmpty()
    assert not scored_df.filter("prediction = 1 AND probability < 0.5").isEmpty()


@pytest.mark.parametrize("thresholds", [(0.7, 0.3), (2.0, 3.0), (0.0, 1.0)])
def test_saved_model_preserves_thresholds(spark, tmp_path, noisy, thresholds):
    pipeline = train_gbt(noisy, FEATURES, seed=1, num_trees=2, thresholds=thresholds)
    save_ensemble(export_ensemble(spark, pipeline), str(tmp_path), "mine")
    actual_df, expected_df = (
        scoring.score(model, noisy)
        for model in (load_ensemble(spark, str(tmp_path), "mine"), pipeline)
    )
    assert collect_column_by_id(actual_df, "prediction") == collect_column_by_id(
        expected_df, "prediction"
    )


def test_score_by_tree_count_sums_first_n_trees(spark, noisy, booster):
    model = export_ensemble(spark, booster)
    trees = collect_trees(model.nodes)
    assert [tree[0].tree_weight for tree in trees] == [1.0, 0.1, 0.1, 0.1]
    scored_df = scoring.score_by_tree_count(model, noisy, [1, 3, 9])
    for num_trees in (1, 3, 9):
        leaves = [
            [find_leaf(tree, x) for tree in trees[:num_trees]]
            for x in collect_feature_vectors(noisy)
        ]
        margins = [
            sum(leaf.tree_weight * leaf.node_value for leaf in row) for row in leaves
        ]
        assert collect_column_by_id(
            scored_df.filter(col("num_trees") == num_trees), "score"
        ) == pytest.approx(margins)


def test_model_save_load_round_trip(spark, tmp_path, noisy, forest):
    model = export_ensemble(spark, forest, ["no", "yes"])
    save_ensemble(model, str(tmp_path), "mine")
    loaded_model = load_ensemble(spark, str(tmp_path), "mine")
    assert (loaded_model.feature_names, loaded_model.class_labels) == (
        tuple(FEATURES),
        ("no", "yes"),
    )
    assert collect_sorted_rows(
        scoring.score(loaded_model, noisy)
    ) == collect_sorted_rows(scoring.score(model, noisy))
    with pytest.raises(LookupError, match="no model named 'other'"):
        load_ensemble(spark, str(tmp_path), "other")
    with pytest.raises(ValueError, match="missing from the table: flag"):
        scoring.score(loaded_model, noisy.drop("flag"))


def test_merged_forest_averages_all_trees(spark, noisy, forest):
    ensembles = [
        export_ensemble(spark, pipeline)
        for pipeline in (forest, train_forest(noisy, FEATURES, seed=8, num_trees=2))
    ]
    first_scores, second_scores = (
        collect_column_by_id(scoring.score(ensemble, noisy), "raw_1")
        for ensemble in ensembles
    )
    actual = collect_column_by_id(
        scoring.score(merge_forests(ensembles), noisy), "probability"
    )
    assert actual == pytest.approx(
        [(a + b) / 8 for a, b in zip(first_scores, second_scores, strict=True)]
    )


def test_truncated_deep_forest_matches_shallow_forest(spark, noisy):
    # When every split considers all features, the seed alone determines the trees.
    deep_params = ForestParams(
        num_trees=4, max_depth=9, feature_subset="all", impurity="entropy"
    )
    depths = {f"depth_{depth}": depth for depth in (0, 2, 5, 9)}
    truncated_model = with_truncated_scores(
        export_ensemble(spark, train(noisy, FEATURES, deep_params, seed=3)), depths
    )
    sums_df = checkpoint(
        tree_sums.sum_over_trees(
            noisy, truncated_model, {name: col(name) for name in depths}
        )
    )
    for name, depth in depths.items():
        shallow_model = train(
            noisy, FEATURES, replace(deep_params, max_depth=depth), seed=3
        )
        assert collect_column_by_id(sums_df, name) == pytest.approx(
            collect_column_by_id(scoring.score(shallow_model, noisy), "raw_1")
        )


def test_detects_shared_storage_readable_only_by_spark(spark, monkeypatch):
    assert shipping.tasks_can_read(spark)
    monkeypatch.setattr(shipping, "_readable", {})
    monkeypatch.setattr(shipping, "write_file", lambda *_: None)
    monkeypatch.setattr(shipping, "scratch_path", lambda *_: "unknown://store/probe")
    assert not shipping.tasks_can_read(spark)


def test_fits_run_in_parallel_only_with_idle_cores(spark):
    assert [
        choose_fit_parallelism(spark, n_rows, limit=2) for n_rows in (1000, 10**12)
    ] == [2, 1]
