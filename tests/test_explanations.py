"""Test Shapley values, partial dependence, missing features and permutations against reference implementations."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import combinations, product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from spinney.operators import (
    attribution,
    interactions,
    permutation,
    tree_arrays,
    tree_sums,
    what_if,
)
from spinney.operators.dependence import partial_dependence
from spinney.operators.ensembles import BOOSTED, FOREST, Ensemble
from spinney.operators.frames import create_local_df
from spinney.operators.incomplete import score_with_bounds
from spinney.operators.leaf_paths import LeafPaths
from spinney.operators.scoring import score
from spinney.operators.shuffling import permute
from spinney.operators.splits import ROW_KEY
from spinney.plans import explanations, model_reports_sql
from spinney.sources.tables import AUDIT_FEATURES
from tests.helpers import (
    brute_force_auroc,
    get_query_plan,
    collect_sorted_rows,
    session_settings,
    sql_rows,
    collect_trees,
)

FEATURES = ["x:1", "x.2", "score", "pos", "unused"]
VALUES = [-1.0, -0.0, 0.0, 0.5, 1.0, 2.0, 3.0]
NODE_SCHEMA = (
    "tree_no int, node_no int, tree_weight double, feature_no int, threshold double, left_no int, right_no int, "
    "n_rows bigint, node_value double"
)


@pytest.fixture(scope="module")
def forest(spark):
    """Generate random trees, including single-leaf trees, repeated and contradictory splits, and empty nodes."""
    rng, nodes = random.Random(11), []
    for tree_no, depth in enumerate([0, 1, 3, 4, 6, 6]):
        weight, stack = rng.random(), [(0, depth)]
        while stack:
            node_no, remaining_depth = stack.pop()
            split = (-1, 0.0, -1, -1)
            if remaining_depth and (node_no < 3 or rng.random() < 0.7):
                split = (
                    rng.randrange(4),
                    rng.choice([-1.0, 0.0, 0.7, 0.8, 2.0]),
                    2 * node_no + 1,
                    2 * node_no + 2,
                )
                stack += [(child, remaining_depth - 1) for child in split[2:]]
            nodes.append(
                (
                    tree_no,
                    node_no,
                    weight,
                    *split,
                    rng.choice([0, 1, 5, 40]),
                    rng.random(),
                )
            )
    return Ensemble.from_nodes(
        FOREST, FEATURES, (0, 1), create_local_df(spark, nodes, NODE_SCHEMA)
    )


@pytest.fixture(params=["forest, broadcast", "boosted, in shards"])
def model(request, monkeypatch, forest):
    if request.param.startswith("forest"):
        return forest
    monkeypatch.setattr(tree_sums, "MAX_INLINE_NODES", 0)
    monkeypatch.setattr(tree_arrays, "NODES_PER_SHARD", 40)
    return replace(forest, kind=BOOSTED)


def generate_random_rows(n_rows, values=VALUES):
    rng = random.Random(n_rows)
    return [rng.choices(values, k=len(FEATURES)) for _ in range(n_rows)]


def table(spark, rows, labels=None):
    records = [(i, labels[i] if labels else i % 2, *x) for i, x in enumerate(rows)]
    return create_local_df(
        spark,
        records,
        "id int, label int, " + ", ".join(f"`{name}` double" for name in FEATURES),
    )


def make_value_function(model):
    """Return a function that scores a row from a subset of known features by recursively traversing each tree."""
    trees = collect_trees(model.nodes)

    def traverse(tree, node, x, known):
        if node.left_no < 0:
            return node.node_value * (
                1 / len(trees) if model.kind == FOREST else node.tree_weight
            )
        left = tree[node.left_no]
        right = tree[node.right_no]
        if node.feature_no in known:
            return traverse(
                tree, left if x[node.feature_no] <= node.threshold else right, x, known
            )
        left_fraction = (
            left.n_rows / (left.n_rows + right.n_rows)
            if left.n_rows + right.n_rows
            else 0.5
        )
        return left_fraction * traverse(tree, left, x, known) + (
            1 - left_fraction
        ) * traverse(tree, right, x, known)

    return lambda x, known=range(len(FEATURES)): sum(
        traverse(tree, tree[0], x, known) for tree in trees
    )


def shapley_value(value_fn, x, feature):
    others = [other for other in range(len(x)) if other != feature]
    return fmean(
        fmean(
            value_fn(x, {*subset, feature}) - value_fn(x, subset)
            for subset in combinations(others, size)
        )
        for size in range(len(x))
    )


def test_contributions_match_brute_force_shapley_values(spark, model):
    rows = generate_random_rows(40)
    value_fn = make_value_function(model)
    invalid_rows = [[None, 1.0, 1.0, 1.0, 1.0], [1.0, 1.0, 1.0, 1.0, math.inf]]
    actual = (
        attribution.explain(model, table(spark, rows + invalid_rows).coalesce(2))
        .orderBy("id")
        .collect()
    )
    for x, row in zip(rows, actual, strict=False):
        assert row.contributions == pytest.approx(
            [shapley_value(value_fn, x, j) for j in range(5)], abs=1e-13
        )
        assert (row.baseline, row.score) == pytest.approx(
            (value_fn(x, ()), value_fn(x))
        )
        assert math.fsum(row.contributions) == pytest.approx(
            row.score - row.baseline, abs=1e-13
        )
        assert row.contributions[-1] == 0
    assert [(row.contributions, row.baseline, row.score) for row in actual[-2:]] == [
        (None, None, None)
    ] * 2


def interaction_indices(value_fn, x):
    def compute_interaction_index(a, b):
        others = [other for other in range(len(x)) if other not in (a, b)]
        return fmean(
            fmean(
                value_fn(x, {*subset, a, b})
                - value_fn(x, {*subset, a})
                - value_fn(x, {*subset, b})
                + value_fn(x, subset)
                for subset in combinations(others, size)
            )
            for size in range(len(x) - 1)
        )

    return {
        (FEATURES[a], FEATURES[b]): compute_interaction_index(a, b)
        for a, b in combinations(range(len(x)), 2)
    }


def test_interactions_and_summary_match_brute_force(spark, model):
    rows = generate_random_rows(30)
    value_fn = make_value_function(model)
    expected = [interaction_indices(value_fn, x) for x in rows]
    df = table(
        spark, [*rows, [None, 1.0, 1.0, 1.0, 1.0], [1.0, 1.0, 1.0, 1.0, math.inf]]
    ).coalesce(3)

    actual = (
        interactions.strongest_interactions(model, df, n=99).orderBy("id").collect()
    )
    assert [row.interactions for row in actual[-2:]] == [None, None]
    for expected_by_pair, row in zip(expected, actual, strict=False):
        actual_by_pair = {(a, b): value for a, b, value in row.interactions}
        assert dict.fromkeys(expected_by_pair, 0) | actual_by_pair == pytest.approx(
            expected_by_pair, abs=1e-13
        )
        assert list(actual_by_pair.values()) == sorted(
            filter(None, actual_by_pair.values()), key=abs, reverse=True
        )

    summary = {
        row[:2]: row[2:]
        for row in interactions.interaction_summary(model, df).collect()
    }
    assert summary.keys() == expected[0].keys() and summary["pos", "unused"] == (
        30,
        0,
        0,
        0,
    )
    for pair, stats in summary.items():
        values = [expected_by_pair[pair] for expected_by_pair in expected]
        assert stats == pytest.approx(
            (30, fmean(values), fmean(map(abs, values)), max(map(abs, values))),
            abs=1e-13,
        )


def test_interactions_avoid_shuffle_and_are_independent_of_chunk_size(
    spark, forest, monkeypatch, capsys
):
    rows = generate_random_rows(50)
    assert "Exchange" not in get_query_plan(
        interactions.strongest_interactions(forest, table(spark, rows)), capsys
    )
    paths = LeafPaths.of(forest)
    (unchunked,) = interactions._interactions(paths, np.array(rows))
    monkeypatch.setattr(interactions, "VALUES_AT_ONCE", 70)
    chunks = list(interactions._interactions(paths, np.array(rows)))
    assert max(chunk.size for chunk in chunks) == 70 and np.array_equal(
        np.hstack(chunks), unchunked
    )


def test_single_feature_model_has_no_interactions(spark):
    leaves = [
        (0, node_no, 1.0, -1, 0.0, -1, -1, 1, node_no - 1.0) for node_no in (1, 2)
    ]
    nodes_df = create_local_df(
        spark, [(0, 0, 1.0, 0, 0.5, 1, 2, 2, 0.5), *leaves], NODE_SCHEMA
    )
    stump = Ensemble.from_nodes(FOREST, ["id"], (0, 1), nodes_df)
    df = spark.range(2)
    assert [
        row.interactions
        for row in interactions.strongest_interactions(stump, df).collect()
    ] == [[], []]
    assert interactions.interaction_summary(stump, df).collect() == []


def test_explanations_are_identical_across_batch_sizes(spark, forest):
    df = table(spark, generate_random_rows(300))
    expected = (
        attribution.explain(forest, df.coalesce(1))
        .filter("id < 8")
        .orderBy("id")
        .collect()
    )
    assert (
        attribution.explain(forest, df.filter("id < 8").repartition(8))
        .orderBy("id")
        .collect()
        == expected
    )


def test_quadrature_stays_exact_on_a_path_with_many_features():
    rng = np.random.default_rng(1)
    cover_fractions = rng.uniform(0.8, 1, 70)
    conditions_met = rng.random((70, 200)) < 0.98
    totals = attribution.compute_leaf_contributions(
        attribution._shapley_values, 1.0, conditions_met, cover_fractions
    ).sum(axis=0)
    assert totals == pytest.approx(
        conditions_met.all(axis=0) - cover_fractions.prod(), abs=1e-12
    )


def test_review_explanations_do_not_shuffle_after_explode(spark, tiny_dir, capsys):
    plan = get_query_plan(
        explanations.review_score_explanations(spark, tiny_dir), capsys
    ).split("\n\n")[0]
    assert plan.count("Exchange") == 1
    assert (
        plan.index("Generate") < plan.index("ArrowEvalPython") < plan.index("Exchange")
    )


def test_partial_dependence_matches_rescoring_with_replaced_feature(spark, model):
    rows = generate_random_rows(60)
    value_fn = make_value_function(model)
    expected = {}
    nodes = [node for tree in collect_trees(model.nodes) for node in tree.values()]
    for j, name in enumerate(FEATURES):
        bounds = [
            -math.inf,
            *sorted({node.threshold for node in nodes if node.feature_no == j}),
            math.inf,
        ]
        for interval_no, (low, high) in enumerate(
            zip(bounds, bounds[1:], strict=False)
        ):
            interval_labels = [i % 2 for i, x in enumerate(rows) if low < x[j] <= high]
            mean_score = fmean(value_fn([*x[:j], high, *x[j + 1 :]]) for x in rows)
            endpoints = [
                bound if math.isfinite(bound) else None for bound in (low, high)
            ]
            expected[name, interval_no] = pytest.approx(
                (*endpoints, mean_score, len(interval_labels), sum(interval_labels))
            )
    actual = partial_dependence(model, table(spark, [*rows, [math.nan] * 5])).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    assert any(row.n_rows == 0 for row in actual)


def test_partial_dependence_does_not_join_explode_or_shuffle_input(
    spark, tiny_dir, capsys
):
    plan = get_query_plan(
        explanations.forest_partial_dependence(spark, tiny_dir), capsys
    ).split("\n\n")[0]
    input_plan = plan.partition("MapInArrow")[2]
    assert "Scan" in input_plan and not any(
        operator in input_plan for operator in ("Join", "Generate", "Exchange")
    )


def get_feature_intervals(model):
    """Return the (lower, upper) bounds of the intervals between each feature's split thresholds."""
    nodes = [node for tree in collect_trees(model.nodes) for node in tree.values()]
    thresholds_by_feature = [
        sorted({node.threshold for node in nodes if node.feature_no == j})
        for j in range(len(FEATURES))
    ]
    return [
        list(zip([-math.inf, *thresholds], [*thresholds, math.inf], strict=True))
        for thresholds in thresholds_by_feature
    ]


def test_counterfactuals_match_exhaustive_interval_search(spark, model):
    rows = generate_random_rows(60, [*VALUES, -0.5, 0.7, 0.75])
    value_fn = make_value_function(model)
    intervals = get_feature_intervals(model)
    cutoff = fmean(map(value_fn, rows))
    invalid_rows = [[None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [math.inf] * 5]
    actual = (
        what_if.counterfactuals(model, table(spark, rows + invalid_rows), cutoff)
        .orderBy("id")
        .collect()
    )
    for x, row in zip(rows, actual, strict=False):
        expected = []
        for j, name in enumerate(FEATURES):
            candidates = [
                (high if high < x[j] else low, value_fn([*x[:j], high, *x[j + 1 :]]))
                for low, high in intervals[j]
            ]
            if class_flips := [
                candidate
                for candidate in candidates
                if (candidate[1] > cutoff) != (value_fn(x) > cutoff)
            ]:
                bound, new_score = min(
                    class_flips,
                    key=lambda candidate, value=x[j]: abs(candidate[0] - value),
                )
                expected.append(
                    (
                        name,
                        x[j],
                        "at_most" if bound < x[j] else "above",
                        bound,
                        pytest.approx(new_score),
                    )
                )
        assert (row.score, list(map(tuple, row.changes))) == (
            pytest.approx(value_fn(x)),
            expected,
        )
    assert {change.direction for row in actual[:-3] for change in row.changes} == {
        "at_most",
        "above",
    }
    assert [(row.score, row.changes) for row in actual[-3:]] == [(None, None)] * 3


def test_counterfactuals_use_model_class_thresholds(spark, model):
    df = table(spark, generate_random_rows(60))
    mean_probability = score(model, df).agg(avg("probability")).first()[0]
    adjusted_model = replace(
        model, thresholds=(3 * (1 - mean_probability), 3 * mean_probability)
    )
    scored = (
        score(adjusted_model, df)
        .select("probability" if model.kind == FOREST else "margin", "prediction")
        .collect()
    )
    assert {
        (value > what_if._get_decision_threshold(adjusted_model), prediction)
        for value, prediction in scored
    } == {(0, 0), (1, 1)}


def test_counterfactuals_are_independent_of_chunk_size(forest, monkeypatch):
    args = LeafPaths.of(forest), 0.5, np.array(generate_random_rows(30))
    expected = what_if._nearest_turns(*args)
    monkeypatch.setattr(what_if, "MAX_CURVE_POINTS", 1)
    np.testing.assert_array_equal(what_if._nearest_turns(*args), expected)


def test_counterfactuals_avoid_shuffle(spark, forest, capsys):
    assert "Exchange" not in get_query_plan(
        what_if.counterfactuals(forest, table(spark, generate_random_rows(5))), capsys
    )


def test_local_effects_match_rescoring_adjacent_rows_across_each_threshold(
    spark, model
):
    rows = generate_random_rows(60, [-1.0, -0.0, 0.5, 3.0])
    value_fn = make_value_function(model)
    expected = {}
    for j, (name, intervals) in enumerate(
        zip(FEATURES, get_feature_intervals(model), strict=True)
    ):
        accumulated_effect = 0
        for (low, threshold), (_, high) in zip(intervals, intervals[1:], strict=False):
            adjacent_rows = [x for x in rows if low < x[j] <= high]
            deltas = [
                value_fn([*x[:j], high, *x[j + 1 :]])
                - value_fn([*x[:j], threshold, *x[j + 1 :]])
                for x in adjacent_rows
            ]
            accumulated_effect += fmean(deltas or [0])
            expected[name, threshold] = pytest.approx(
                (len(deltas), fmean(deltas) if deltas else None, accumulated_effect)
            )
    actual = what_if.local_effects(
        model, table(spark, [*rows, [math.nan] * 5])
    ).collect()
    assert (
        len(actual) == len(expected)
        and {row[:2]: row[2:] for row in actual} == expected
    )
    assert any(row.n_rows == 0 for row in actual)


def test_score_bounds_hold_for_any_values_of_missing_features(spark, model):
    rows = generate_random_rows(50, [*VALUES, None, math.nan, -math.inf])
    value_fn = make_value_function(model)
    for x, row in zip(
        rows,
        score_with_bounds(model, table(spark, rows)).orderBy("id").collect(),
        strict=True,
    ):
        known = [
            j for j, value in enumerate(x) if value is not None and math.isfinite(value)
        ]
        assert (row.n_missing, row.score) == (
            5 - len(known),
            pytest.approx(value_fn(x, known)),
        )
        imputed_scores = map(
            value_fn,
            product(*[[x[j]] if j in known else [-2, 0.75, 3] for j in range(5)]),
        )
        assert all(
            row.lower_bound - 1e-12 <= score <= row.upper_bound + 1e-12
            for score in imputed_scores
        )
        assert row.lower_bound <= row.score <= row.upper_bound
        assert row.n_missing or row.lower_bound == row.upper_bound


def test_permutation_is_bijective_across_partitions_and_depends_only_on_keys_and_seed(
    spark,
):
    def get_permuted_ids(n_partitions, seed):
        df = spark.range(6000, numPartitions=n_partitions)
        return [
            source_id
            for _, source_id in sorted(
                permute(df, col("id"), key="id", seed=seed, out="donor").collect()
            )
        ]

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        permuted_ids = get_permuted_ids(3, seed=1)
    assert sorted(permuted_ids) == list(range(6000))
    partition_pair_counts = Counter(
        (row_id // 2000, source_id // 2000)
        for row_id, source_id in enumerate(permuted_ids)
    )
    assert len(partition_pair_counts) == 9 and all(
        abs(count - 6000 / 9) < 80 for count in partition_pair_counts.values()
    )
    assert get_permuted_ids(7, seed=1) == permuted_ids != get_permuted_ids(3, seed=2)


def test_importances_match_brute_force_auroc_of_permuted_rows(spark, forest):
    rows = [[*x[:3], 1.0, x[4]] for x in generate_random_rows(150)]
    value_fn = make_value_function(forest)
    labels = [int(value_fn(x) + 0.02 * (i % 7) > 0.55) for i, x in enumerate(rows)]
    keyed_df = table(spark, rows, labels).withColumn(ROW_KEY, col("id"))
    permuted_ids = dict(
        permute(keyed_df, col("id"), key=ROW_KEY, seed=5, out="donor")
        .select("id", "donor")
        .collect()
    )

    def compute_auroc(permuted_feature):
        permuted_rows = [
            [rows[permuted_ids[i] if j == permuted_feature else i][j] for j in range(5)]
            for i in range(len(rows))
        ]
        return brute_force_auroc(
            [
                (round(value_fn(x), 9), label)
                for x, label in zip(permuted_rows, labels, strict=True)
            ]
        )

    actual = (
        permutation.permutation_importances(forest, keyed_df, seed=5)
        .orderBy("place")
        .collect()
    )
    assert {row.feature: row.shuffled_auroc for row in actual} == pytest.approx(
        dict(zip(FEATURES, map(compute_auroc, range(5))))
    )
    assert all(
        (row.n_rows, row.base_auroc) == (150, pytest.approx(compute_auroc(None)))
        for row in actual
    )
    assert [row.feature for row in actual if row.importance == 0] == ["pos", "unused"]
    assert [row.importance for row in actual] == sorted(
        (row.importance for row in actual), reverse=True
    )


def test_audit_forest_permutation_importances(spark, small_dir):
    report_df = explanations.permutation_importances(spark, small_dir)
    ranked = report_df.orderBy("place").collect()
    expected_metrics = {
        row[0]: row
        for row in sql_rows(model_reports_sql.STORED_MODEL_EVALUATION, small_dir)
    }["qa_forest"]
    assert (ranked[0].n_rows, ranked[0].base_auroc) == pytest.approx(
        (expected_metrics[1], expected_metrics[3])
    )
    assert {row.feature for row in ranked[:2]} == {
        "confirmed_matches_alleged_injury",
        "i_27",
    }
    assert ranked == sorted(
        ranked, key=lambda row: (-row.importance, AUDIT_FEATURES.index(row.feature))
    )
    assert next(row.importance for row in ranked if row.feature == "i_13") == 0
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert collect_sorted_rows(
            explanations.permutation_importances(spark, small_dir)
        ) == collect_sorted_rows(report_df)


def test_importances_are_zero_for_empty_input(spark, forest):
    actual = (
        permutation.permutation_importances(forest, table(spark, []), seed=1)
        .orderBy("place")
        .collect()
    )
    assert list(map(tuple, actual)) == [
        (name, 0, 0, 0, 0, rank) for rank, name in enumerate(FEATURES, start=1)
    ]
