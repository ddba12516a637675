"""Tests for hard-negative mining against brute-force pairwise scoring with Python integers."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from spinney.llm import hard_negatives, shared_lists
from spinney.llm.hard_negatives import mine_hard_negatives
from spinney.llm.queries import hard_negative_triples
from spinney.llm.shared_lists import HIGHEST, LOWEST, Points
from spinney.operators.frames import create_local_df
from spinney.sources.tables import read_table
from tests.llm.corpus import collect_multiset, with_colliding_columns


def reference_triplets(
    rows, anchor_stride, n_positives=5, n_negatives=3, percent_range=(50, 95)
):
    points = {}
    for vec_id, vector, label in rows:
        if None not in (vec_id, vector, label) and all(
            x is not None and abs(x) < 1e9 for x in vector
        ):
            point = label, [math.floor(256 * x) for x in vector]
            points[vec_id] = min(point, points.get(vec_id, point))
    triplets = Counter()
    for anchor, (label, vector) in (
        point for point in points.items() if point[0] % anchor_stride == 0
    ):
        scores = {
            other: sum(map(int.__mul__, vector, point[1]))
            for other, point in points.items()
            if other != anchor
        }
        ranked = sorted(scores, key=lambda other: (-scores[other], other))
        for positive in [other for other in ranked if points[other][0] == label][
            :n_positives
        ]:
            low, high = (percent * scores[positive] for percent in percent_range)
            in_range = (other for other in ranked if low <= 100 * scores[other] <= high)
            negatives = [other for other in in_range if points[other][0] != label][
                :n_negatives
            ]
            for rank, negative in enumerate(negatives, start=1):
                triplets[
                    anchor, positive, rank, negative, scores[positive], scores[negative]
                ] += 1
    return triplets


def table(spark, rows, label_type="int"):
    embeddings_df = create_local_df(
        spark, rows, f"vec_id long, embedding array<double>, label {label_type}"
    )
    return with_colliding_columns(embeddings_df).withColumns(
        dict.fromkeys(["vector", "block", "is_anchor"], lit("mine"))
    )


def make_points(vectors, labels):
    return Points(
        np.arange(len(vectors)),
        labels,
        vectors.astype(np.float64),
        np.linalg.norm(vectors, axis=1),
    )


def test_triplets_match_reference_on_embeddings_table(spark, small_dir):
    embeddings_df = read_table(spark, small_dir, "embeddings")
    expected = reference_triplets(
        embeddings_df.select("vec_id", "embedding", "label").collect(), 50
    )
    assert (
        expected
        and collect_multiset(hard_negative_triples(embeddings_df), "*") == expected
    )


def test_handles_ties_duplicates_and_edge_cases_across_blocks_and_shards(
    spark, monkeypatch
):
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_CLUSTER", 10)
    rng = random.Random(2)
    rows = [
        (n, [rng.randint(-3, 3) / 256 for _ in range(3)], rng.randrange(3))
        for n in range(-50, 250)
    ]
    rows += [(n, [0.01, 0.004, -0.002], n % 2) for n in range(250, 400)]
    edge_cases = [
        None,
        [],
        [0.0] * 3,
        [None, 1.0],
        [math.nan],
        [-math.inf],
        [1e300],
        [0.01],
        [0.01, 0.0, 0.0, 0.02],
    ]
    rows += [(1000 + 5 * n, vector, 1) for n, vector in enumerate(edge_cases)]
    rows += [
        (None, [1.0], 1),
        (2000, [1.0], None),
        (2005, [0.01], 9),
        *rows[:20],
        (5, [0.0, 0.01, 0.0], 0),
    ]
    rows += [(2**63 - 1, [0.02] * 3, 0), (-(2**63), [0.02] * 3, 0)]
    triplets_df = mine_hard_negatives(
        table(spark, rows), col("vec_id") % 5 == 0, values_per_shard=200
    )
    assert collect_multiset(triplets_df, "*") == reference_triplets(rows, 5)


@pytest.mark.parametrize(
    "size", [300.0, 3e6], ids=["beyond single precision", "beyond double precision"]
)
def test_handles_large_components_string_labels_and_custom_limits(spark, size):
    rng = random.Random(3)
    rows = [
        (n, [rng.uniform(-size, size) for _ in range(4)], rng.choice("ab"))
        for n in range(120)
    ]
    limits = {"n_positives": 2, "n_negatives": 4, "percent_range": (10, 100)}
    triplets_df = mine_hard_negatives(
        table(spark, rows, "string"), col("vec_id") % 3 == 0, **limits
    )
    assert collect_multiset(triplets_df, "*") == reference_triplets(rows, 3, **limits)


@pytest.mark.parametrize("seed", range(20))
def test_scores_do_not_exceed_upper_bounds(seed):
    rng = np.random.default_rng(seed)
    all_points = make_points(
        rng.integers(-2, 3, (200, 3)) * rng.integers(1, 1000, (200, 1)), np.zeros(200)
    )
    members = all_points.take(slice(1 + seed % 4))
    bounds = shared_lists.compute_upper_bounds(members, all_points)
    assert (
        members.vectors @ all_points.vectors.T <= np.outer(members.norms, bounds)
    ).all()


def test_tight_cluster_search_terminates_early_with_exact_top_k():
    rng = np.random.default_rng(5)
    topics = np.arange(20_000) % 40
    vectors = np.floor(
        rng.normal(0, 30, (40, 32))[topics] + rng.normal(0, 3, (20_000, 32))
    )
    all_points = make_points(vectors, topics % 4)
    clusters = shared_lists.find_nearest_centroids(
        vectors[:800], shared_lists.fit_centroids(vectors[:800], 40)
    )
    members = all_points.take(np.flatnonzero(clusters == clusters[0]))
    low, high = (np.full((len(members.ids), 1), limit) for limit in (LOWEST, HIGHEST))
    result = shared_lists.search_cluster(
        members, all_points, low, high, 5, same_label=True
    )

    is_candidate = (members.labels[:, None] == all_points.labels) & (
        members.ids[:, None] != all_points.ids
    )
    scores = np.where(is_candidate, members.vectors @ vectors.T, -np.inf)
    assert np.array_equal(result.ids[:, 0], np.argsort(-scores, kind="stable")[:, :5])
    assert result.n_scored < scores.size / 10


def test_handles_no_rows_or_anchors_and_rejects_invalid_percent_range(spark):
    assert hard_negative_triples(table(spark, [])).count() == 0
    assert (
        hard_negative_triples(table(spark, [(1, [1.0], 0), (2, [1.0], 1)])).count() == 0
    )
    with pytest.raises(ValueError, match="percent_range"):
        mine_hard_negatives(table(spark, []), lit(True), percent_range=(90, 50))
