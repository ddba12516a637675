"""Test that per-group forests transfer one hash per row instead of bootstrap counts and return only requested columns."""

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from spinney.operators import histograms, many_forests
from spinney.operators.frames import create_local_df
from spinney.operators.training import ForestParams

NODE_SCHEMA = (
    "model_name string, tree_no int, node_no int, feature_no int, threshold double, left_no int, right_no int, "
    "node_value double"
)
STUMP = [
    ("a", 0, 0, 0, 0.5, 1, 2, 0.5),
    ("a", 0, 1, -1, 0.0, -1, -1, 0.25),
    ("a", 0, 2, -1, 0.0, -1, -1, 0.75),
]


@pytest.mark.parametrize("rate", [1.0, 0.3])
def test_numpy_bootstrap_counts_match_spark(spark, rate):
    params = ForestParams(num_trees=70, subsampling_rate=rate)
    keys_df = spark.range(500).selectExpr("string(id) AS _row_key")
    rows = keys_df.select(
        xxhash64(many_forests._row_hash(7)), many_forests.bootstrap_draws(params, 7)
    ).collect()
    seeds, expected = zip(*rows, strict=True)
    actual = histograms.compute_bootstrap_counts(
        np.array(seeds), params.num_trees, many_forests._poisson_limits(params)
    )
    assert actual.tolist() == list(expected)


def test_scoring_returns_only_requested_columns_and_probability(spark):
    df = spark.range(4).selectExpr(
        "id AS _row_key", "id", "id % 2 AS x", "IF(id < 3, 'a', NULL) AS name"
    )
    nodes_df = create_local_df(spark, STUMP, NODE_SCHEMA)
    scored_df = many_forests.score_by_own_forest(
        df, col("name"), ["x"], nodes_df, keep=["id"]
    )
    assert scored_df.columns == ["id", "probability"]
    assert dict(scored_df.collect()) == {0: 0.25, 1: 0.75, 2: 0.25, 3: None}
