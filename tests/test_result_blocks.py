"""Test that per-task block sizes account for output values as well as input features."""

import numpy as np
import pyarrow as pa

from spinney.operators import tree_arrays, what_if
from spinney.operators.ensembles import FOREST, Ensemble
from spinney.shipping import ship_package
from tests.helpers import session_settings


def test_counterfactual_block_size_accounts_for_output_width(spark, monkeypatch):
    captured_widths = []

    def fake_per_row(compute, features, *widths):
        captured_widths.append(widths)
        return features

    monkeypatch.setattr(what_if, "per_row", fake_per_row)
    monkeypatch.setattr(what_if.LeafPaths, "of", lambda model: None)
    df = spark.range(1).selectExpr("id AS a", "id AS b")
    what_if.counterfactuals(Ensemble(FOREST, ("a", "b"), ("0", "1"), df, {0: 1}), df)

    monkeypatch.setattr(tree_arrays, "VALUES_PER_BLOCK", 90)
    batches = [pa.array([[float(row), 0.0]]) for row in range(25)]
    blocks = list(tree_arrays.iter_feature_blocks(batches, *captured_widths[0]))
    assert [len(block) for block in blocks] == [10, 10, 5]
    assert np.concatenate(blocks)[:, 0].tolist() == list(range(25))


def test_counterfactual_block_size_is_capped_for_large_arrow_batches(
    spark, monkeypatch
):
    def block_size_as_score(paths, cutoff, block):
        return np.full((len(block), 4), float(len(block)))

    ship_package(spark)
    monkeypatch.setattr(what_if, "_nearest_turns", block_size_as_score)
    monkeypatch.setattr(what_if.LeafPaths, "of", lambda model: None)
    df = spark.range(20_000, numPartitions=1).toDF("a")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "15000"}
    ):
        actual_df = what_if.counterfactuals(
            Ensemble(FOREST, ("a",), ("0", "1"), df, {0: 1}), df
        )
        assert dict(actual_df.groupBy("score").count().collect()) == {
            8192: 2 * 8192,
            3616: 3616,
        }


def test_blocks_with_max_rows_preserve_all_rows_in_order():
    batches = [
        pa.array([[float(row), None] for row in rows])
        for rows in (range(3), range(3, 14), range(14, 15))
    ]
    blocks = list(tree_arrays.iter_feature_blocks(batches, 2, max_rows=4))
    assert [len(block) for block in blocks] == [4, 4, 4, 3]
    np.testing.assert_array_equal(
        np.concatenate(blocks), [[row, np.nan] for row in range(15)]
    )
