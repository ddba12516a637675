"""Test that per-group forests read input once and build root counts and level histograms from the same binned blocks."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from spinney.operators import histograms
from spinney.operators.features import ColumnRoles
from spinney.plans import group_forests
from spinney.sources.tables import read_keyed_parquet


def test_keyed_and_split_rows_are_materialized_before_training(
    spark, tmp_path, monkeypatch
):
    source_dir = str(tmp_path / "source")
    spark.range(40, numPartitions=1).selectExpr(
        "id % 3 AS form", "id AS x", "id % 2 AS failed"
    ).write.parquet(source_dir)

    def raise_with_input_files(train_df, *_, **__):
        raise InterruptedError(train_df.inputFiles())

    monkeypatch.setattr(group_forests, "grow_forests", raise_with_input_files)
    with pytest.raises(InterruptedError) as exc_info:
        group_forests.forests_by_group(
            read_keyed_parquet(spark, source_dir),
            ColumnRoles("failed", ("form",)),
            "form",
        )
    (input_files,) = exc_info.value.args
    assert input_files and not any(source_dir in file for file in input_files)


def test_root_counts_and_level_histograms_match_per_row_traversal():
    rng = np.random.default_rng(1)
    labels = rng.integers(0, 2, 50, np.uint8)
    bins, bootstrap_counts = (
        rng.integers(0, high, (50, 3), np.uint8) for high in (4, 3)
    )
    splits = {
        (0, 0): (1, 1),
        (0, 2): (0, 3),
        (2, 0): (2, 0),
        (2, 1): (0, 1),
        (2, 2): (1, 2),
    }
    field_names = ("tree_no", "node_no", "feature_no", "bin")
    splits_type = pa.list_(pa.struct([(name, pa.int64()) for name in field_names]))
    splits_array = pa.array(
        [[(*node, *split) for node, split in splits.items()]], splits_type
    )
    packed_columns = {
        "labels": [labels.tobytes()],
        "bins": [bins.tobytes()],
        "draws": [bootstrap_counts.tobytes()],
    }
    batch = pa.record_batch(
        {"model_name": ["m"], "splits": splits_array} | packed_columns
    )

    (root_counts,) = histograms.count_roots([batch])
    assert root_counts["n_rows"].to_pylist() == bootstrap_counts.sum(axis=0).tolist()
    assert (
        root_counts["n_positive"].to_pylist()
        == (labels.astype(int) @ bootstrap_counts).tolist()
    )

    for depth in range(4):
        n_rows, n_positive = Counter(), Counter()
        for row, tree in zip(*np.nonzero(bootstrap_counts), strict=True):
            node, node_depth = 0, 0
            while node_depth < depth and (tree, node) in splits:
                feature, split_bin = splits[tree, node]
                node, node_depth = (
                    2 * node + 1 + (bins[row, feature] > split_bin),
                    node_depth + 1,
                )
            for feature in range(3 if node_depth == depth else 0):
                n_rows[tree, node, feature, bins[row, feature]] += int(
                    bootstrap_counts[row, tree]
                )
                n_positive[tree, node, feature, bins[row, feature]] += int(
                    bootstrap_counts[row, tree] * labels[row]
                )
        (histogram,) = histograms.LevelHistogramBuilder(
            depth, n_tried=3, n_bins=4, seed=1
        ).count([batch])
        actual = {
            tuple(map(record.get, field_names)): (
                record["n_rows"],
                record["n_positive"],
            )
            for record in histogram.to_pylist()
        }
        assert actual == {key: (n_rows[key], n_positive[key]) for key in n_rows}
