"""Test resumable search, which shares one fit across forests differing only in depth without changing results."""

import pytest
from spinney.operators.examples import Examples
from spinney.operators.splits import ROW_KEY, assign_folds
from spinney.operators.training import ForestParams, train
from spinney.plans import resumable_search

FEATURES = ["a", "b", "c", "d", "e"]


def test_training_data_is_cached_before_concurrent_fits(spark, tmp_path, monkeypatch):
    df = spark.range(60, numPartitions=2).selectExpr(
        f"id AS {ROW_KEY}", "id % 2 AS a", "int(id % 2) AS label"
    )

    def get_cached_rdd_ids():
        return {rdd.id() for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()}

    initial_rdd_ids = get_cached_rdd_ids()
    new_rdd_ids_per_call = []
    monkeypatch.setattr(
        resumable_search,
        "concurrently",
        lambda *args: new_rdd_ids_per_call.append(
            get_cached_rdd_ids() - initial_rdd_ids
        ),
    )
    resumable_search.continue_search(
        Examples(df, ["a"], df), [ForestParams()], str(tmp_path), seed=5
    )
    assert [len(rdd_ids) for rdd_ids in new_rdd_ids_per_call] == [1]
