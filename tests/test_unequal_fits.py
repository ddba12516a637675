"""Tests for parallelism and feature vector caching when training set sizes vary, as in a backtest."""

import time
from threading import Barrier

from spinney.operators import backtesting
from spinney.operators.training import ForestParams, run_fits


def test_small_fits_run_concurrently_and_large_fits_run_sequentially(spark):
    barrier, active_fits = Barrier(2, timeout=60), []

    def fake_fit(name):
        if name.startswith("small"):
            return barrier.wait() in (0, 1)
        active_fits.append(name)
        time.sleep(0.1)
        ran_exclusively = active_fits == [name]
        active_fits.remove(name)
        return ran_exclusively

    row_counts = {"small 1": 10, "large 1": 10**12, "small 2": 20, "large 2": 10**12}
    assert run_fits(spark, fake_fit, row_counts, limit=8) == dict.fromkeys(
        row_counts, True
    )


def test_backtest_trains_on_cached_feature_vectors(spark, monkeypatch):
    df = spark.range(80, numPartitions=1).selectExpr(
        "id AS _row_key",
        "id % 2 AS x",
        "int(id % 2) AS label",
        "make_date(2020 + int(id div 40), 1, 1) AS day",
    )
    original_train = backtesting.train_on_vectors
    calls = []

    def train_spy(vectors_df, *args, **kwargs):
        calls.append((vectors_df.is_cached, vectors_df.columns))
        return original_train(vectors_df, *args, **kwargs)

    monkeypatch.setattr(backtesting, "train_on_vectors", train_spy)
    yearly_metrics_df = backtesting.backtest(
        df, ["x"], ForestParams(num_trees=2), time="day", period="year", seed=1
    )
    assert [
        row.auroc for row in yearly_metrics_df.orderBy("period_start").collect()
    ] == [None, 1.0]
    assert calls == [(True, ["label", "features"])]
