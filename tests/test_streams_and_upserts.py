"""Tests for streaming queries and upserts under failures, out-of-order input and restarts."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from spinney.operators.frames import create_local_df
from spinney.plans import review_scoring
from spinney.plans.intake_sql import BIOPSY_REJECTED_LINES
from spinney.sources import tables
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import read_table, stream_table
from spinney.sources.upsert_table import UpsertTable
from spinney.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from spinney.streaming.sinks import wait_for
from tests.helpers import assert_matches_sql, get_query_plan, collect_sorted_rows

SCHEMA = "key int, version int, value string"


def write_incremental_files(
    source_dir: str, table: str, target_dir: Path, n_files: int
):
    """Randomly split the table into Parquet files, yielding the target directory after each write."""
    source_table = pq.read_table(f"{source_dir}/{table}.parquet")
    shuffled_indices = random.Random(table).sample(
        range(source_table.num_rows), source_table.num_rows
    )
    (target_dir / f"{table}.parquet").mkdir(parents=True)
    for model_table in ("ensembles.parquet", "ensemble_nodes.parquet"):
        (target_dir / model_table).write_bytes(
            (Path(source_dir) / model_table).read_bytes()
        )
    for file_index in range(n_files):
        pq.write_table(
            source_table.take(shuffled_indices[file_index::n_files]),
            target_dir / f"{table}.parquet" / f"{file_index}.parquet",
        )
        yield str(target_dir)


@pytest.mark.parametrize(
    ("table", "query", "sql"),
    [
        (
            "biopsy_lines",
            arrivals.stream_biopsy_labeled_points,
            arrivals_sql.STREAM_BIOPSY_LABELED_POINTS,
        ),
        (
            "pending_reviews",
            arrivals.stream_review_scoring,
            arrivals_sql.STREAM_REVIEW_SCORING,
        ),
        (
            "review_scores",
            monitoring.stream_confusion_matrix,
            monitoring_sql.STREAM_CONFUSION_MATRIX,
        ),
        (
            "review_scores",
            monitoring.stream_daily_accuracy,
            monitoring_sql.STREAM_DAILY_ACCURACY,
        ),
        (
            "review_scores",
            monitoring.stream_threshold_metrics,
            monitoring_sql.STREAM_THRESHOLD_METRICS,
        ),
    ],
    ids=["lines", "reviews", "confusion", "daily", "thresholds"],
)
def test_stream_matches_sql_after_each_restart(
    spark, awkward_dir, tmp_path, table, query, sql
):
    for data_dir in write_incremental_files(awkward_dir, table, tmp_path / "in", 3):
        assert_matches_sql(
            query(spark, data_dir, output=str(tmp_path / "out")), sql, data_dir
        )
    assert_matches_sql(
        query(spark, data_dir, output=str(tmp_path / "out")), sql, awkward_dir
    )


def test_invalid_lines_are_quarantined_exactly_once(spark, awkward_dir, tmp_path):
    *_, data_dir = write_incremental_files(
        awkward_dir, "biopsy_lines", tmp_path / "in", 3
    )
    for _ in range(2):
        wait_for(
            *arrivals.start_line_intake(
                stream_table(spark, data_dir, "biopsy_lines", 1), str(tmp_path)
            )
        )
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine")).drop("line")
    assert_matches_sql(quarantine_df, BIOPSY_REJECTED_LINES, awkward_dir)


def test_batch_replay_after_crash_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    *_, data_dir = write_incremental_files(
        awkward_dir, "review_scores", tmp_path / "in", 3
    )
    monitor = monitoring.DAILY_ACCURACY
    original_upsert = UpsertTable.upsert
    calls = []

    def fail_after_second_upsert(table, changes_df):
        original_upsert(table, changes_df)
        calls.append(table)
        if len(calls) == 2:
            raise RuntimeError("lost before the batch was committed")

    monkeypatch.setattr(UpsertTable, "upsert", fail_after_second_upsert)
    with pytest.raises(StreamingQueryException):
        wait_for(
            monitor.start(
                stream_table(spark, data_dir, "review_scores", 1), str(tmp_path)
            )
        )
    wait_for(
        monitor.start(stream_table(spark, data_dir, "review_scores", 1), str(tmp_path))
    )
    assert len(calls) == 4
    assert_matches_sql(
        monitor.table(spark, str(tmp_path)).read(),
        monitoring_sql.STREAM_DAILY_ACCURACY,
        awkward_dir,
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_upserts_respect_versions_across_compaction(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, keys=("key",), version="version", compact_after=2
    )
    assert collect_sorted_rows(table.read()) == []
    table.upsert(create_local_df(spark, [(1, 2, "new"), (2, 1, "first")], SCHEMA))
    pre_compaction_df = table.read()
    table.upsert(
        create_local_df(spark, [(1, 1, "late and old"), (None, 1, "no key")], SCHEMA)
    )
    table.upsert(create_local_df(spark, [(2, 1, "corrected")], SCHEMA))
    table.upsert(
        create_local_df(spark, [(1, 0, "older still"), (None, 2, None)], SCHEMA)
    )
    assert collect_sorted_rows(table.read()) == [
        (1, 2, "new"),
        (2, 1, "corrected"),
        (None, 2, None),
    ]
    assert len(table.superseded_folders()) == 3
    assert collect_sorted_rows(pre_compaction_df) == [(1, 2, "new"), (2, 1, "first")]


def test_small_upserts_keep_folder_count_bounded_without_full_rewrite(spark, tmp_path):
    (tmp_path / "notes").mkdir()
    previous_run_table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=("key",))
    previous_run_table.upsert(
        spark.range(20_000).selectExpr(
            "int(id) AS key", "0 AS version", "md5(string(id)) AS value"
        )
    )
    previous_run_table.upsert(
        create_local_df(spark, [(-1, 0, "kept by its owner")], SCHEMA)
    )
    existing_paths = set(tmp_path.iterdir())

    table = UpsertTable(
        spark, str(tmp_path), SCHEMA, keys=("key",), compact_after=3, expire_after=4
    )
    for version in range(20):
        table.upsert(
            create_local_df(spark, [(version % 7, version, "changed")], SCHEMA)
        )
        assert len(table._live_folders()) <= 3
        assert len(list(tmp_path.iterdir())) <= 12
    assert existing_paths <= set(tmp_path.iterdir())
    assert not list(tmp_path.glob("*snapshot*"))
    assert table.read().count() == 20_001
    assert collect_sorted_rows(table.read().filter("value = 'changed'")) == sorted(
        (n % 7, n, "changed") for n in range(13, 20)
    )


def test_read_applies_key_filter_before_shuffle(spark, tmp_path, capsys):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, keys=("key",))
    for version in (1, 2):
        table.upsert(
            create_local_df(
                spark, [(key, version, "x") for key in (1, 2, None)], SCHEMA
            )
        )
    filtered_df = table.read(
        only=create_local_df(spark, [(1,), (1,), (None,), (9,)], "key int")
    )
    assert collect_sorted_rows(filtered_df) == [(1, 2, "x"), (None, 2, "x")]
    plan = get_query_plan(filtered_df, capsys)
    assert plan.index("Exchange") < plan.index("BroadcastHashJoin LeftSemi")


def test_backlog_is_processed_in_bounded_batches(
    spark, awkward_dir, tmp_path, monkeypatch
):
    *_, data_dir = write_incremental_files(
        awkward_dir, "pending_reviews", tmp_path / "in", 3
    )
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    predictions_df = arrivals.stream_review_scoring(
        spark, data_dir, output=str(tmp_path / "out")
    )
    assert len(list((tmp_path / "out" / "predictions").glob("*-changes-*"))) == 3
    assert_matches_sql(predictions_df, arrivals_sql.STREAM_REVIEW_SCORING, awkward_dir)


def test_merge_is_atomic_and_idempotent(spark, awkward_dir, tmp_path):
    model = load_ensemble(spark, awkward_dir, "qa_boost")
    reviews_df = read_table(spark, awkward_dir, "pending_reviews")
    table = review_scoring.score_table(spark, str(tmp_path))
    review_scoring.merge_reviews(
        table, reviews_df.filter("id_version = 1"), model, load_no=1
    )
    initial_rows = collect_sorted_rows(table.read())

    failing_df = reviews_df.withColumn(
        "i_27", expr("IF(id_review = 4, raise_error('disk failed'), i_27)")
    )
    with pytest.raises(Exception, match="disk failed"):
        review_scoring.merge_reviews(table, failing_df, model, load_no=2)
    assert collect_sorted_rows(table.read()) == initial_rows

    review_scoring.merge_reviews(table, reviews_df, model, load_no=2)
    merged_rows = collect_sorted_rows(table.read())
    assert {row for row in merged_rows if row[1] == 1} <= set(initial_rows)
    assert all(row[-1] == 2 for row in merged_rows if row[1] > 1)
    review_scoring.merge_reviews(table, reviews_df, model, load_no=3)
    assert collect_sorted_rows(table.read()) == merged_rows
