"""Tests for the Bloom filter used to prefilter rows before a join."""

import pytest

from spinney.llm import id_filter
from spinney.llm.id_filter import split_by_ids
from tests.helpers import get_query_plan


def make_rows_and_ids(spark):
    df = spark.range(-2000, 2000).selectExpr("nullif(id, 1) AS key", "id AS _bits")
    return df, df.filter("key % 10 = 0").select("key")


@pytest.mark.parametrize(
    ("max_words", "most_passing"), [(500_000, 500), (20, 2000), (1, 4000)]
)
def test_no_lost_rows_or_false_negatives_at_any_filter_size(
    spark, monkeypatch, max_words, most_passing
):
    monkeypatch.setattr(id_filter, "MAX_WORDS", max_words)
    df, ids_df = make_rows_and_ids(spark)
    candidates, unmatched = (
        split_df.collect() for split_df in split_by_ids(df, ids_df.union(ids_df), "key")
    )
    assert sorted(candidates + unmatched, key=lambda row: row[1]) == df.collect()
    assert all(row[1] % 10 for row in unmatched) and len(candidates) <= most_passing


def test_empty_ids_match_no_rows_and_avoid_shuffle(spark, capsys):
    df, ids_df = make_rows_and_ids(spark)
    candidates_df, unmatched_df = split_by_ids(df, ids_df.limit(0), "key")
    assert (candidates_df.count(), unmatched_df.count()) == (0, 4000)
    assert "SortMergeJoin" not in get_query_plan(unmatched_df, capsys)
