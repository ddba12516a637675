"""Tests for exact deduplication against SQL and direct text comparison."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, concat, lit, md5

from spinney.llm import exact_dedup, queries, queries_sql
from spinney.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    uses_python_udf,
    with_colliding_columns,
    split_into_words,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def expected_rows(docs):
    groups = {}
    for doc_id, text in docs:
        groups.setdefault("".join(split_into_words(text)), []).append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    return Counter(
        (
            member[3],
            min(members)[3],
            len(members),
            rank == 0,
            hashlib.sha256(normalized_text.encode()).hexdigest(),
        )
        for normalized_text, members in groups.items()
        for rank, member in enumerate(sorted(members))
    )


def test_report_matches_sql(spark, tiny_dir, capsys):
    report_df = queries.exact_dedup(spark, tiny_dir)
    assert_matches_sql(report_df, queries_sql.EXACT_DEDUP, tiny_dir)
    assert not uses_python_udf(report_df, capsys)


def test_handles_edge_cases_and_column_name_collisions(spark):
    docs = edge_case_docs()
    result_df = find_exact_duplicates(
        with_colliding_columns(make_docs_df(spark, docs)), block_chars=50_000
    )
    assert collect_multiset(result_df, *RESULT_COLUMNS) == expected_rows(docs)


@pytest.mark.parametrize("crowded_rows", [2, 10_000])
def test_distinguishes_texts_that_share_most_blocks(spark, monkeypatch, crowded_rows):
    monkeypatch.setattr(exact_dedup, "CROWDED_ROWS", crowded_rows)
    rng = random.Random(1)
    docs = [
        (doc_id, "".join(rng.choices("a😀 ", [8, 1, 2], k=rng.randrange(17))))
        for doc_id in range(400)
    ]
    assert collect_multiset(
        find_exact_duplicates(make_docs_df(spark, docs), block_chars=2), *RESULT_COLUMNS
    ) == expected_rows(docs)


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    candidates_df = spark.range(300_000).select(
        concat(lit("w"), md5(col("id").cast("string"))).alias("text")
    )
    by_hash_df = candidates_df.groupBy(F.hash("text")).agg(
        collect_list("text").alias("texts")
    )
    colliding_texts = by_hash_df.filter("size(texts) > 1").first().texts
    assert collect_multiset(
        find_exact_duplicates(make_docs_df(spark, list(enumerate(colliding_texts)))),
        "group_size",
    ) == {(1,): len(colliding_texts)}


def test_drop_duplicates_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (1, "a b"),
        (2, "a  b"),
        (3, "c"),
        (3, "c"),
        (3, "d"),
        (None, "e"),
        (None, "c"),
    ]
    docs_df = with_colliding_columns(make_docs_df(spark, rows))
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.schema.simpleString() == docs_df.schema.simpleString()
    assert collect_multiset(deduped_df, "doc_id", "text") == Counter(
        [(2, "a  b"), (3, "c"), (3, "d"), (None, "e")]
    )


def test_empty_table(spark):
    assert drop_exact_duplicates(make_docs_df(spark, [])).count() == 0
