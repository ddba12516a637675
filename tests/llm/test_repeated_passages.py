"""Test substring deduplication against SQL and a brute-force reference that enumerates all windows."""

import random
from collections import Counter

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark import TaskContext

from spinney.llm import queries, queries_sql, repeated_passages, window_links
from spinney.llm.repeated_passages import remove_repeated_passages
from tests.helpers import assert_matches_sql, get_query_plan
from tests.llm.corpus import (
    make_docs_df,
    edge_case_docs,
    reference_kept_words,
    generate_prose,
    with_colliding_columns,
    split_into_words,
)


def assert_matches_brute_force(result_df, docs, window):
    actual = Counter(
        (row.doc_id, row.n_words, row.n_removed, tuple(split_into_words(row.text)))
        for row in result_df.collect()
    )
    assert actual == Counter(
        (
            doc_id,
            len(split_into_words(text)),
            len(split_into_words(text)) - len(kept_words),
            tuple(kept_words),
        )
        for (doc_id, text), kept_words in zip(
            docs, reference_kept_words(docs, window), strict=True
        )
    )


def test_report_matches_sql(spark, tiny_dir):
    assert_matches_sql(
        queries.substring_dedup(spark, tiny_dir), queries_sql.SUBSTRING_DEDUP, tiny_dir
    )


def test_handles_edge_cases_and_colliding_columns(spark):
    long_text = generate_prose(6, 30_000)
    long_word = "x" * 70_000
    docs = [*edge_case_docs(), (20, long_text[1000:])]
    docs += [
        (21, f"{long_word} {generate_prose(7, 12)}"),
        (22, f"{long_word}y {generate_prose(7, 12)}"),
    ]
    assert_matches_brute_force(
        remove_repeated_passages(with_colliding_columns(make_docs_df(spark, docs))),
        docs,
        13,
    )


def test_handles_small_vocabulary_and_duplicate_ids(spark):
    rng = random.Random(2)
    docs = [
        (rng.randrange(200), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(300)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_docs_df(spark, docs, 7), window=7), docs, 7
    )


def test_common_passage_is_kept_only_in_first_document(spark):
    passage = generate_prose(0, 60)
    docs = [
        (doc_id, f"{generate_prose(doc_id, 15)} {passage} end{doc_id}")
        for doc_id in range(1, 200)
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_docs_df(spark, docs, 5)), docs, 13
    )


@pytest.mark.parametrize("fan_out", [3, 5])
def test_multi_round_shuffle_matches_brute_force(spark, monkeypatch, fan_out):
    monkeypatch.setattr(window_links, "MAX_FAN_OUT", fan_out)
    rng = random.Random(3)
    passage = generate_prose(0, 60)
    docs = [
        (rng.randrange(200), " ".join(rng.choices("abc", k=rng.randrange(40))))
        for _ in range(300)
    ]
    docs += [
        *edge_case_docs(),
        *(
            (doc_id, f"{generate_prose(doc_id, 15)} {passage} end{doc_id}")
            for doc_id in range(300, 400)
        ),
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_docs_df(spark, docs, 11), window=7), docs, 7
    )


@pytest.mark.parametrize("corpus_bytes", [10**9, 10**12, 10**14, 10**15])
def test_fan_out_per_slice_is_bounded_for_any_corpus_size(corpus_bytes):
    target_buckets = corpus_bytes // window_links.TEXT_BYTES_PER_BUCKET
    n_buckets, strides = window_links._plan_shuffle_rounds(target_buckets)
    assert target_buckets <= n_buckets < 1.01 * target_buckets and strides[-1] == 1
    batch = pa.record_batch(
        {"doc_id": [1], "text": [b" ".join(b"%d" % word for word in range(100_000))]}
    )
    buckets = window_links._emit_windows(batch, 13, n_buckets, strides[0])[
        "bucket"
    ].to_numpy()
    assert len(buckets) <= window_links.MAX_FAN_OUT and buckets.max() < n_buckets


def test_single_shuffle_distributes_buckets_evenly_across_tasks(spark, capsys):
    def get_partition_id(group):
        return pa.table({"task": [TaskContext.get().partitionId()]})

    buckets_df = spark.range(240).selectExpr("int(id % 24) AS bucket")
    tasks_df = window_links._group_by_bucket(buckets_df, 24).applyInArrow(
        get_partition_id, "task long"
    )
    assert get_query_plan(tasks_df, capsys).count(") Exchange") == 1
    assert set(Counter(tasks_df.collect()).values()) == {window_links.BUCKETS_PER_TASK}


def test_preserves_whitespace_between_remaining_words(spark):
    docs = [
        (1, "a b c d"),
        (2, " x\n\na  b\tc y\n z b c d\n"),
        (3, "p\tq  r p q r"),
        (4, None),
    ]
    rows = {
        row.doc_id: row
        for row in remove_repeated_passages(
            make_docs_df(spark, docs), window=3
        ).collect()
    }
    assert [rows[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        "a b c d",
        " x\n\ny\n z",
        "p\tq  r p q r",
        None,
    ]
    assert [tuple(span) for span in rows[2].removed_spans] == [(1, 3), (6, 3)]


def test_task_deduplicates_windows_before_shuffle():
    batch = pa.record_batch(
        {"doc_id": list(range(100)), "text": [b"a b c a b c a b c"] * 100}
    )
    payloads = window_links._emit_windows(batch, 3, 4)
    assert (
        window_links._unpack_payloads(
            payloads.filter(pc.invert(payloads["linked"])), 3
        ).shape[1]
        == 3
    )


def test_false_positive_passage_removes_nothing():
    row = {
        "doc_id": 2,
        "text": b"a b c d",
        "passages": [{"passage": b"a b x d", "source_id": 1}],
    }
    (actual,) = repeated_passages._locate_passages(pa.array([row]), 3).to_pylist()
    assert actual == {"n_words": 4, "removed_spans": [], "rest": None}


def test_empty_table(spark):
    assert remove_repeated_passages(make_docs_df(spark, [])).count() == 0


def test_skewed_source_is_split_into_bounded_span_groups_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(repeated_passages, "SPANS_PER_LOT", 50)
    source_words = split_into_words(generate_prose(1, 3000))
    docs = [
        (0, " ".join(source_words)),
        *((n, " ".join(source_words[5 * n : 5 * n + 20])) for n in range(1, 500)),
    ]
    assert_matches_brute_force(
        remove_repeated_passages(make_docs_df(spark, docs)), docs, 13
    )
    spans_df = spark.range(2700).selectExpr(
        "0L AS source_id", "id AS first_word", "250L AS n_words"
    )
    span_groups = repeated_passages._group_spans_by_source(spans_df).toArrow()
    assert pc.max(pc.list_value_length(span_groups["spans"])).as_py() < 100

    sources = span_groups.append_column(
        "text", pa.array([docs[0][1].encode()] * len(span_groups))
    )
    batches = list(repeated_passages._extract_passages(sources.to_batches()))
    assert sum(map(len, batches)) == 2700 and len(batches) > 1
    assert max(batch.nbytes for batch in batches) < 1.1 * repeated_passages.SLICE_BYTES
