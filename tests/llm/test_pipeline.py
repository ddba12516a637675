"""Tests for the corpus pipeline, using a synthetic corpus with an injected test case for each stage."""

from collections import Counter

from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from spinney import storage
from spinney.llm.documents import materialize
from spinney.llm.queries import WORD_VOCABULARY_FILE
from spinney.llm.tokens import END_ID, resolve_vocabulary_path
from spinney.operators.frames import create_local_df
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    reference_simhash,
    generate_prose,
    with_colliding_columns,
    split_into_words,
)


def write_tables(spark, data_dir, docs, labels):
    docs_df = with_colliding_columns(make_docs_df(spark, docs)).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    clean = {n: generate_prose(n, 900) for n in range(100, 130)}
    low_quality = {
        n: generate_prose(n, 50).replace(" ", "$$$ ") for n in range(200, 210)
    }
    duplicates = {
        300: clean[100].replace(" ", "  "),
        301: clean[101] + " more",
        303: " ".join(split_into_words(clean[103])[:40]),
    }
    duplicates[302] = (
        f"{generate_prose(302, 200)} {' '.join(split_into_words(clean[102])[100:160])} closing"
    )
    assert (
        reference_simhash(duplicates[301]) ^ reference_simhash(clean[101])
    ).bit_count() <= 3
    rows = [
        *edge_case_docs(),
        *clean.items(),
        *low_quality.items(),
        *duplicates.items(),
    ]
    labels = [(n, 1) for n in range(100, 120)] + [(n, 0) for n in range(200, 208)]
    docs_df = source_df = write_tables(spark, tmp_path, rows, labels)

    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_df, docs_df = docs_df, materialize(stage(spark, docs_df, str(tmp_path)))
        assert docs_df.schema.simpleString() == source_df.schema.simpleString()
        dropped_ids[name] = Counter(row.doc_id for row in input_df.collect()) - Counter(
            row.doc_id for row in docs_df.collect()
        )
    assert dropped_ids == {
        "quality_rules": Counter([1, 2, 3, 4, 5, *low_quality]),
        "exact_dedup": Counter([8, None, 2**63 - 1, 100]),
        "near_dedup": Counter([301]),
        "substring_dedup": Counter([303]),
    }
    result = {row.doc_id: row for row in docs_df.collect()}
    assert result[302].text == f"{generate_prose(302, 200)} closing" and result[
        302
    ].n_chars == len(result[302].text)
    assert all(
        result[n].text == clean[n] and result[n].source is None for n in range(101, 130)
    )

    plan_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path))
    assert collect_multiset(plan_df.filter("piece = 0"), "doc_id") == collect_multiset(
        docs_df, "doc_id"
    )


def test_run_writes_documents_and_sequences_and_cleans_up_scratch_tables(
    spark, tmp_path
):
    texts = {n: generate_prose(n, 100 * n) for n in (1, 2, 3, 60)}
    write_tables(
        spark, tmp_path, [*texts.items(), (70, texts[1]), (71, "too short")], []
    )
    scratch_dir = storage.scratch_path(spark, "unused").rpartition("/")[0]
    entries_before = storage.list_folder(spark, scratch_dir)
    plan_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assert storage.list_folder(spark, scratch_dir) == entries_before

    assert (
        dict(
            spark.read.parquet(f"{tmp_path}/out/documents")
            .select("doc_id", "text")
            .collect()
        )
        == texts
    )
    sequences = dict(
        spark.read.parquet(f"{tmp_path}/out/sequences")
        .select("sequence_id", "ids")
        .collect()
    )
    unpacked = {doc_id: [] for doc_id in texts}
    for piece in plan_df.orderBy("piece").collect():
        unpacked[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.n_tokens
        ]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(WORD_VOCABULARY_FILE))
    assert unpacked == {
        doc_id: [*tokenizer.encode(text).ids, END_ID] for doc_id, text in texts.items()
    }


def test_empty_corpus(spark, tmp_path):
    write_tables(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
