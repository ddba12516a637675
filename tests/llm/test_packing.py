"""Tests for sequence packing using a reference best-fit implementation and round-trip checks."""

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from spinney.llm import queries
from spinney.llm.packing import (
    pack_best_fit,
    build_packed_sequences,
    pack_documents,
    compute_sequence_costs,
)
from spinney.llm.tokens import resolve_vocabulary_path
from spinney.operators.frames import create_local_df
from tests.helpers import sql_rows
from tests.llm.corpus import with_colliding_columns

COSTS = {4: 6.0, 8: 9.0, 16: 20.0}


def assert_valid_packing(pieces, costs):
    """Assert that pieces are contiguous from offset 0 and each sequence uses the cheapest length that fits them."""
    sequences = {}
    for piece in sorted(
        (piece for piece in pieces if piece.n_tokens), key=lambda piece: piece.offset
    ):
        used_tokens, length = sequences.get(
            piece.sequence_id, (0, piece.sequence_length)
        )
        assert (piece.offset, piece.sequence_length) == (used_tokens, length)
        sequences[piece.sequence_id] = used_tokens + piece.n_tokens, length
    for used_tokens, length in sequences.values():
        assert length == min(
            (size for size in costs if size >= used_tokens), key=costs.get
        )
    return sequences


@given(sizes=st.lists(st.integers(1, 16), max_size=40))
def test_best_fit_matches_brute_force(sizes):
    sizes, free_space, expected = sorted(sizes, reverse=True), [], []
    for i, size in enumerate(sizes):
        if not any(space >= size for space in free_space):
            candidate_lengths = [length for length in COSTS if length >= size]
            free_space.append(
                min(
                    candidate_lengths,
                    key=lambda length: COSTS[length] / min(length, sum(sizes[i:])),
                )
            )
        expected.append(
            min(
                (space, sequence_id)
                for sequence_id, space in enumerate(free_space)
                if space >= size
            )[1]
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, COSTS)[0] == expected


def test_best_fit_selects_cheapest_length_then_downsizes():
    assert pack_best_fit([11, 5, 5, 3, 3], COSTS) == (
        [0, 0, 1, 1, 2],
        [16, 16, 8, 8, 4],
        [0, 11, 0, 5, 0],
    )
    assert pack_best_fit([3, 3, 3], {4: 6.0, 8: 7.0})[1] == [8, 8, 4]
    assert pack_best_fit([5, 5], {6: 7.0, 9: 8.0})[1] == [6, 6]


def test_packs_edge_case_rows_without_losing_tokens(spark):
    docs = [
        (1, None),
        (2, 0),
        (3, -4),
        (4, 16),
        (5, 17),
        (6, 1000),
        (7, 5),
        (7, 5),
        (None, 3),
    ]
    docs += [(n, n % 7) for n in range(10, 90)]
    docs_df = with_colliding_columns(
        create_local_df(spark, docs, "doc_id long, size long")
    )
    docs_df = docs_df.withColumn("n_tokens", col("size"))
    pieces = pack_documents(
        docs_df.repartition(3), COSTS, pieces_per_shard=40
    ).collect()
    assert_valid_packing(pieces, COSTS)
    assert Counter(
        (piece.doc_id, piece.first_token, piece.n_tokens) for piece in pieces
    ) == Counter(
        (doc_id, start, min(16, max(size or 0, 0) - start))
        for doc_id, size in docs
        for start in range(0, max(size or 0, 1), 16)
    )
    assert all((piece.sequence_id is None) == (piece.n_tokens == 0) for piece in pieces)


def test_plan_is_independent_of_partitioning_and_spreads_duplicates_across_shards(
    spark,
):
    df = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS doc_id", "IF(id % 3 = 0, 5, id % 20) AS n_tokens"
    )
    plans = [
        pack_documents(df.repartition(n), COSTS, pieces_per_shard=500).collect()
        for n in (1, 7)
    ]
    assert Counter(plans[0]) == Counter(plans[1])
    duplicates_per_shard = Counter(
        piece.sequence_id >> 32 for piece in plans[0] if piece.doc_id is None
    )
    assert (
        duplicates_per_shard.total() == 3000
        and max(duplicates_per_shard.values()) < 250
    )


def test_packed_sequences_round_trip_to_original_documents(spark):
    docs = {
        doc_id: [100 * doc_id + i for i in range(doc_id)] for doc_id in range(1, 40)
    }
    docs_df = create_local_df(spark, docs.items(), "doc_id long, ids array<int>")
    plan_df = pack_documents(docs_df.withColumn("n_tokens", F.size("ids")), COSTS)
    sequences = {
        row.sequence_id: row.ids
        for row in build_packed_sequences(plan_df, docs_df, pad_id=-1).collect()
    }
    unpacked = {}
    for piece in plan_df.orderBy("piece").collect():
        assert len(sequences[piece.sequence_id]) == piece.sequence_length
        unpacked.setdefault(piece.doc_id, []).extend(
            sequences[piece.sequence_id][piece.offset :][: piece.n_tokens]
        )
    assert unpacked == docs
    assert sum(token >= 0 for ids in sequences.values() for token in ids) == sum(docs)


def test_build_packed_sequences_handles_edge_cases_and_empty_plan(spark):
    docs = [(None, [7, 8]), (1, None), (2, []), (3, [5]), (3, [5])]
    docs_df = with_colliding_columns(
        create_local_df(spark, docs, "doc_id long, mine array<int>")
    )
    docs_df = docs_df.withColumns({"ids": col("mine"), "n_tokens": F.size("mine")})
    plan_df = pack_documents(docs_df, COSTS)
    assert [row[1:] for row in build_packed_sequences(plan_df, docs_df).collect()] == [
        ([7, 8, 5, 5], [None, 3, 3], [0, 2, 3])
    ]
    assert build_packed_sequences(plan_df.limit(0), docs_df).isEmpty()


def test_sharding_adds_negligible_packing_cost(spark):
    rng = random.Random(1)
    costs = compute_sequence_costs()
    sizes = [int(rng.lognormvariate(6.5, 1)) for _ in range(30_000)]
    docs_df = create_local_df(spark, enumerate(sizes), "doc_id long, n_tokens int")

    def compute_shard_count_and_cost(**kwargs):
        lengths = (
            pack_documents(docs_df, **kwargs)
            .select("sequence_id", "sequence_length")
            .distinct()
            .collect()
        )
        return len({sequence_id >> 32 for sequence_id, _ in lengths}), sum(
            costs[length] for _, length in lengths
        )

    (n_shards, sharded_cost), (
        _,
        unsharded_cost,
    ) = compute_shard_count_and_cost(), compute_shard_count_and_cost(
        pieces_per_shard=10**6
    )
    assert n_shards == 8 and sharded_cost < 1.001 * unsharded_cost


def test_report_matches_tokenizer_counts_with_minimal_padding(spark, small_dir):
    pieces = queries.best_fit_packing(spark, small_dir).collect()
    sequences = assert_valid_packing(pieces, compute_sequence_costs())
    used_tokens, total_capacity = map(sum, zip(*sequences.values(), strict=True))
    assert used_tokens / total_capacity > 0.99

    tokenizer = Tokenizer.from_file(
        resolve_vocabulary_path(queries.WORD_VOCABULARY_FILE)
    )
    token_counts = Counter()
    for piece in pieces:
        token_counts[piece.doc_id] += piece.n_tokens
    docs = sql_rows("SELECT doc_id, text FROM documents", small_dir)
    assert token_counts == {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False)) + 1
        for doc_id, text in docs
    }


def test_handles_empty_input_and_rejects_empty_costs(spark):
    empty_df = create_local_df(spark, [], "doc_id long, n_tokens long")
    assert pack_documents(empty_df).count() == 0
    with pytest.raises(ValueError, match="length"):
        pack_documents(empty_df, {})
