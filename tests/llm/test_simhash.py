"""Test SimHash fingerprints, the trie join and connected components against brute-force pairwise comparison."""

import random
from collections import Counter

import pytest

from spinney.llm import hamming_join, queries
from spinney.llm.components import connected_components
from spinney.llm.hamming_join import (
    MAX_NODE_MEMBERS,
    MAX_TRIES,
    TrieLayout,
    find_hamming_edges,
)
from spinney.llm.simhash import drop_near_duplicates, find_near_duplicates
from spinney.operators.frames import create_local_df
from tests.helpers import get_query_plan, sql_rows
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    reference_components,
    reference_simhash,
    generate_prose,
    with_colliding_columns,
)


def expected_rows(docs):
    """Return the expected multiset of (``doc_id``, unsigned fingerprint, ``component_id``) rows."""
    fingerprints = [(doc_id, reference_simhash(text)) for doc_id, text in docs]
    rows = Counter()
    for component in reference_components([value for _, value in fingerprints], 3):
        members = [
            (doc_id, value) for doc_id, value in fingerprints if value in component
        ]
        component_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        rows.update((doc_id, value, component_id) for doc_id, value in members)
    return rows


def test_report_matches_brute_force(spark, tiny_dir):
    expected = expected_rows(sql_rows("SELECT doc_id, text FROM documents", tiny_dir))
    actual = collect_multiset(
        queries.simhash_near_dedup(spark, tiny_dir),
        "doc_id",
        "fingerprint",
        "component_id",
    )
    assert actual == Counter(
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected.elements()
    )


def test_handles_edge_cases_near_duplicates_and_colliding_columns(spark):
    original = generate_prose(50, 600)
    near_duplicates = [
        (100 + i, original.replace(original.split()[i * 7], "changed", 1))
        for i in range(30)
    ]
    docs = [
        *edge_case_docs(),
        *near_duplicates,
        (200, original.upper()),
        (201, "a " * 70_000),
    ]
    rows = find_near_duplicates(
        with_colliding_columns(make_docs_df(spark, docs))
    ).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in rows
    ) == expected_rows(docs)
    assert [row.doc_id for row in rows if row.kept] == [
        row.component_id for row in rows if row.kept
    ]
    assert sum(row.kept for row in rows) == len(
        reference_components([row.fingerprint for row in rows], 3)
    )
    assert len({(row.fingerprint, row.component_id) for row in rows}) > len(
        {row.component_id for row in rows}
    )


@pytest.mark.parametrize(
    ("max_distance", "max_node_members", "n_blocks"),
    [
        (3, 100_000, None),
        (3, 60, None),
        (6, 100_000, None),
        (0, 100_000, None),
        (3, 100_000, 5),
        (3, 100_000, 6),
    ],
)
def test_hamming_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, max_distance, max_node_members, n_blocks
):
    if n_blocks:
        monkeypatch.setattr(
            TrieLayout, "fitting", lambda *_: TrieLayout(n_blocks, max_distance)
        )
    rng = random.Random(3)
    values = [rng.getrandbits(64) for _ in range(60)] + [0, 2**64 - 1]
    for _ in range(600):
        flipped_bits = rng.sample(range(64), rng.choice([1, 2, 3, 3, 4, 4, 5]))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in flipped_bits))
    values += [rng.getrandbits(64) & 0x00F0_0F03_F03F_00FF for _ in range(200)]
    signed_values = sorted({value - 2**64 * (value >> 63) for value in values})

    fingerprints_df = create_local_df(spark, zip(signed_values), "fingerprint long")
    components = {value: frozenset([value]) for value in signed_values}
    for a, b in find_hamming_edges(
        fingerprints_df, max_distance, max_node_members
    ).collect():
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    assert set(components.values()) == reference_components(signed_values, max_distance)


def test_larger_inputs_use_longer_prefixes_instead_of_splitting_nodes():
    layouts = [
        TrieLayout.fitting(size, 3, MAX_NODE_MEMBERS)
        for size in (0, 3 * 10**9, 10**10, 8 * 10**11, 10**13)
    ]
    assert [(len(layout.orders()), layout.top_bits) for layout in layouts] == [
        (4, 16),
        (4, 16),
        (10, 24),
        (10, 24),
        (20, 30),
    ]
    assert all(
        len(TrieLayout.fitting(10**13, distance, 1).orders()) <= MAX_TRIES
        for distance in range(32)
    )


def test_partition_count_is_computed_after_splitting_oversized_nodes(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(hamming_join, "MAX_NODE_MEMBERS", 1)
    monkeypatch.setattr(hamming_join, "GROUPS_PER_TASK", 1)
    monkeypatch.setattr(TrieLayout, "orders", lambda _: [[0, 1, 2, 3]])
    # One root with 16 two-member children. Each is within Hamming distance 3 of 15 children, including itself.
    fingerprints_df = create_local_df(
        spark,
        [(child << 44 | low_bit,) for child in range(16) for low_bit in (0, 1)],
        "fingerprint long",
    )
    assert f", {32 * 15}), REPARTITION_BY_NUM" in get_query_plan(
        find_hamming_edges(fingerprints_df, 3, max_node_members=2), capsys
    )


def test_connected_components_of_shuffled_chain_star_and_self_loop(spark):
    chain = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(200, 260)),
        (900, 900),
    ]
    roots = dict(
        connected_components(create_local_df(spark, edges, "a long, b long")).collect()
    )
    assert roots == dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(201, 260), 500], 200
    )


def test_deduplication_keeps_one_row_with_smallest_id(spark):
    docs_df = make_docs_df(
        spark,
        [
            (5, "A b c d"),
            (3, "a b c d"),
            (3, "a b c d"),
            (None, "a b c d"),
            (4, "other words"),
        ],
    )
    assert collect_multiset(
        drop_near_duplicates(with_colliding_columns(docs_df)), "doc_id", "row"
    ) == Counter([(3, "mine"), (4, "mine")])


def test_empty_table(spark):
    assert drop_near_duplicates(make_docs_df(spark, [])).count() == 0
