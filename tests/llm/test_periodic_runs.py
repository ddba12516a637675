"""Tests for periodic run detection against a brute-force search over all periods."""

import hashlib
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spinney.llm.periodic_runs import collapse_periodic_runs
from spinney.llm.queries import periodic_run_report
from spinney.llm.suffix_automaton import find_runs
from spinney.llm.words import split_words
from tests.helpers import get_query_plan
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    generate_prose,
    with_colliding_columns,
    split_into_words,
)


def reference_runs(words, min_length=6, min_repeats=4):
    """Find runs by brute force, trying periods in ascending order so that each span gets its smallest period."""
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1]
    periods = {}
    for period in range(1, len(words) // min_repeats + 1):
        edges = np.flatnonzero(
            np.diff(
                word_ids[period:] == word_ids[:-period], prepend=False, append=False
            )
        )
        starts = edges[::2]
        lengths = edges[1::2] - edges[::2] + period
        long_enough = lengths >= max(min_length, min_repeats * period)
        for span in zip(
            starts[long_enough].tolist(), lengths[long_enough].tolist(), strict=True
        ):
            periods.setdefault(span, period)
    return sorted(
        ((*span, period) for span, period in periods.items()), key=lambda run: run[::2]
    )


def reference_report(doc_id, words):
    runs = reference_runs(words)
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    top_run = max(runs, key=lambda run: Fraction(*run[1:]), default=None)
    runs_csv = "".join(f"{start},{length},{period}\n" for start, length, period in runs)
    kept_text = " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )
    run_stats = (*top_run, 1000 * top_run[1] // top_run[2]) if top_run else (None,) * 4
    return (
        doc_id,
        len(runs),
        *run_stats,
        *(hashlib.sha256(text.encode()).hexdigest() for text in (runs_csv, kept_text)),
    )


def generate_nested_repeats(rng, depth):
    if depth == 0:
        return rng.choices("abc", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 2))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 6)
    ]


@settings(max_examples=1500, deadline=None)
@given(symbols=st.lists(st.integers(0, 2), max_size=60))
def test_automaton_finds_all_maximal_repetitions(symbols):
    assert find_runs(symbols) == reference_runs(symbols, 2, 2)


def test_find_runs_matches_reference_on_highly_repetitive_sequences():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 3000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(3000)]
    growing_runs = [
        symbol for run_length in range(70) for symbol in [0] * run_length + [1]
    ]
    for symbols in (
        fibonacci,
        thue_morse,
        growing_runs,
        random.Random(1).choices([0, 1], k=5000),
    ):
        assert find_runs(symbols) == reference_runs(symbols, 2, 2)


@given(
    texts=st.lists(
        st.binary(max_size=12) | st.text(" \t\n\x0b\x0c\r\x1c\x08ab").map(str.encode),
        max_size=5,
    )
)
def test_split_words_matches_python_bytes_split(texts):
    words = split_words(pa.array([b"cut off", *texts], pa.binary())[1:])
    decoded_words = words.distinct.take(words.numbers).to_pylist()
    assert [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:], strict=False)
    ] == [text.split() for text in texts]


def test_report_matches_brute_force_on_nested_repeats_and_edge_cases(spark):
    rng = random.Random(3)
    docs = edge_case_docs() + [
        (100 + n, " ".join(generate_nested_repeats(rng, n % 4))) for n in range(300)
    ]
    docs += [
        (500, "a " * 5),
        (501, "a " * 6),
        (501, "a " * 6),
        (502, "a b " * 3 + "a"),
        (503, "a " * 7 + "b " * 7),
    ]
    report_df = periodic_run_report(with_colliding_columns(make_docs_df(spark, docs)))
    assert collect_multiset(report_df, "*") == Counter(
        reference_report(doc_id, split_into_words(text)) for doc_id, text in docs
    )


def test_collapse_preserves_whitespace_and_other_columns_without_shuffle(spark, capsys):
    docs = [
        (1, "\tSay\n" + "no,  no.\n" * 5 + "End "),
        (2, None),
        (3, " go go go "),
        (4, "go go go"),
        (5, "é " * 6),
    ]
    docs_df = with_colliding_columns(
        spark.createDataFrame(docs, "doc_id long, text string").coalesce(1)
    )
    collapsed_df = collapse_periodic_runs(docs_df)
    assert collect_multiset(
        collapsed_df, "text", "n_words", "n_dropped", "row"
    ) == Counter(
        [
            ("\tSay\nno,  no.\nEnd ", 12, 8, "mine"),
            (None, 0, 0, "mine"),
            (" go go go ", 3, 0, "mine"),
            ("go go go", 3, 0, "mine"),
            ("é ", 6, 5, "mine"),
        ]
    )
    assert "Exchange" not in get_query_plan(collapsed_df, capsys)


@pytest.mark.parametrize(("min_words", "min_repeats"), [(0, 2), (10, 3)])
def test_respects_custom_thresholds(spark, min_words, min_repeats):
    texts = [generate_nested_repeats(random.Random(seed), 2) for seed in range(60)]
    docs_df = make_docs_df(
        spark, [(n, " ".join(words)) for n, words in enumerate(texts)]
    )
    rows = (
        collapse_periodic_runs(docs_df, min_words=min_words, min_repeats=min_repeats)
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.runs)) for row in rows] == [
        reference_runs(words, min_words, min_repeats) for words in texts
    ]


def test_collapses_long_period_at_end_of_long_text(spark):
    prefix = " ".join(map(str, range(400_000)))
    repeat_unit = generate_prose(2, 30_000)
    row = collapse_periodic_runs(
        make_docs_df(spark, [(1, " ".join([prefix, *[repeat_unit] * 4]))])
    ).first()
    assert list(map(tuple, row.runs)) == [(400_000, 120_000, 30_000)]
    assert row.text == f"{prefix} {repeat_unit} "


def test_handles_empty_input_and_rejects_invalid_min_repeats(spark):
    assert periodic_run_report(make_docs_df(spark, [])).count() == 0
    with pytest.raises(ValueError, match="two turns"):
        collapse_periodic_runs(make_docs_df(spark, []), min_repeats=1)
