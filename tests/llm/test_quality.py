"""Test quality rules against a reference implementation, and both quality filters for accuracy on held-out rows."""

import math
import random
import re
import unicodedata
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, when, xxhash64

from spinney.llm import byte_network, quality_rules, queries
from spinney.llm.byte_network import score_quality, train_byte_network
from spinney.llm.decision_lists import Condition, Rule, first_matching_rule, learn_rules
from spinney.llm.quality_rules import (
    apply_quality_rules,
    drop_low_quality,
    learn_quality_rules,
)
from spinney.operators.frames import create_local_df
from spinney.sources.tables import read_table
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    generate_prose,
    uses_python_udf,
    with_colliding_columns,
    split_into_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if window_counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.mark.parametrize("colliding", [False, True])
def test_counts_match_reference(spark, capsys, monkeypatch, colliding):
    if colliding:
        # Force hash collisions between windows that start with the same one-letter word.
        monkeypatch.setattr(
            quality_rules,
            "_window_hash",
            lambda words: when(words[0].isin("a", "b"), xxhash64(words[0])).otherwise(
                xxhash64(*words)
            ),
        )
    rng = random.Random(5)
    tokens = ["a ", "b ", "a\n", "#|\r\n", " \n"]
    texts = [
        "".join(rng.choices(tokens, [9, 2, 2, 1, 1], k=rng.randrange(60)))
        for _ in range(300)
    ]
    docs = [*edge_case_docs(), *enumerate(texts, start=100)]
    docs += [
        (
            500 + n,
            f"{generate_prose(1, 9)} {generate_prose(2, 42 - n)} {generate_prose(1, 9)}",
        )
        for n in (0, 1)
    ]
    result_df = apply_quality_rules(with_colliding_columns(make_docs_df(spark, docs)))
    assert collect_multiset(result_df, "doc_id", *BASE_COLUMNS, "kept") == Counter(
        (doc_id, *reference_counts(text), not reference_counts(text)[-1])
        for doc_id, text in docs
    )
    assert not uses_python_udf(result_df, capsys)


def test_sequential_covering_recovers_conjunctions_despite_label_noise():
    rng = np.random.default_rng(6)
    train_features, test_features = (
        {name: rng.random(3000) for name in "abcd"} for _ in range(2)
    )
    true_labels = [
        (x["a"] > 0.7) & (x["b"] <= 0.4) | (x["c"] > 0.9)
        for x in (train_features, test_features)
    ]
    rules = learn_rules(train_features, true_labels[0] ^ (rng.random(3000) < 0.02))
    assert (
        np.mean(
            np.any([rule.holds(test_features) for rule in rules], axis=0)
            == true_labels[1]
        )
        > 0.98
    )
    assert sum(len(rule.conditions) for rule in rules) <= 8


@pytest.mark.parametrize("target", [[], [False] * 9, [True] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_feature(target):
    assert learn_rules({"a": np.ones(len(target))}, np.array(target, bool)) == ()


def test_returns_first_matching_rule(spark):
    rules = [
        Rule((Condition("x", True, 2), Condition("x", False, 3))),
        Rule((Condition("x", True, 1),)),
    ]
    rows = (
        spark.range(1, 5).select(first_matching_rule(rules, {"x": col("id")})).collect()
    )
    assert [row[0] for row in rows] == [None, "x > 1", "x > 2 and x <= 3", "x > 1"]


def test_learned_rules_are_accurate_on_held_out_rows(spark, small_dir):
    docs_df, labels_df = (
        read_table(spark, small_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.filter("doc_id % 2 = 0"))
    test_df = (
        apply_quality_rules(docs_df, rules)
        .join(labels_df.filter("doc_id % 2 = 1"), "doc_id")
        .filter("n_words >= 20")
    )
    keep_rates = dict(
        test_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.99 and keep_rates[0] < 0.1
    assert (
        drop_low_quality(docs_df, rules).count()
        == apply_quality_rules(docs_df, rules).filter("kept").count()
    )


def test_learned_rule_results_match_reference(spark, small_dir):
    docs_df = read_table(spark, small_dir, "documents")
    rules = learn_quality_rules(docs_df, read_table(spark, small_dir, "labels"))
    assert rules
    for row in apply_quality_rules(docs_df, rules).collect():
        n_words, word_chars, n_symbols, n_dup_lines, n_repeated, failed = (
            reference_counts(row.text)
        )
        ratios = {
            "symbols_per_word": (n_symbols, n_words),
            "repeated_word_share": (n_repeated, n_words),
            "repeated_line_share": (
                n_dup_lines,
                sum(bool(split_into_words(line)) for line in row.text.split("\n")),
            ),
            "capital_share": (
                sum(unicodedata.category(character) == "Lu" for character in row.text),
                word_chars,
            ),
        }
        features = {
            name: np.array([count / max(total, 1)])
            for name, (count, total) in ratios.items()
        }
        expected_rule = next(
            (str(rule) for rule in rules if rule.holds(features)[0]), None
        )
        assert (row.rule, row.kept) == (
            expected_rule,
            not failed and expected_rule is None,
        )


def test_rules_report_covers_every_document(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents").select("doc_id", "text").collect()
    report_df = queries.quality_rules(spark, tiny_dir)
    assert collect_multiset(report_df, "doc_id", *BASE_COLUMNS) == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in docs
    )
    assert report_df.filter("kept AND base_failed").isEmpty()


def test_handles_invalid_labels_and_empty_tables(spark):
    docs_df = make_docs_df(spark, edge_case_docs())
    invalid_labels_df = make_labels_df(
        spark, [(None, 0), (4, None), (6, 0), (6, 1), (8, 7), (99, 0)]
    )
    assert learn_quality_rules(docs_df, invalid_labels_df) == ()
    assert collect_multiset(
        score_quality(docs_df, train_byte_network(docs_df, invalid_labels_df)), "score"
    ) == {(0.5,): len(edge_case_docs())}
    empty_df = make_docs_df(spark, [])
    assert (
        drop_low_quality(
            empty_df, learn_quality_rules(empty_df, invalid_labels_df)
        ).count()
        == 0
    )
    assert (
        score_quality(empty_df, train_byte_network(empty_df, invalid_labels_df)).count()
        == 0
    )


def test_classifier_is_accurate_on_held_out_rows(spark, small_dir):
    scores_df = queries.quality_classifier(spark, small_dir).join(
        read_table(spark, small_dir, "labels"), "doc_id"
    )
    positive_rates = dict(
        scores_df.filter("held_out").groupBy("quality").agg(avg("predicted")).collect()
    )
    assert positive_rates[1] > 0.97 and positive_rates[0] < 0.1


def test_classifier_scores_full_texts_and_edge_cases(spark):
    clean, junk = generate_prose(1, 500), "$$$ ### " * 3000
    train_df = make_docs_df(
        spark,
        [(n, generate_prose(n, 80) if n % 2 else junk[: 100 + n]) for n in range(40)],
    )
    network = train_byte_network(
        train_df, make_labels_df(spark, [(n, n % 2) for n in range(40)]), steps=60
    )
    docs = [*edge_case_docs(), (50, clean), (51, clean + junk)]
    rows = score_quality(
        with_colliding_columns(make_docs_df(spark, docs)), network
    ).collect()
    assert len(rows) == len(docs)
    for row in rows:
        assert row.score == pytest.approx(
            network.probabilities([(row.text or "").encode()])[0], abs=1e-5
        )
    scores = {row.doc_id: row.score for row in rows}
    assert scores[50] > 0.9 > 0.5 > scores[51]


def test_classifier_learns_from_short_junk_spans_in_long_texts(spark):
    def make_text(doc_id):
        prose = generate_prose(doc_id, 1000)
        return (
            prose
            if doc_id % 2
            else prose[: len(prose) * 3 // 10]
            + " $$$ ###" * 40
            + prose[len(prose) * 3 // 10 :]
        )

    docs_df = make_docs_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(120)]
    )
    network = train_byte_network(
        docs_df, make_labels_df(spark, [(n, n % 2) for n in range(80)]), steps=120
    )
    test_rows = score_quality(docs_df.filter("doc_id >= 80"), network).collect()
    assert all((row.score > 0.5) == row.doc_id % 2 for row in test_rows)


def test_scores_match_reference_forward_pass(spark):
    rng = np.random.default_rng(8)
    shapes = [(4, 257, 32), (32, 32), (32,), (32,), (1,)]
    filters, hidden, hidden_bias, output, output_bias = weights = [
        rng.normal(0, 0.2, shape) for shape in shapes
    ]

    def reference_score(text):
        byte_ids = [*(text or "").encode()]
        byte_ids += [256] * (256 - len(byte_ids))
        features = []
        for start in [*range(0, len(byte_ids) - 256, 240), len(byte_ids) - 256]:
            responses = [
                sum(filters[tap, byte_ids[pos + tap]] for tap in range(4))
                for pos in range(start, start + 253)
            ]
            features.append(
                np.maximum(np.max(responses, axis=0) @ hidden + hidden_bias, 0)
            )
        return 1 / (1 + math.exp(-np.mean(features, axis=0) @ output - output_bias[0]))

    texts = [
        None,
        "é",
        *(generate_prose(size, 400)[:size] for size in (230, 256, 497, 2000)),
    ]
    for row in score_quality(
        make_docs_df(spark, list(enumerate(texts))), byte_network.ByteNetwork(*weights)
    ).collect():
        assert row.score == pytest.approx(reference_score(row.text))


@pytest.mark.parametrize("size", [0, 1, 256, 257, 496, 497, 5000])
def test_chunks_cover_every_convolution_window(size):
    _, starts, _ = byte_network._compute_chunk_layout([bytes(size)])
    assert starts[0] == 0 and starts[-1] + byte_network.CHUNK_BYTES == max(
        size, byte_network.CHUNK_BYTES
    )
    assert (
        np.diff(starts) <= byte_network.CHUNK_BYTES - byte_network.FILTER_WIDTH
    ).all()


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(7)
    shapes = [(4, 257, 32), (32, 32), (32,), (32,), (1,)]
    network = byte_network.ByteNetwork(*[rng.normal(0, 0.2, shape) for shape in shapes])
    texts = [rng.bytes(700), rng.bytes(30)]
    targets = np.array([1, 0])
    chunks = [
        byte_network._extract_chunks(*byte_network._compute_chunk_layout([text])[:2])
        for text in texts
    ]

    def compute_loss():
        return -np.log(np.abs(1 - targets - network.probabilities(texts))).mean()

    for weights, gradients in zip(
        network.weights(),
        byte_network.compute_gradients(network, chunks, targets),
        strict=True,
    ):
        max_index = np.unravel_index(np.abs(gradients).argmax(), gradients.shape)
        base_loss = compute_loss()
        weights[max_index] += 1e-7
        assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
            gradients[max_index], rel=1e-3
        )
