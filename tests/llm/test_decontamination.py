"""Tests for the positional index and benchmark decontamination against a brute-force scan."""

import random
import re
from collections import Counter

import pytest

from spinney.llm import positional_index, queries, queries_sql
from spinney.llm.decontamination import drop_contaminated, find_contamination
from spinney.llm.positional_index import PositionalIndex
from spinney.operators.frames import create_local_df
from tests.helpers import assert_matches_sql
from tests.llm.corpus import (
    collect_multiset,
    make_docs_df,
    edge_case_docs,
    generate_prose,
    uses_python_udf,
    with_colliding_columns,
)


def extract_terms(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def reference_matches(words, phrase, slop):
    for start in (i for i, word in enumerate(words) if [word] == phrase[:1]):
        positions = []
        for pos in range(start, min(start + len(phrase) + slop, len(words))):
            if [words[pos]] == phrase[len(positions) : len(positions) + 1]:
                positions.append(pos)
        if len(positions) == len(phrase):
            yield tuple(positions), positions[-1] + 1 - start - len(phrase)


def reference_report(text, items, window=10, slop=2):
    words = extract_terms(text)
    hits = set()
    exact = set()
    near = set()
    for item_id, item_text in items:
        terms = extract_terms(item_text)
        for start in range(max(len(terms) - window, 0) + 1):
            for positions, n_between in reference_matches(
                words, terms[start : start + window], slop
            ):
                (near if n_between else exact).add(item_id)
                hits.update(() if n_between else positions)
    starts = sorted(hits - {pos + 1 for pos in hits})
    stops = sorted({pos + 1 for pos in hits} - hits)
    spans = tuple(
        (start, stop - start) for start, stop in zip(starts, stops, strict=True)
    )
    return (
        len(words),
        len(hits),
        spans,
        tuple(sorted(exact - {None})),
        bool(hits),
        tuple(sorted(near - exact - {None})),
    )


def make_benchmark_df(spark, items):
    return with_colliding_columns(
        create_local_df(spark, items, "item_id long, text string")
    )


REPORT_COLUMNS = (
    "doc_id",
    "n_words",
    "n_hit",
    "spans",
    "item_ids",
    "contaminated",
    "near_item_ids",
)


@pytest.mark.parametrize(("slop", "broadcast_limit"), [(0, 1000), (3, 0)])
def test_stored_index_finds_all_phrase_and_proximity_matches(
    spark, tmp_path, monkeypatch, slop, broadcast_limit
):
    monkeypatch.setattr(positional_index, "MAX_BROADCAST_KEYS", broadcast_limit)
    monkeypatch.setattr(positional_index, "MAX_BROADCAST_PHRASES", broadcast_limit)
    rng = random.Random(4)
    texts = [rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(40)) for _ in range(40)]
    phrases = [rng.choices("abcd", [4, 3, 2, 1], k=size % 7) for size in range(30)] + [
        ["a", "unknown"],
        ["a", ""],
    ]
    PositionalIndex.build(
        make_docs_df(spark, [(n, " ".join(words)) for n, words in enumerate(texts)]),
        f"{tmp_path}/index",
    )

    index = PositionalIndex.read(spark, f"{tmp_path}/index")
    matches_df = index.search(
        create_local_df(
            spark, enumerate(phrases), "phrase_no long, terms array<string>"
        ),
        slop=slop,
    )
    assert collect_multiset(
        matches_df.join(index.documents(), "doc_no"),
        "doc_id",
        "phrase_no",
        "positions",
        "n_between",
    ) == Counter(
        (doc_id, phrase_no, *match)
        for doc_id, words in enumerate(texts)
        for phrase_no, phrase in enumerate(phrases)
        for match in reference_matches(words, phrase, slop)
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, capsys):
    question = "What is the SUM of 2 and 2, in words_and digits: four (4)?"
    items = [
        (1, question),
        (1, question),
        (2, None),
        (3, "?!"),
        (10, "One"),
        (9, generate_prose(9, 40)),
        (None, generate_prose(11, 12)),
    ]
    items += [
        (9, "ΟΔΟΣ İst"),
        (4, "οδος"),
        (5, " ".join(generate_prose(6, 30_000).split()[-11:])),
        (6, question.upper()),
    ]
    docs = edge_case_docs() + [
        (
            20,
            f"{generate_prose(20, 30)} {question.lower()} {generate_prose(21, 5)} {question.replace(' ', '--')}",
        ),
        (21, question.replace("2 and", "2 plus and")),
        (22, question.replace("2 and", "2 x y z and")),
        (23, " ".join(extract_terms(question)[:9])),
    ]
    docs_df = with_colliding_columns(make_docs_df(spark, docs))
    report_df = find_contamination(docs_df, make_benchmark_df(spark, items))
    assert collect_multiset(report_df, *REPORT_COLUMNS) == Counter(
        (doc_id, *reference_report(text, items)) for doc_id, text in docs
    )
    assert reference_report(docs[-3][1], items)[-2:] == (False, (1, 6))
    assert not uses_python_udf(report_df, capsys)

    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, items))
    assert clean_df.columns == docs_df.columns
    assert collect_multiset(clean_df, "doc_id", "text") == Counter(
        doc for doc in docs if not reference_report(doc[1], items)[1]
    )


def test_report_matches_sql(spark, small_dir):
    report_df = queries.benchmark_decontamination(spark, small_dir).drop("n_near_items")
    assert_matches_sql(report_df, queries_sql.BENCHMARK_DECONTAMINATION, small_dir)
    assert 0 < report_df.filter("contaminated").count() < report_df.count() / 10


def test_handles_empty_inputs_and_rejects_invalid_window(spark):
    docs_df = make_docs_df(spark, [(1, "a b")])
    benchmark_df = make_benchmark_df(spark, [(1, "a")])
    assert collect_multiset(
        find_contamination(docs_df, make_benchmark_df(spark, [])), *REPORT_COLUMNS
    ) == {(1, 2, 0, (), (), False, ()): 1}
    assert find_contamination(make_docs_df(spark, []), benchmark_df).count() == 0
    with pytest.raises(ValueError, match="window"):
        find_contamination(docs_df, benchmark_df, window=0)
