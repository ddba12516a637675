"""Test URL rules against reference string matching, and the model on held-out URLs. All URLs are synthetic."""

import math
import random
import re
from collections import Counter

import pytest

from spinney.llm import queries
from spinney.llm.url_examples import BLOCKED_WORDS, generate_example_urls
from spinney.llm.url_filter import UrlRule, classify_urls, train_url_model
from spinney.operators.frames import create_local_df
from tests.helpers import sql_rows
from tests.llm.corpus import collect_multiset, with_colliding_columns

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "://",
    "http://",
    "http://com",
    "http://com/",
    "HTTP://WWW.Example.COM/en/A?x#y",
    "http://wwww.example.com/en/",
    "http://myexample.com/en/",
    "http://example.com/en",
    "http://example.com/EN/",
    "http://a.www.example.com/en/x",
    "http://example.com:80/en/",
    "http://É.net/es/",
    "http://a.net?/es/",
    "http://a.net#/fr/",
    "x?to=http://a.net/fr/b://c",
    "http://a.net/fr/\n",
    "http://planet/es/",
    "http://a.org/" + "long" * 20_000,
    "http://com/",
    "http://a.com./en/",
]


def generate_labelled_urls(seed, n_rows):
    rng = random.Random(seed)
    for _ in range(n_rows):
        blocked = rng.random() < 0.4
        noise = "".join(rng.choices("abcdefghij", k=6))
        word = rng.choice(
            ["casino", "pills", "warez"] if blocked else ["news", "docs", "school"]
        )
        url = rng.choice(
            [
                f"http://{noise}{word}.example.org/a",
                f"http://{noise}.example.org/{word}{noise}",
            ]
        )
        yield url, int(blocked)


def reference_rule_match(url):
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    host_rules = [
        rule for rule in queries.URL_RULES if f".{host}".endswith(f".{rule.host}")
    ]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(str(rule)), default=None),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    return create_local_df(
        spark,
        [*generate_labelled_urls(1, 300), (None, 1), ("http://a.org", None)],
        "url string, blocked int",
    )


@pytest.fixture(scope="module")
def model(labelled):
    return train_url_model(labelled)


def assert_rules_override_model(rows, urls):
    expected = [reference_rule_match(url) for url in urls]
    assert Counter((row.host, row.path, row.rule) for row in rows) == Counter(
        (host, path, rule and str(rule)) for host, path, rule in expected
    )
    verdict_by_rule = {str(rule): rule.verdict for rule in queries.URL_RULES}
    assert all(
        row.verdict
        == verdict_by_rule.get(row.rule, "block" if row.block_score >= 0.5 else "allow")
        for row in rows
    )


def test_handles_edge_case_urls_and_colliding_columns(spark, model):
    urls = [*EDGE_CASE_URLS, "http://casino.com/", "http://news.net/es/"]
    pages_df = with_colliding_columns(create_local_df(spark, zip(urls), "url string"))
    assert_rules_override_model(
        classify_urls(pages_df, model, queries.URL_RULES).collect(), urls
    )


def test_report_classifies_every_page(spark, tiny_dir, labelled):
    urls = [url for (url,) in sql_rows("SELECT url FROM pages", tiny_dir)]
    assert_rules_override_model(
        queries.classify_pages(spark, tiny_dir, labelled).collect(), urls
    )


def test_model_is_accurate_on_held_out_urls(spark, model):
    test_df = create_local_df(
        spark, generate_labelled_urls(2, 400), "url string, blocked int"
    )
    confusion_matrix = collect_multiset(
        classify_urls(test_df, model), "blocked", "verdict"
    )
    assert confusion_matrix[1, "block"] + confusion_matrix[0, "allow"] >= 392


def test_scores_match_reference_sum_over_hashed_ngrams(spark, model):
    hashing_tf, lr_model = model.stages
    weights = lr_model.coefficients.toArray()
    urls = [None, "http://a.B", "http://My-Casino.org/Ré/news?x"]
    for row in classify_urls(
        create_local_df(spark, zip(urls), "url string"), model
    ).collect():
        parts = {"h": f".{row.host}.", "p": row.path.lower()}.items()
        ngrams = [
            prefix + text[i : i + n]
            for prefix, text in parts
            for n in (3, 4, 5)
            for i in range(len(text) - n + 1)
        ]
        margin = lr_model.intercept + sum(
            weights[bucket] for bucket in set(map(hashing_tf.indexOf, ngrams))
        )
        assert row.block_score == pytest.approx(1 / (1 + math.exp(-margin)))


def test_starter_model_generalises_to_unseen_hosts_and_word_forms(spark):
    starter_model = train_url_model(generate_example_urls(spark))
    confusion_matrix = collect_multiset(
        classify_urls(generate_example_urls(spark, 1000, seed=8), starter_model),
        "blocked",
        "verdict",
    )
    assert confusion_matrix[1, "block"] + confusion_matrix[0, "allow"] >= 950

    blocked_hosts = "roulette-gambling onlinecasinos24 gamblers-jackpots pokerroom-bonuses paydayloan4u keygens-cracked"
    allowed_hosts = "www.nobelprize pharmacologist farmers-market wintergarden middlesex freedoms soundtracks crossroads"
    hosts = [
        (host, verdict)
        for names, verdict in ((blocked_hosts, "block"), (allowed_hosts, "allow"))
        for host in names.split()
    ]
    urls = [(f"https://{host}.example.org/about/", verdict) for host, verdict in hosts]
    classified_df = classify_urls(
        create_local_df(spark, urls, "url string, wanted string"), starter_model
    )
    assert (
        classified_df.filter("verdict <> wanted")
        .select("host", "block_score")
        .collect()
        == []
    )


def test_pages_without_rule_are_blocked_iff_host_contains_blocked_word(
    spark, small_dir
):
    rows = queries.url_filter(spark, small_dir).filter("rule IS NULL").collect()
    blocked_words = " ".join(BLOCKED_WORDS.values()).split()
    has_blocked_word = [
        not set(re.split("[-.]", row.host)).isdisjoint(blocked_words) for row in rows
    ]
    assert (
        any(has_blocked_word)
        and [row.verdict == "block" for row in rows] == has_blocked_word
    )


def test_handles_empty_table_and_rejects_single_class_and_invalid_rule(
    spark, model, labelled
):
    assert classify_urls(create_local_df(spark, [], "url string"), model).count() == 0
    with pytest.raises(ValueError, match="both"):
        train_url_model(labelled.filter("blocked = 1"))
    with pytest.raises(ValueError, match="allow or block"):
        UrlRule("maybe", "com")
