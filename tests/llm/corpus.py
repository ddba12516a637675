"""Small synthetic corpora and reference implementations of the corpus operators. All texts are made up for testing."""

import random
import re
from collections import Counter

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spinney.operators.frames import create_local_df

Docs = list[tuple[int | None, str | None]]

# Names that operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = (
    "row fields found source first kept score n_words n_tokens text_hash passages ids rule host ngrams features "
    "probability prediction licences fingerprint a.b"
).split()


def split_into_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic sentences of pseudo-words. Each seed produces a different text."""
    rng = random.Random(seed)
    syllables = "the an er in on ou re st tion ble ly ing é ü ñ".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [20, 2, 2, 1])[0] for word in words
    )


def edge_case_docs() -> Docs:
    """Return documents covering nulls, blanks, unusual characters, long texts and words, and duplicate rows and IDs."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (
            5,
            "No\u00a0break\u2003em\x85next\x1cfile \x00 ΟΔΟΣ İst e\u0301 \u0301 😀 漢字 ▁ <|endoftext|> <s> it's 1234",
        ),
        (6, generate_prose(6, 30_000)),
        (7, "x" * 70_000 + " " + generate_prose(7, 20)),
        (8, generate_prose(8, 40)),
        (8, generate_prose(8, 40)),
        (9, generate_prose(9, 40)),
        (9, generate_prose(10, 40)),
        (None, generate_prose(8, 40)),
        (None, generate_prose(11, 40)),
        (-(2**63), "  " + generate_prose(12, 30) + "  \n"),
        (2**63 - 1, generate_prose(12, 30)),
    ]


def make_docs_df(spark: SparkSession, docs: Docs, num_partitions: int = 3) -> DataFrame:
    return create_local_df(spark, docs, "doc_id long, text string").repartition(
        num_partitions
    )


def with_colliding_columns(df: DataFrame) -> DataFrame:
    values = [lit("mine"), lit(None).cast("string")]
    return df.select(
        "*",
        *[values[i % 2].alias(name) for i, name in enumerate(COLLIDING_COLUMN_NAMES)],
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of rows, converting arrays to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def uses_python_udf(df: DataFrame, capsys) -> bool:
    df.explain()
    return bool(re.search("Python|Pandas|Arrow", capsys.readouterr().out))


def reference_kept_words(docs: Docs, window: int) -> list[list[str]]:
    """Return each document's words after removing n-grams that also occur in a document with a smaller ID."""
    tokenized_docs = [split_into_words(text) for _, text in docs]
    doc_ngrams = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in tokenized_docs
    ]
    min_doc_ids = {}
    for (doc_id, _), ngrams in zip(docs, doc_ngrams, strict=True):
        for ngram in ngrams if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    kept_words = []
    for (doc_id, _), words, ngrams in zip(
        docs, tokenized_docs, doc_ngrams, strict=True
    ):
        starts = [
            i
            for i, ngram in enumerate(ngrams)
            if doc_id is not None and min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        kept_words.append(
            [word for i, word in enumerate(words) if i not in removed_positions]
        )
    return kept_words


def reference_simhash(text: str | None) -> int:
    words = split_into_words(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = (
        [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(
    fingerprints: list[int], max_distance: int
) -> set[frozenset[int]]:
    """Return the connected components of the fingerprints, using brute-force pairwise Hamming distances."""
    unvisited, components = set(fingerprints), set()
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbours
            component += neighbours
        components.add(frozenset(component))
    return components
