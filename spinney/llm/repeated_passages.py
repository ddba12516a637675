"""Cross-document passage deduplication using sharded Aho-Corasick automata.

1. Use fingerprints to find runs of repeated windows and their first occurrences.
2. Extract each of those passages from its source document once, however many documents repeat it.
3. For each shard of documents, compile its candidate passages into an automaton and scan the shard's
   documents with it. The cost therefore scales with corpus size, not corpus size times shard count.

A Bloom filter excludes texts that are not a passage's source or target from the shuffles in steps 2 and 3.

Words are only removed on an exact text match. A repeated window can be missed only if a different,
earlier window collides with it on both the 64-bit fingerprint and the bucket.
"""

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    pmod,
    struct,
    xxhash64,
)

from spinney.llm import window_links
from spinney.llm.documents import (
    MAX_BROADCAST_KEYS,
    materialize,
    temp_column_name,
    text_bytes,
    total,
)
from spinney.llm.id_filter import split_by_ids
from spinney.llm.tasks import (
    SLICE_BYTES,
    byte_sizes,
    counts_to_offsets,
    make_sliced_udf,
    iter_slices,
    limit_arrow_batch_size,
)
from spinney.storage import broadcast_if_small

WINDOW_WORDS = 13
AUTOMATON_BYTES = 1 << 18
LONGEST_SPELLED_WORD = 64
SPANS_PER_LOT = 1 << 14

_SPAN = pa.struct([("first_word", pa.int64()), ("n_words", pa.int64())])
_RESULT = pa.struct(
    [("n_words", pa.int64()), ("removed_spans", pa.list_(_SPAN)), ("rest", pa.binary())]
)
_RESULT_DDL = "n_words long, removed_spans array<struct<first_word: long, n_words: long>>, rest binary"
_PASSAGE = pa.struct([("source_id", pa.int64()), *_SPAN, ("passage", pa.binary())])
_WORD_AND_GAP = re.compile(rb"\S+\s*")


def remove_repeated_passages(
    docs: DataFrame, *, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs in a document with a smaller id.

    Returns every row with ``text`` deduplicated, and adds ``n_words`` (before removal), ``n_removed`` and
    ``removed_spans`` (zero-based word offsets). Windows are matched against the original input.
    Remaining words keep their trailing whitespace, and a text with no matches is unchanged, even if
    null. Repeats within a document, or between rows with the same id, are kept. Rows with a null id
    cannot be ordered, so they are neither modified nor used as sources.
    """
    if window < 1:
        raise ValueError("window must be positive")
    doc_id = col("doc_id").cast("long").alias("doc_id")
    texts = docs.select(doc_id, text_bytes().alias("text")).filter(
        col("doc_id").isNotNull()
    )
    with limit_arrow_batch_size(docs.sparkSession, window_links.SLICE_BYTES):
        passages = materialize(
            _passages_by_document(
                texts, materialize(window_links.find_repeated_runs(texts, window))
            )
        )

    locate_udf = make_sliced_udf(
        docs.sparkSession,
        lambda: partial(_locate_passages, window=window),
        _RESULT_DDL,
        _text_sizes,
    )
    target_docs, other_docs = split_by_ids(
        docs.select(doc_id, struct("*").alias("row")), passages, "doc_id"
    )
    joined = target_docs.join(passages, "doc_id", "left").unionByName(
        other_docs, allowMissingColumns=True
    )
    temp_name = temp_column_name(docs)
    result_col = locate_udf(
        struct("doc_id", text_bytes("row.text").alias("text"), "passages")
    ).alias(temp_name)
    output_cols = {
        "text": coalesce(col(temp_name)["rest"].cast("string"), col("text")),
        "n_words": col(temp_name)["n_words"],
        "n_removed": total(col(temp_name)["removed_spans"]["n_words"]),
        "removed_spans": col(temp_name)["removed_spans"],
    }
    return joined.select("row.*", result_col).withColumns(output_cols).drop(temp_name)


def _text_sizes(rows: pa.StructArray) -> np.ndarray:
    return byte_sizes(rows.field("text"))


def _passages_by_document(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Collect candidate ``passages`` per ``doc_id``: at most one per window, so document length bounds the list."""
    join_keys = ["source_id", "first_word", "n_words"]
    source_texts, _ = split_by_ids(texts.toDF("source_id", "text"), runs, "source_id")
    sources = source_texts.join(_group_spans_by_source(runs), "source_id")
    extracted = sources.mapInArrow(
        _extract_passages,
        "source_id long, first_word long, n_words long, passage binary",
    ).distinct()
    passages = collect_set(struct("passage", "source_id")).alias("passages")
    return runs.join(extracted, join_keys).groupBy("doc_id").agg(passages)


def _group_spans_by_source(runs: DataFrame) -> DataFrame:
    """Collect distinct ``spans`` per ``source_id``, salting skewed keys into about one row per ``SPANS_PER_LOT``."""
    skewed = (
        runs.groupBy("source_id")
        .agg(ceil(count("*") / SPANS_PER_LOT).alias("n_lots"))
        .filter("n_lots > 1")
    )
    span = struct("first_word", "n_words")
    return (
        runs.join(broadcast_if_small(skewed, MAX_BROADCAST_KEYS), "source_id", "left")
        .groupBy("source_id", pmod(xxhash64(span), col("n_lots")))
        .agg(collect_set(span).alias("spans"))
        .select("source_id", "spans")
    )


def _encode_words(words: list[bytes]) -> list[bytes]:
    """Replace overlong words with a tab-prefixed SHA-256 digest to bound automaton depth."""
    if max(map(len, words), default=0) <= LONGEST_SPELLED_WORD:
        return words
    return [
        (
            word
            if len(word) <= LONGEST_SPELLED_WORD
            else b"\t" + hashlib.sha256(word).hexdigest().encode()
        )
        for word in words
    ]


def _extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the text of each span in batches of about ``SLICE_BYTES``, regardless of how many spans a source has."""
    buffer, n_bytes = [], 0
    for source in (source for batch in batches for source in batch.to_struct_array()):
        source_id = source["source_id"].as_py()
        words = _encode_words(source["text"].as_py().split())
        for first_word, n_words in map(dict.values, source["spans"].as_py()):
            passage = b" ".join(words[first_word : first_word + n_words])
            buffer.append((source_id, first_word, n_words, passage))
            if (n_bytes := n_bytes + len(passage)) >= SLICE_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, _PASSAGE))
                buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_struct_array(pa.array(buffer, _PASSAGE))


def _locate_passages(rows: pa.StructArray, window: int) -> pa.StructArray:
    """Split a slice of documents into shards and match each shard against its candidate passages."""
    docs = rows.to_pylist()
    patterns_by_doc = [
        _filter_complete_passages(doc["passages"] or [], window) for doc in docs
    ]
    results = []
    for chunk in iter_slices(
        np.array(
            [
                sum(len(passage) for passage, _ in patterns)
                for patterns in patterns_by_doc
            ]
        ),
        AUTOMATON_BYTES,
    ):
        shard = [_Document(doc["doc_id"], doc["text"]) for doc in docs[chunk]]
        _mark_matches(
            shard,
            [pattern for patterns in patterns_by_doc[chunk] for pattern in patterns],
        )
        for doc, patterns in zip(shard, patterns_by_doc[chunk], strict=True):
            # A run with no contiguous match was built from different texts sharing an id, so retry per window.
            unmatched = [
                pattern for pattern in patterns if pattern[0] not in doc.matched
            ]
            _mark_matches(
                [doc],
                [
                    pattern
                    for passage, source_id in unmatched
                    for pattern in _split_into_windows(passage, source_id, window)
                ],
            )
            results.append(doc.result())
    return pa.array(results, _RESULT)


def _filter_complete_passages(
    passages: list[dict], window: int
) -> list[tuple[bytes, int]]:
    """Drop passages shorter than ``window``, which occur when texts share an id and a span overruns one of them."""
    return [
        (entry["passage"], entry["source_id"])
        for entry in passages
        if entry["passage"].count(b" ") >= window - 1
    ]


def _split_into_windows(
    passage: bytes, source_id: int, window: int
) -> list[tuple[bytes, int]]:
    words = passage.split(b" ")
    return [
        (b" ".join(words[start : start + window]), source_id)
        for start in range(len(words) - window + 1)
    ]


def _mark_matches(shard: list["_Document"], passages: list[tuple[bytes, int]]) -> None:
    """Mark each passage in documents with a larger id than its source, using one size-limited automaton at a time."""
    min_source_ids = dict(
        sorted(passages, key=lambda pattern: pattern[1], reverse=True)
    )
    patterns = [
        (passage, source_id) for passage, source_id in min_source_ids.items() if passage
    ]
    for chunk in iter_slices(
        np.array([len(passage) for passage, _ in patterns]), AUTOMATON_BYTES
    ):
        automaton = ahocorasick.Automaton()
        for passage, source_id in patterns[chunk]:
            automaton.add_word(f" {passage.decode('latin-1')} ", (passage, source_id))
        automaton.make_automaton()
        for doc in shard:
            doc.search(automaton)


class _Document:
    """A document's whitespace-normalised text and the byte ranges matched in it."""

    def __init__(self, doc_id: int | None, text: bytes) -> None:
        words = _encode_words(text.split())
        self.doc_id = doc_id
        self.text = text
        self.n_words = len(words)
        self.line = b" ".join([b"", *words, b""])
        self.matched: set[bytes] = set()
        self.stretches: list[tuple[int, int]] = []

    def search(self, automaton: ahocorasick.Automaton) -> None:
        if self.doc_id is None:
            return
        for end, (passage, source_id) in automaton.iter(self.line.decode("latin-1")):
            if source_id < self.doc_id:
                self.matched.add(passage)
                self.stretches.append((end - len(passage) - 1, end))

    def result(self) -> tuple[int, list[tuple[int, int]], bytes | None]:
        """Return the word count, the removed spans, and the remaining text (``None`` if nothing was removed)."""
        if not self.stretches:
            return self.n_words, [], None
        spaces = np.flatnonzero(np.frombuffer(self.line, np.uint8) == ord(" "))
        starts, stops = np.searchsorted(spaces, np.array(self.stretches)).T
        coverage = np.cumsum(
            np.bincount(starts, minlength=len(spaces))
            - np.bincount(stops, minlength=len(spaces))
        )
        boundaries = np.flatnonzero(np.diff(coverage > 0, prepend=False))

        indent = len(self.text) - len(self.text.lstrip())
        word_starts = indent + counts_to_offsets(
            list(map(len, _WORD_AND_GAP.findall(self.text)))
        )
        retained_ranges = np.concatenate(
            [[0], word_starts[boundaries], [len(self.text)]]
        ).reshape(-1, 2)
        remaining_text = b"".join(
            self.text[start:end] for start, end in retained_ranges
        )
        spans = [
            (int(start), int(end - start)) for start, end in boundaries.reshape(-1, 2)
        ]
        return (
            self.n_words,
            spans,
            (
                remaining_text.rstrip()
                if boundaries[-1] == self.n_words
                else remaining_text
            ),
        )
