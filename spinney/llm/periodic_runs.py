"""Detect periodic runs (consecutively repeated word sequences) and collapse each to a single occurrence.

In a run of ``r`` repeats, every word bigram occurs at least ``r - 1`` times. No run can therefore
span a rarer bigram, so texts can be split there without missing any runs. Each span long enough to
contain a run is passed to :mod:`spinney.llm.suffix_automaton`, which finds the runs of all periods.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, get, when

from spinney.llm.documents import temp_column_name, text_bytes
from spinney.llm.suffix_automaton import find_runs
from spinney.llm.tasks import counts_to_offsets, make_sliced_udf
from spinney.llm.words import (
    WordBatch,
    to_binary_array,
    flatten_binary_array,
    split_words,
)

MIN_RUN_WORDS = 6
MIN_REPEATS = 4

_RESULT_SCHEMA = "n_words long, n_dropped long, runs array<struct<start: long, length: long, period: long>>, rest binary"


def collapse_periodic_runs(
    docs: DataFrame, *, min_words: int = MIN_RUN_WORDS, min_repeats: int = MIN_REPEATS
) -> DataFrame:
    """Drop the words of each run that follow its first period, without a shuffle.

    A run is a maximal span in which words ``period`` apart are equal, ``period`` being the smallest
    such distance, with at least ``min_words`` words and ``min_repeats`` repeats. Returns every row with
    ``text`` collapsed, and adds ``n_words`` (the original count), ``n_dropped`` and ``runs``. Each run
    has ``start`` (a zero-based word index), ``length`` and ``period``. Runs are sorted by start, then
    period, and may overlap or be nested.

    Remaining words keep their trailing whitespace. Texts without runs, including null and empty ones,
    are unchanged. Each row is processed independently and in full, regardless of its id or duplicates,
    so memory use grows with the longest text. Existing columns with the output names are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run has at least two turns")
    collapse = partial(_collapse_batch, min_words=min_words, min_repeats=min_repeats)
    temp_name = temp_column_name(docs)
    result = col(temp_name)
    output_columns = {
        "text": when(result["n_dropped"] > 0, result["rest"].cast("string")).otherwise(
            col("text")
        ),
        **{field: result[field] for field in ("n_words", "n_dropped", "runs")},
    }
    with_result = docs.withColumn(
        temp_name,
        make_sliced_udf(docs.sparkSession, lambda: collapse, _RESULT_SCHEMA)(
            text_bytes()
        ),
    )
    return with_result.withColumns(output_columns).drop(temp_name)


def most_repeated_run(runs: Column) -> Column:
    """Return the run with the most repeats (compared as exact fractions), or null if none. Ties go to the first."""

    def max_by_repeats(best: Column, run: Column) -> Column:
        return when(
            run["length"] * best["period"] > best["length"] * run["period"], run
        ).otherwise(best)

    return aggregate(runs, get(runs, 0), max_by_repeats)


def _collapse_batch(
    texts: pa.Array, min_words: int, min_repeats: int
) -> pa.StructArray:
    words = split_words(texts)
    runs = [
        (span_start + start, length, period)
        for span_start, span_stop in _find_candidate_spans(
            words, max(min_words, min_repeats), min_repeats - 1
        )
        for start, length, period in find_runs(
            memoryview(words.numbers[span_start:span_stop]), min_words, min_repeats
        )
    ]
    start, length, period = np.array(runs, np.int64).reshape(-1, 3).T
    coverage_deltas = np.zeros(len(words.numbers) + 1, np.int32)
    np.add.at(coverage_deltas, start + period, 1)
    np.add.at(coverage_deltas, start + length, -1)
    drop_mask = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0

    run_offsets = np.searchsorted(start, words.offsets)
    relative_start = start - np.repeat(words.offsets[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [relative_start, length, period], ["start", "length", "period"]
    )
    n_dropped = np.diff(counts_to_offsets(drop_mask)[words.offsets])
    fields = {
        "n_words": np.diff(words.offsets),
        "n_dropped": n_dropped,
        "runs": pa.ListArray.from_arrays(
            pa.array(run_offsets, pa.int32()), run_structs
        ),
        "rest": _rebuild_changed_texts(
            texts, words, drop_mask, np.flatnonzero(n_dropped)
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_candidate_spans(
    words: WordBatch, min_words: int, min_bigram_count: int
) -> list[list[int]]:
    """Return the maximal word spans whose bigrams all occur at least ``min_bigram_count`` times in their text."""
    word_ids = words.numbers
    n_distinct = len(words.distinct)
    text_indices = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    bigram_keys = (
        text_indices[:-1] * n_distinct + word_ids[:-1]
    ) * n_distinct + word_ids[1:]
    bigram_ids = pa.array(bigram_keys).dictionary_encode().indices.to_numpy()
    is_frequent = (np.bincount(bigram_ids)[bigram_ids] >= min_bigram_count) & (
        text_indices[:-1] == text_indices[1:]
    )
    spans = np.flatnonzero(np.diff(is_frequent, prepend=False, append=False)).reshape(
        -1, 2
    ) + [0, 1]
    return spans[spans[:, 1] - spans[:, 0] >= min_words].tolist()


def _rebuild_changed_texts(
    texts: pa.Array,
    words: WordBatch,
    drop_mask: np.ndarray,
    changed_indices: np.ndarray,
) -> pa.Array:
    """Rebuild changed texts without their dropped words. Others are returned empty, since Spark has the originals."""
    data, byte_offsets = flatten_binary_array(texts)
    keep_mask = np.zeros(len(data), bool)
    sizes = np.zeros(len(texts), np.int64)
    for i in changed_indices:
        word_slice = slice(*words.offsets[i : i + 2])
        boundaries = np.concatenate(
            [
                byte_offsets[i : i + 1],
                words.starts[word_slice],
                byte_offsets[i + 1 : i + 2],
            ]
        )
        text_mask = keep_mask[boundaries[0] : boundaries[-1]] = np.repeat(
            np.append(True, ~drop_mask[word_slice]), np.diff(boundaries)
        )
        sizes[i] = np.count_nonzero(text_mask)
    return to_binary_array(data[keep_mask], counts_to_offsets(sizes))
