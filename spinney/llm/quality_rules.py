"""Quality filtering on text statistics: two fixed rules, then a learned decision list, all as Spark expressions."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    call_function,
    col,
    exists,
    get,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spinney.functions.columns import column, safe_divide
from spinney.llm.decision_lists import Rule, first_matching_rule, learn_rules
from spinney.llm.documents import (
    WORD_PATTERN,
    collect_labelled_sample,
    let,
    total,
    text_or_empty,
    expand_struct,
    extract_words,
)

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = "[#*$%&|<>]"
MAX_TRAINING_ROWS = 4000

# Features available to rules, each a ratio of two counts. Word and line lengths are excluded: they
# vary by language and genre, so rules on them reject clean text types missing from the labelled data.
SHARES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS
) -> tuple[Rule, ...]:
    """Learn rules that reject documents like those labelled 0, from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and the column named by ``label``. Returns no rules unless both classes are present.
    """
    ratios = let(
        _compute_text_counts(text_or_empty()),
        lambda counts: array(*_compute_ratios(counts).values()),
    )
    sample = collect_labelled_sample(docs, labels, label, ratios, max_rows)
    features = {
        name: np.array([row.features[index] for row in sample])
        for index, name in enumerate(SHARES)
    }
    return learn_rules(features, np.array([row.label == 0 for row in sample], bool))


def apply_quality_rules(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Add text counts and the ``base_failed``, ``rule`` and ``kept`` columns without a shuffle.

    The counts are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_capitals``,
    ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an earlier line) and ``n_repeat_words``
    (words in 8-word windows that occur more than once). ``base_failed`` flags texts with under 20 words
    or over 30% repeated words, so null and empty texts fail. ``rule`` is the first of ``rules`` that
    rejects the text, or null. Each row is evaluated independently, regardless of its id or duplicates.
    """
    with_counts = expand_struct(docs, _compute_text_counts(text_or_empty()))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | too_repetitive
    rule = first_matching_rule(rules, _compute_ratios(with_counts))
    return with_counts.withColumns(
        {"base_failed": base_failed, "rule": rule, "kept": ~base_failed & rule.isNull()}
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the rows that pass :func:`apply_quality_rules`, with only their original columns."""
    evaluated = apply_quality_rules(
        docs.select(column("text"), struct("*").alias("row")), rules
    )
    return evaluated.filter("kept").select("row.*")


def _compute_ratios(counts: Column | DataFrame) -> Mapping[str, Column]:
    return {
        name: safe_divide(counts[numerator], counts[denominator], 0.0)
        for name, (numerator, denominator) in SHARES.items()
    }


def _compute_text_counts(text: Column) -> Column:
    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(SYMBOLS)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": when(
                size(words) > REPEAT_WINDOW, _count_repeated_words(words)
            ).otherwise(0),
        }
        return struct(
            *[value.cast("long").alias(name) for name, value in counts.items()]
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(
        extract_words(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate windows, storing only a few integers per window.

    Windows are sorted by a key that packs their hash into the high bits and their start index into the
    low bits, and words are compared only when hashes match. Words are accessed by index, which takes
    constant time, whereas ``slice`` would copy the whole array.
    """

    def get_window(start: Column) -> list[Column]:
        return [words[start.cast("int") + offset] for offset in range(REPEAT_WINDOW)]

    def find_duplicate_starts(keys: Column, start_mask: Column) -> Column:
        def has_duplicate(key: Column, index: Column) -> Column:
            def same_hash(other: Column) -> Column:
                return key.bitwiseXOR(other).between(1, start_mask)

            def same_words(other: Column) -> Column:
                pairs = zip(
                    get_window(key.bitwiseAND(start_mask)),
                    get_window(other.bitwiseAND(start_mask)),
                    strict=True,
                )
                return reduce(
                    and_, [left == right for left, right in pairs], same_hash(other)
                )

            has_adjacent_duplicate = same_words(get(keys, index - 1)) | same_words(
                get(keys, index + 1)
            )
            needs_full_scan = same_hash(get(keys, index - 2)) | same_hash(
                get(keys, index + 2)
            )
            return when(has_adjacent_duplicate, True).when(
                needs_full_scan, exists(keys, same_words)
            )

        return sort_array(
            transform(
                F.filter(keys, has_duplicate), lambda key: key.bitwiseAND(start_mask)
            )
        )

    def count_covered_words(hashes: Column, start_mask: Column) -> Column:
        def count_new_words(starts: Column) -> Column:
            return transform(
                starts,
                lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
            )

        keys = sort_array(
            transform(
                hashes,
                lambda value, start: value.bitwiseOR(start_mask) - start_mask + start,
            )
        )
        return total(
            let(
                let(
                    keys,
                    lambda sorted_keys: find_duplicate_starts(sorted_keys, start_mask),
                ),
                count_new_words,
            )
        )

    def count_from_hashes(hashes: Column) -> Column:
        start_mask = (
            call_function("shiftleft", lit(1).cast("long"), length(F.bin(size(hashes))))
            - 1
        )
        has_duplicate_hashes = size(array_distinct(hashes)) < size(hashes)
        return when(
            has_duplicate_hashes,
            let(start_mask, lambda mask: count_covered_words(hashes, mask)),
        ).otherwise(0)

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    return let(
        transform(starts, lambda start: _window_hash(get_window(start))),
        count_from_hashes,
    )


def _window_hash(words: Sequence[Column]) -> Column:
    return xxhash64(*words)
