"""Detect benchmark contamination in a training corpus using its positional index. No Python runs on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from spinney.llm.documents import (
    MAX_BROADCAST_KEYS,
    let,
    materialize,
    row_key,
    text_or_empty,
)
from spinney.llm.positional_index import PositionalIndex, extract_terms
from spinney.storage import broadcast_if_small, scratch_path

WINDOW_WORDS = 10
SLOP = 2


def find_contamination(
    corpus: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    slop: int = SLOP
) -> DataFrame:
    """Report each document's n-gram overlap with a benchmark that has ``item_id`` and ``text`` columns.

    ``corpus`` is a DataFrame of documents or a prebuilt index. Each item is split into n-grams of
    ``window`` terms; shorter items are matched as a single phrase. Returns one row per document:

    * ``doc_id``, ``text_hash`` and ``n_words``;
    * ``n_hit``, the number of words covered by exact n-gram matches, and their zero-based ``spans``;
    * ``item_ids``, the sorted IDs of items with an exact match, and ``contaminated``, true if ``n_hit > 0``;
    * ``near_item_ids``, items that match only with up to ``slop`` words inserted into an n-gram.

    Null and empty texts in either input have no words. Texts are never truncated. Every document row is
    reported regardless of its ID, and benchmark rows that share an ID count as one item. Items with a null
    ID contribute matches but are not listed. Other columns are ignored. An empty benchmark matches nothing.
    """
    if window < 1:
        raise ValueError("window must be positive")
    if isinstance(corpus, DataFrame):
        corpus = PositionalIndex.build(
            corpus, scratch_path(corpus.sparkSession, "index")
        )
    ngrams = explode(
        let(
            extract_terms(text_or_empty()),
            lambda terms: _sliding_windows(terms, window),
        )
    ).alias("terms")
    item_ngrams = benchmark.select("item_id", ngrams).distinct()
    phrases = materialize(
        item_ngrams.select("terms")
        .distinct()
        .withColumn("phrase_no", monotonically_increasing_id())
    )
    phrase_items = broadcast_if_small(
        item_ngrams.join(phrases, "terms").drop("terms"), MAX_BROADCAST_KEYS
    )
    matches = materialize(
        corpus.search(phrases, slop=slop).withColumn("exact", col("n_between") == 0)
    )

    matched_positions = (
        matches.filter("exact")
        .select("doc_no", explode("positions").alias("position"))
        .groupBy("doc_no")
        .agg(sort_array(collect_set("position")).alias("hits"))
    )
    matched_items = (
        matches.groupBy("doc_no", "phrase_no")
        .agg(F.max("exact").alias("exact"))
        .join(phrase_items, "phrase_no")
        .groupBy("doc_no")
        .agg(
            sort_array(collect_set(when(col("exact"), col("item_id")))).alias(
                "item_ids"
            ),
            sort_array(collect_set("item_id")).alias("all_item_ids"),
        )
    )
    hits, item_ids, all_item_ids = (
        coalesce(name, array()) for name in ("hits", "item_ids", "all_item_ids")
    )
    return (
        corpus.documents()
        .join(matched_items.join(matched_positions, "doc_no", "left"), "doc_no", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            size(hits).cast("long").alias("n_hit"),
            let(hits, _positions_to_spans).alias("spans"),
            item_ids.alias("item_ids"),
            (size(hits) > 0).alias("contaminated"),
            array_except(all_item_ids, item_ids).alias("near_item_ids"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, window: int = WINDOW_WORDS, slop: int = 0
) -> DataFrame:
    """Drop rows where :func:`find_contamination` reports an exact or near match, preserving the input schema."""
    report = find_contamination(docs, benchmark, window=window, slop=slop)
    flagged = report.filter(col("contaminated") | (size("near_item_ids") > 0))
    flagged_keys = broadcast_if_small(
        flagged.select(struct("doc_id", "text_hash").alias("key")).distinct(),
        MAX_BROADCAST_KEYS,
    )
    keyed_docs = docs.select(struct(*row_key()).alias("key"), struct("*").alias("row"))
    return keyed_docs.join(flagged_keys, "key", "left_anti").select("row.*")


def _sliding_windows(terms: Column, window: int) -> Column:
    starts = sequence(lit(0), size(terms) - window)
    ngrams = transform(
        starts,
        lambda start: array(*[terms[start + offset] for offset in range(window)]),
    )
    return when(size(terms) > window, ngrams).when(size(terms) > 0, array(terms))


def _positions_to_spans(positions: Column) -> Column:
    """Merge sorted, distinct positions into contiguous spans."""
    starts = F.filter(
        positions, lambda position, i: ~get(positions, i - 1).eqNullSafe(position - 1)
    )
    ends = F.filter(
        positions, lambda position, i: ~get(positions, i + 1).eqNullSafe(position + 1)
    )
    return zip_with(
        starts,
        ends,
        lambda start, end: struct(
            start.alias("first_word"), (end - start + 1).alias("n_words")
        ),
    )
