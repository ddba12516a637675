"""A positional inverted index with phrase and proximity search, using only native Spark expressions.

The index is a Parquet table of postings: ``term``, ``doc_no`` and ``position``. Each file is a segment
covering a subset of documents, with postings clustered by term, so building the index needs no shuffle
and a frequent term's posting list is spread across all segments. Every document, even an empty one,
ends with a sentinel posting for the empty term that stores its length, ``doc_id`` and ``text_hash``.

A term is a run of characters other than ASCII punctuation, whitespace and control characters, with A-Z lowercased.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    explode,
    expr,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    try_element_at,
    when,
)

from spinney.llm.documents import (
    MAX_BROADCAST_KEYS,
    materialize,
    row_key,
    text_or_empty,
)
from spinney.storage import broadcast_if_small, write_table

TERM = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# A phrase takes a few hundred bytes, whereas a key takes only a few.
MAX_BROADCAST_PHRASES = MAX_BROADCAST_KEYS // 10

_END = ""
_POSTINGS = "term string, doc_no long, position int, doc_id long, text_hash long"
_PLACE = ["doc_no", "position", "term"]


def extract_terms(text: Column) -> Column:
    return regexp_extract_all(
        translate(text, ascii_uppercase, ascii_lowercase), lit(TERM), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """A stored index, backed by its ``postings`` table and reusable across searches."""

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> "PositionalIndex":
        """Index all terms in ``docs`` and write the postings to a new ``folder``.

        Each row is indexed as a separate document, even with null ids, duplicate ids or duplicate rows.
        Null and empty texts become documents with no terms. Other columns are ignored.
        """
        tokenized = docs.select(
            *row_key(),
            monotonically_increasing_id().alias("doc_no"),
            extract_terms(text_or_empty()).alias("terms")
        )
        exploded = tokenized.select(
            "*", posexplode(array_append("terms", _END)).alias("position", "term")
        )
        key_columns = [
            when(col("term") == _END, col(name)).alias(name)
            for name in ("doc_id", "text_hash")
        ]
        # Term order is irrelevant, and Spark sorts on a single integer key in linear time.
        postings = exploded.select(
            "term", "doc_no", "position", *key_columns
        ).sortWithinPartitions(F.hash("term"))
        return cls(write_table(postings, folder))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "PositionalIndex":
        return cls(spark.read.schema(_POSTINGS).parquet(folder))

    def documents(self) -> DataFrame:
        """Return ``doc_no``, ``doc_id``, ``text_hash`` and ``n_words`` for every indexed row."""
        sentinels = self.postings.filter(col("term") == _END)
        return sentinels.select(
            "doc_no",
            "doc_id",
            "text_hash",
            col("position").cast("long").alias("n_words"),
        )

    def search(self, phrases: DataFrame, *, slop: int = 0) -> DataFrame:
        """Find all in-order matches of each phrase's terms, allowing at most ``slop`` intervening words in total.

        ``phrases`` has a unique ``phrase_no`` and ``terms``; an empty or null list never matches.
        Returns ``phrase_no``, ``doc_no``, the terms' ``positions`` and ``n_between``, which is 0 for
        an exact match. If several matches start at the same word, the one that ends first is returned.

        Candidate start positions are the postings of each phrase's rarest term, minus that term's offset.
        These are intersected with the second rarest term's postings before being joined to the common terms.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        phrase_plans = materialize(self._rarest_first(phrases))
        plan_lookup = broadcast_if_small(phrase_plans, MAX_BROADCAST_PHRASES)
        second_rarest = coalesce(get("slots", 1), get("slots", 0))
        shift = explode(array(*map(lit, range(slop + 1)))).alias("shift")

        def build_probes(starts: DataFrame, slot: Column) -> DataFrame:
            """Enumerate the possible positions of the term in ``slot`` for a phrase beginning at ``start``."""
            position = (col("start") + col("slot.offset") + col("shift")).alias(
                "position"
            )
            return (
                starts.withColumn("slot", slot)
                .select("*", shift)
                .select("*", "slot.*", position)
            )

        rarest_pairs = phrase_plans.select(
            "phrase_no", inline(F.slice("slots", 1, 1)), second_rarest.alias("next")
        )
        starts = (
            self.postings.join(
                broadcast_if_small(rarest_pairs, MAX_BROADCAST_KEYS), "term"
            )
            .select("*", shift)
            .select(
                "phrase_no",
                "doc_no",
                "next",
                expr("position - offset - shift").alias("start"),
            )
            .filter(col("start") >= 0)
        )
        candidates = materialize(
            build_probes(starts, col("next"))
            .join(
                self._postings_of(
                    phrase_plans.select(second_rarest["term"].alias("term"))
                ),
                _PLACE,
                "left_semi",
            )
            .select("phrase_no", "doc_no", "start")
            .distinct()
        )

        term_postings = self._postings_of(
            phrase_plans.select(explode("slots.term").alias("term"))
        )
        candidate_docs = materialize(candidates.select("doc_no").distinct())
        if candidate_docs.count() <= MAX_BROADCAST_KEYS:
            term_postings = term_postings.join(
                broadcast(candidate_docs), "doc_no", "left_semi"
            )
        return (
            build_probes(candidates.join(plan_lookup, "phrase_no"), explode("slots"))
            .withColumn("n_terms", size("slots"))
            .join(term_postings, _PLACE, "left_semi")
            .groupBy("phrase_no", "doc_no", "start", "n_terms")
            .agg(
                _earliest_ordered_match(
                    sort_array(collect_list(struct("offset", "position")))
                ).alias("positions")
            )
            .filter(
                (size("positions") == col("n_terms"))
                & (get("positions", 0) == col("start"))
            )
            .withColumn(
                "n_between",
                element_at("positions", -1) + 1 - col("start") - col("n_terms"),
            )
            .drop("start", "n_terms")
        )

    def _postings_of(self, terms: DataFrame) -> DataFrame:
        distinct_terms = broadcast_if_small(terms.distinct(), MAX_BROADCAST_KEYS)
        return self.postings.select(_PLACE).join(distinct_terms, "term", "left_semi")

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return each phrase's terms and offsets as ``slots``, rarest first. Drop phrases with unindexed terms."""
        slots = phrases.select("phrase_no", posexplode("terms").alias("offset", "term"))
        term_postings = self._postings_of(
            slots.select("term").filter(col("term") != _END)
        )
        frequencies = term_postings.groupBy("term").agg(count("*").alias("frequency"))
        return (
            slots.join(
                broadcast_if_small(frequencies, MAX_BROADCAST_KEYS), "term", "left"
            )
            .groupBy("phrase_no")
            .agg(
                sort_array(collect_list(struct("frequency", "offset", "term"))).alias(
                    "slots"
                )
            )
            .filter(col("slots")[0]["frequency"].isNotNull())
        )


def _earliest_ordered_match(hits: Column) -> Column:
    """Given sorted (offset, position) pairs, greedily pick each offset's first position after the previous pick."""

    def extend_match(positions: Column, hit: Column) -> Column:
        last_position = coalesce(try_element_at(positions, lit(-1)), lit(-1))
        is_next = (hit["offset"] == size(positions)) & (hit["position"] > last_position)
        return when(is_next, array_append(positions, hit["position"])).otherwise(
            positions
        )

    return aggregate(hits, array().cast("array<int>"), extend_match)
