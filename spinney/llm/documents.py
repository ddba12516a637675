"""Shared helpers for corpus operators: tokenisation, row keys, intermediate tables and labelled samples."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    regexp_extract_all,
    transform,
    xxhash64,
)

from spinney.storage import broadcast_if_small, setting, stage, write_table

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_BROADCAST_KEYS = 500_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(col_name: str = "text") -> Column:
    return coalesce(col(col_name).cast("string"), lit(""))


def text_bytes(col_name: str = "text") -> Column:
    return text_or_empty(col_name).cast("binary")


def extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def row_key() -> list[Column]:
    """Return the composite key (``doc_id``, ``text_hash``). The hash disambiguates duplicate or null IDs."""
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than per element when a lambda references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than any in ``df``, so it cannot collide."""
    return "_" * max(map(len, df.columns)) + "helper"


def expand_struct(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. ``explode`` stops downstream filters from recomputing it."""
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, explode(array(struct)))
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def total(values: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(values, lit(0).cast("long"), lambda acc, x: acc + x)


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to a new table, in the shared directory by default, and clean up the resulting shuffle files."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_CONF, "true"):
        return write_table(df, path) if path else stage(df)


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter ``docs`` using ``keep_flags``, which holds a :func:`row_key` and a ``kept`` flag per input row.

    Rows with the same ID and text are deduplicated: if any is flagged as kept, an arbitrary one is retained.
    """
    key_stats = keep_flags.groupBy("doc_id", "text_hash").agg(
        count("*").alias("copies"), F.max("kept").alias("kept")
    )
    dropped_or_duplicate_keys = materialize(
        key_stats.filter(~col("kept") | (col("copies") > 1))
    )
    keyed_docs = docs.select(*row_key(), F.struct("*").alias("row"))

    def join_on_row_key(keys: DataFrame, how: str) -> DataFrame:
        join_keys = keys.select(
            col("doc_id").alias("listed_id"), col("text_hash").alias("listed_hash")
        )
        condition = col("doc_id").eqNullSafe(col("listed_id")) & (
            col("text_hash") == col("listed_hash")
        )
        return keyed_docs.join(
            broadcast_if_small(join_keys, MAX_BROADCAST_KEYS), condition, how
        )

    retained_docs = join_on_row_key(dropped_or_duplicate_keys, "left_anti")
    if not (duplicate_keys := dropped_or_duplicate_keys.filter("kept")).isEmpty():
        retained_docs = retained_docs.unionByName(
            join_on_row_key(duplicate_keys, "left_semi").dropDuplicates(
                ["doc_id", "text_hash"]
            )
        )
    return retained_docs.select("row.*")


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_ids: int
) -> DataFrame:
    """Hash-sample up to ``max_ids`` IDs with a consistent 0/1 label. Returns ``doc_id``, ``text`` and ``label``."""
    valid_labels = (
        labels.select("doc_id", col(label_col).cast("int").alias("label"))
        .dropna()
        .filter("label IN (0, 1)")
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    sampled_labels = (
        label_ranges.filter("label = highest")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_ids)
    )
    return docs.select("doc_id", "text").join(
        broadcast(sampled_labels.drop("highest")), "doc_id"
    )


def collect_labelled_sample(
    docs: DataFrame, labels: DataFrame, label_col: str, features: Column, max_rows: int
) -> list:
    """Collect up to ``max_rows`` rows of ``features`` and ``label``, sampled by ID hash, in deterministic order.

    Null IDs and IDs with missing or conflicting 0/1 labels are excluded. Duplicate rows count once.
    """
    examples = sample_labelled_texts(docs, labels, label_col, max_rows)
    deduplicated = examples.select(
        *row_key(), features.alias("features"), "label"
    ).dropDuplicates(["doc_id", "text_hash"])
    return (
        deduplicated.orderBy(xxhash64("doc_id"), "text_hash")
        .limit(max_rows)
        .select("features", "label")
        .collect()
    )
