"""Five-stage pipeline that turns raw documents into a cleaned corpus and packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes
the full output of the previous stage. All but the last preserve the input columns. Null texts are
treated as empty and so fail the quality rules. Duplicate rows are deduplicated, and empty input gives
empty output. Texts are never truncated, and other columns pass through unchanged, whatever their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from spinney.functions.columns import column
from spinney.llm.documents import materialize
from spinney.llm.exact_dedup import drop_exact_duplicates
from spinney.llm.packing import build_packed_sequences, pack_documents
from spinney.llm.quality_rules import drop_low_quality, learn_quality_rules
from spinney.llm.queries import WORD_VOCABULARY_FILE
from spinney.llm.repeated_passages import remove_repeated_passages
from spinney.llm.simhash import drop_near_duplicates
from spinney.llm.tasks import limit_arrow_batch_size
from spinney.llm.tokens import TextEncoder, count_tokens, resolve_vocabulary_path
from spinney.sources.tables import read_table
from spinney.storage import (
    resolve_output_folder,
    require_unused_output,
    scratch_path,
    temporary_scratch,
)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or rejected by rules learned from ``labels``."""
    return drop_low_quality(
        docs, learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster documents by SimHash (3-word shingles, Hamming distance <= 3) and keep each cluster's smallest id."""
    with limit_arrow_batch_size(spark):
        return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of 13 or more words that appear in an earlier document, and update ``n_chars``.

    Documents that lose all their words are dropped.
    """
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", struct("*").alias("source"))
    )
    is_modified = col("n_removed") > 0
    columns = {name: col("source")[name] for name in docs.columns} | {
        "text": column("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = when(is_modified, length("text")).otherwise(
            columns["n_chars"]
        )
    remaining = deduplicated.filter(~is_modified | (col("n_removed") < col("n_words")))
    return remaining.select(*[value.alias(name) for name, value in columns.items()])


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens, plus an EOS token after each document, into sequences of 1,024 to 8,192 tokens."""
    return pack_documents(
        count_tokens(docs, resolve_vocabulary_path(WORD_VOCABULARY_FILE))
    )


STAGES = [
    ("quality_rules", quality_rules),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("substring_dedup", substring_dedup),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet, and return the packing plan.

    Writes the cleaned ``documents``, the packing ``plan`` and the packed token id ``sequences`` to
    ``output``, which defaults to a new shared directory whose path is logged. Intermediate files are removed.
    """
    require_unused_output(spark, output)
    output_dir = resolve_output_folder(spark, output, "corpus")
    tables = [read_table(spark, sf_dir, "documents")]
    with temporary_scratch(spark):
        paths = [
            *(scratch_path(spark, name) for name, _ in STAGES[:-2]),
            f"{output_dir}/documents",
            f"{output_dir}/plan",
        ]
        for (_, stage), path in zip(STAGES, paths, strict=True):
            with temporary_scratch(spark):
                tables.append(materialize(stage(spark, tables[-1], sf_dir), path))
    cleaned, plan = tables[-2:]
    tokens = cleaned.select(
        "doc_id",
        TextEncoder(spark, resolve_vocabulary_path(WORD_VOCABULARY_FILE))
        .ids()
        .alias("ids"),
    )
    materialize(build_packed_sequences(plan, tokens), f"{output_dir}/sequences")
    return plan
