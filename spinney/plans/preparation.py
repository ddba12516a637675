"""Label dictionaries, train/test splits and cross-validation folds for the audit tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spinney.functions.hashing import hash_bucket
from spinney.operators import labels, splits
from spinney.operators.examples import Examples, prepare_examples
from spinney.operators.frames import union_all
from spinney.sources.tables import (
    AUDIT_ROLES,
    EXTRACT_ROLES,
    read_keyed_table,
    read_table,
)
from spinney.storage import resolve_output_folder, write_partitions, write_table

AUDIT_SEED = 1234
TICKET = "id_audit_ticket"
LABEL = AUDIT_ROLES.label
RELATIVE_KEYS = (TICKET, "id_review", "id_claim", "id_exposed")


def audit_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Build examples from audits with a valid label and finite features, keeping their ticket IDs."""
    return prepare_examples(
        read_keyed_table(spark, data_dir, "claim_audits"), AUDIT_ROLES, keep=[TICKET]
    )


def extract_examples(spark: SparkSession, data_dir: str) -> Examples:
    """Build examples with ticket IDs from the cleaned extract, where ``yes`` is the positive class."""
    return prepare_examples(
        read_keyed_table(spark, data_dir, "claim_audits_clean"),
        EXTRACT_ROLES,
        keep=[TICKET],
    )


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the labels of each audit table by descending frequency."""
    labels_df = union_all(
        read_table(spark, data_dir, name).select(
            lit(name).alias("source"), col(LABEL).cast("string")
        )
        for name in ("claim_audits", "claim_audits_clean")
    )
    return labels.build_label_dictionary(labels_df, LABEL, by=["source"])


def label_index_and_decode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Encode the extract's labels as indexes, then decode them using the saved ``dictionary``."""
    audits = read_table(spark, data_dir, "claim_audits_clean").select(TICKET, LABEL)
    output_dir = resolve_output_folder(spark, output, "labels")
    dictionary = write_table(
        labels.build_label_dictionary(audits, LABEL), f"{output_dir}/dictionary"
    )
    indexed = labels.encode_labels(audits, LABEL, dictionary).drop(LABEL)
    return labels.decode_labels(indexed, "label_index", dictionary)


def seeded_train_test_split(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Assign each audit row independently to the training (about 70%) or test (about 30%) split."""
    audits = splits.assign_split(
        read_keyed_table(spark, data_dir, "claim_audits"), splits.ROW_KEY, seed=seed
    )
    return audits.select(TICKET, "id_review", LABEL, "split")


def split_leakage(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Count the valid test rows that share a ticket, review, claim or claimant with a training row.

    Training jobs split at the row level, so related rows can appear in both splits and inflate the test
    metrics. A large ``leaked_share`` is a reason to split by that column instead.
    """
    audits = prepare_examples(
        read_keyed_table(spark, data_dir, "claim_audits"),
        AUDIT_ROLES,
        keep=RELATIVE_KEYS,
    )
    return splits.measure_leakage(audits.split(seed).rows, RELATIVE_KEYS)


def keyed_train_test_split(
    spark: SparkSession,
    data_dir: str,
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Split by ticket, write ``audits/split=train`` and ``audits/split=test``, and return each ticket's split.

    A ticket's assignment is stable as data is added, so test rows never leak into later training runs.
    """
    audits = read_table(spark, data_dir, "claim_audits")
    output_dir = resolve_output_folder(spark, output, "ticket_split")
    write_partitions(
        splits.assign_split(audits, TICKET, seed=seed),
        f"{output_dir}/audits",
        "split",
        splits.SIDES,
    )

    tickets = splits.assign_split(
        audits.groupBy(TICKET).agg(count("*").alias("n_rows")), TICKET, seed=seed
    )
    return tickets.select(
        TICKET, hash_bucket(col(TICKET), seed).alias("bucket"), "split", "n_rows"
    )


def cross_validation_folds(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Deterministically assign each ticket with a valid audit to one of three folds."""
    audits = audit_examples(spark, data_dir).rows
    tickets = audits.groupBy(TICKET).agg(
        count("*").alias("n_rows"), F.sum("label").alias("n_failures")
    )
    return splits.assign_folds(tickets, TICKET, seed=seed).select(
        TICKET, "fold", "n_rows", "n_failures"
    )
