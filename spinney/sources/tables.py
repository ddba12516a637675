"""Schemas and readers for the project's Parquet tables, each stored as ``<data_dir>/<name>.parquet``."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from spinney.functions.columns import quote_identifier
from spinney.functions.hashing import content_key
from spinney.functions.text import strip_trailing_cr
from spinney.operators.features import ColumnRoles
from spinney.operators.records import RecordLayout
from spinney.operators.splits import ROW_KEY

# Diagnosis line format: sample id, nine cell measurements (the sixth may be "?"), class (2 or 4).
BIOPSY_LAYOUT = RecordLayout(width=11, positive_class=4, may_be_missing=(6,))

# Audit columns in order, as (table column name, CSV header name, data type, role).
AUDIT_COLUMNS = (
    ("id_audit_ticket", "id:AuditTicket", "bigint", "ignored"),
    ("id_review", "id:Review", "bigint", "ignored"),
    ("id_claim", "id:Claim", "bigint", "ignored"),
    ("id_claim_schema", "id:ClaimSchema", "bigint", "ignored"),
    ("id_version", "id:Version", "int", "ignored"),
    ("id_exposed", "id:Exposed", "bigint", "ignored"),
    ("timestamp_audit_started", "timestamp:AuditStarted", "timestamp_ntz", "ignored"),
    ("timestamp_reviewed", "timestamp:Reviewed", "timestamp_ntz", "ignored"),
    ("cnt_total_pages_of_documents", "cnt:TotalPagesOfDocuments", "int", "dropped"),
    ("cnt_successful_claims_for_firm", "cnt:SuccessfulClaimsForFirm", "int", "dropped"),
    (
        "cnt_unsuccessful_claims_for_firm",
        "cnt:UnsuccessfulClaimsForFirm",
        "int",
        "dropped",
    ),
    (
        "ratio_successful_claims_ratio_for_firm",
        "ratio:SuccessfulClaimsRatioForFirm",
        "double",
        "dropped",
    ),
    (
        "cnt_successful_claims_for_attorney",
        "cnt:SuccessfulClaimsForAttorney",
        "int",
        "dropped",
    ),
    (
        "cnt_unsuccessful_claims_for_attorney",
        "cnt:UnsuccessfulClaimsForAttorney",
        "int",
        "dropped",
    ),
    (
        "ratio_successful_claims_ratio_for_attorney",
        "ratio:SuccessfulClaimsRatioForAttorney",
        "double",
        "dropped",
    ),
    ("cnt_muts", "cnt:MUTs", "int", "dropped"),
    ("cnt_exposure_overrides", "cnt:ExposureOverrides", "int", "dropped"),
    ("has_qa_failure", "HasQAFailure", "int", "label"),
    (
        "confirmed_matches_alleged_injury",
        "confirmedMatchesAllegedInjury",
        "boolean",
        "feature",
    ),
    *((f"i_{item}", f"i:{item}", "int", "feature") for item in range(1, 28)),
    ("cnt_documents", "cnt:Documents", "int", "feature"),
    ("days_to_review", "daysToReview", "int", "feature"),
    ("ratio_pages_cited", "ratio:PagesCited", "double", "feature"),
    ("claimed_amount", "claimedAmount", "double", "feature"),
)
HEADER_NAMES = {name: header for name, header, _, _ in AUDIT_COLUMNS}
AUDIT_FEATURES = [name for name, _, _, role in AUDIT_COLUMNS if role == "feature"]

AUDIT_ROLES = ColumnRoles(
    label="has_qa_failure",
    ignored=tuple(name for name, _, _, role in AUDIT_COLUMNS if role == "ignored"),
    dropped=tuple(name for name, _, _, role in AUDIT_COLUMNS if role == "dropped"),
    required=("confirmed_matches_alleged_injury", "i_1", "i_27"),
)
# The cleaned extract has the same columns but uses "no"/"yes" string labels.
EXTRACT_ROLES = replace(AUDIT_ROLES, required=(), classes=("no", "yes"))

_FEATURE_FIELDS = ", ".join(
    f"{name} {dtype}" for name, _, dtype, role in AUDIT_COLUMNS if role == "feature"
)
BATCH_BYTES_PER_CORE = 1 << 30
STREAM_SCHEMAS = {
    "biopsy_lines": "line_id bigint, file_name string, line_no int, line string",
    "pending_reviews": (
        "id_review bigint, id_version int, id_claim bigint, id_claim_schema bigint, "
        f"timestamp_reviewed timestamp_ntz, {_FEATURE_FIELDS}"
    ),
    "review_scores": (
        "score_id bigint, model_name string, id_review bigint, id_claim_schema bigint, "
        "scored_at timestamp_ntz, score double, prediction int, label int"
    ),
}


def audit_schema() -> StructType:
    """Return the audit record schema, using the table column names."""
    return StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, _, dtype, _ in AUDIT_COLUMNS)
    )


def to_header_roles(roles: ColumnRoles) -> ColumnRoles:
    """Return a copy of the audit ``roles`` with column names mapped to CSV header names."""

    def to_header_names(names: tuple[str, ...]) -> tuple[str, ...]:
        return tuple(HEADER_NAMES[name] for name in names)

    return replace(
        roles,
        label=HEADER_NAMES[roles.label],
        ignored=to_header_names(roles.ignored),
        dropped=to_header_names(roles.dropped),
        required=to_header_names(roles.required),
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table stored as a single Parquet file or a folder of Parquet files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_keyed_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table and add a ``ROW_KEY`` from each row's values and, to distinguish duplicates, its file row index."""
    return read_keyed_parquet(spark, f"{data_dir}/{name}.parquet")


def read_keyed_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder and add a ``ROW_KEY`` that is stable across renames, moves and recompression."""
    df = spark.read.parquet(path)
    # Spark cannot hash map or variant columns, so cast them to strings first.
    unhashable_cols = {
        name for name, dtype in df.dtypes if "map<" in dtype or "variant" in dtype
    }
    hash_inputs = [
        (
            f"string({quote_identifier(name)})"
            if name in unhashable_cols
            else quote_identifier(name)
        )
        for name in df.columns
    ]
    content_hash = expr(f"xxhash64({', '.join(hash_inputs)})")
    return df.withColumn(ROW_KEY, content_key(content_hash, col("_metadata.row_index")))


def read_line_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of text lines and strip their line endings."""
    return strip_line_endings(read_table(spark, data_dir, name))


def strip_line_endings(lines: DataFrame) -> DataFrame:
    """Remove the trailing carriage return left on lines from CRLF files."""
    return lines.withColumn("line", strip_trailing_cr(col("line")))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table's existing and newly arriving files as a stream with an explicit schema.

    Micro-batches are limited to ``files_per_batch`` files if set, otherwise to ``BATCH_BYTES_PER_CORE`` per core.
    """
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
    # Use a glob, because the streaming file source rejects a path to a single file.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
