"""Ingest and validate raw diagnosis lines and audit exports for training, and report rejected records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from spinney.operators import comparison, features, records
from spinney.operators.features import ColumnRoles
from spinney.operators.frames import concurrently
from spinney.sources import delimited
from spinney.sources.tables import (
    AUDIT_ROLES,
    BIOPSY_LAYOUT,
    audit_schema,
    to_header_roles,
    read_line_table,
    read_table,
)
from spinney.storage import resolve_output_folder, write_table

_LINE_PLACE = ["line_id", "file_name", "line_no"]


def biopsy_labeled_points(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse each valid diagnosis line into a label and nine features. With ``strict``, fail on malformed lines."""
    lines = read_line_table(spark, data_dir, "biopsy_lines").select("line_id", "line")
    return records.labeled_points(lines, BIOPSY_LAYOUT, strict=strict)


def biopsy_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the rejection reason for each invalid diagnosis line, and write the raw lines to ``quarantine``."""
    rejected = records.rejected_lines(
        read_line_table(spark, data_dir, "biopsy_lines"), BIOPSY_LAYOUT
    )
    quarantine = write_table(
        rejected, f"{resolve_output_folder(spark, output, 'biopsy_lines')}/quarantine"
    )
    return quarantine.select(*_LINE_PLACE, "reason", "n_fields", "bad_field")


def biopsy_field_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the diagnosis fields for missing-value markers and non-numeric text, to decide which to filter on."""
    return records.profile_fields(
        read_line_table(spark, data_dir, "biopsy_lines"), BIOPSY_LAYOUT
    )


def describe_audit_export(
    spark: SparkSession, path: str, roles: ColumnRoles | None = None
) -> DataFrame:
    """Return each column's type, inferred from all records in the CSV exports, and its role in training."""
    role = (
        (roles or to_header_roles(AUDIT_ROLES))
        .role_column(col("column_name"))
        .alias("role")
    )
    columns = delimited.infer_columns(spark, path)
    return columns.select(
        "position", "column_name", "inferred_type", role, "n_values", "n_null"
    )


def load_audit_export(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load CSV exports into the typed table ``audits``, and malformed records into ``quarantine``."""
    schema = audit_schema()
    parsed = delimited.read_checked_csv(spark, path, schema)
    return _write_load(delimited.good_records(parsed, schema), parsed, output)


def load_complete_audits(
    spark: SparkSession, path: str, output: str | None = None
) -> DataFrame:
    """Load only audits whose required features are non-null, and return record counts per file."""
    schema = audit_schema()
    parsed = delimited.read_checked_csv(spark, path, schema)
    _write_load(
        features.drop_null_rows(
            delimited.good_records(parsed, schema), AUDIT_ROLES.required
        ),
        parsed,
        output,
    )

    is_loaded = delimited.is_good_record() & features.all_not_null(AUDIT_ROLES.required)
    return parsed.groupBy("file_path").agg(
        count_if(delimited.is_record()).alias("n_records"),
        count_if(delimited.is_good_record()).alias("n_good"),
        count_if(is_loaded).alias("n_kept"),
        count_if(is_loaded & (col(AUDIT_ROLES.label) == 1)).alias("n_failures"),
    )


def audit_csv_rejected_lines(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report audit schema violations in the stored CSV lines, and write the rejected raw lines to ``quarantine``."""
    schema = audit_schema()
    parsed = delimited.parse_records(
        read_line_table(spark, data_dir, "audit_csv_lines"), schema
    )
    output_dir = resolve_output_folder(spark, output, "audit_csv_lines")
    quarantine = write_table(
        delimited.rejected_records(parsed, schema), f"{output_dir}/quarantine"
    )
    return quarantine.select(*_LINE_PLACE, "n_fields", "reason", "bad_column")


def audit_required_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audits whose three required features are non-null, with no other changes."""
    return features.drop_null_rows(
        read_table(spark, data_dir, "claim_audits"), AUDIT_ROLES.required
    )


def audit_feature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which features would still block training after dropping rows with null required features."""
    audits = audit_required_not_null(spark, data_dir)
    return features.profile_feature_validity(
        audits, features.feature_columns(audits, AUDIT_ROLES)
    )


def audit_feature_vectors(
    spark: SparkSession,
    data_dir: str,
    roles: ColumnRoles = AUDIT_ROLES,
    output: str | None = None,
) -> DataFrame:
    """Assemble an ordered feature array per audit. Audits with invalid features are listed in ``unusable_rows``."""
    audits = read_table(spark, data_dir, "claim_audits")
    feature_names = features.feature_columns(audits, roles)
    invalid_df = features.unusable_rows(audits, feature_names, ["id_audit_ticket"])
    write_table(
        invalid_df,
        f"{resolve_output_folder(spark, output, 'audit_vectors')}/unusable_rows",
    )
    valid_df = audits.filter(features.has_valid_features(audits, feature_names))
    return valid_df.select(
        "id_audit_ticket",
        roles.label,
        features.feature_array(feature_names).alias("features"),
    )


def column_auroc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUROC of each feature and dropped column for QA failures, to review the drop list."""
    audits = read_table(spark, data_dir, "claim_audits")
    candidates = [
        name
        for name in audits.columns
        if AUDIT_ROLES.role_of(name) in ("feature", "dropped")
    ]
    return comparison.compute_univariate_auroc(
        audits, candidates, label=AUDIT_ROLES.label
    ).select(
        "column_name",
        AUDIT_ROLES.role_column(col("column_name")).alias("role"),
        (col("n_positive") + col("n_negative")).alias("n_rows"),
        col("n_positive").alias("n_failures"),
        "auroc",
    )


def _write_load(audits: DataFrame, parsed: DataFrame, output: str | None) -> DataFrame:
    spark = audits.sparkSession
    output_dir = resolve_output_folder(spark, output, "audit_export")
    tables = {
        "audits": audits,
        "quarantine": delimited.rejected_records(parsed, audit_schema()),
    }
    return concurrently(
        spark, lambda name: write_table(tables[name], f"{output_dir}/{name}"), tables
    )[0]
