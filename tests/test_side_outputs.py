"""Row-level tests for the quarantine tables and invalid-row reports that jobs write."""

import bz2
import math
from collections import Counter

import pytest

from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles
from spinney.operators.frames import create_local_df
from spinney.plans import intake, review_scoring
from spinney.plans.intake_sql import AUDIT_CSV_REJECTED_LINES
from spinney.sources.tables import AUDIT_COLUMNS, AUDIT_FEATURES
from tests.helpers import run_sql, sql_rows

TICKET = "id_audit_ticket"
LABEL = "has_qa_failure"
SAMPLE_VALUES = {
    "bigint": "7",
    "int": "1",
    "double": "0.5",
    "boolean": "true",
    "timestamp_ntz": "2022-05-10 11:11:40",
}


def read_output_row_counts(spark, output_dir, name, *columns):
    rows = spark.read.parquet(str(output_dir / name)).select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def read_rows_with_gaps(data_dir, table):
    """Return each row as a dict, with the names of its null, NaN or infinite features under ``gaps``."""
    return [
        row
        | {
            "gaps": tuple(
                name
                for name in AUDIT_FEATURES
                if row[name] is None or not math.isfinite(row[name])
            )
        }
        for row in run_sql(f"FROM {table}", data_dir).to_pylist()
    ]


def make_audit_line(**overrides):
    """Build a synthetic CSV line for an audit export."""
    fields = {name: SAMPLE_VALUES[dtype] for name, _, dtype, _ in AUDIT_COLUMNS}
    return ",".join((fields | overrides).values())


# Lines 4 and 6 are intentionally malformed.
AUDIT_EXPORT_LINES = [
    ",".join(header for _, header, _, _ in AUDIT_COLUMNS),
    make_audit_line(id_audit_ticket="1"),
    make_audit_line(id_audit_ticket="2", i_27=""),
    make_audit_line(id_audit_ticket="3", i_2="many"),
    "",
    "4,5",
    make_audit_line(id_audit_ticket="6", has_qa_failure="0"),
]
EXPECTED_QUARANTINE_ROWS = Counter(
    [(4, AUDIT_EXPORT_LINES[3], "bad_value", "i_2"), (6, "4,5", "field_count", None)]
)


@pytest.fixture
def export(tmp_path):
    path = tmp_path / "audits.csv.bz2"
    path.write_bytes(bz2.compress("\r\n".join(AUDIT_EXPORT_LINES).encode()))
    return str(path)


def test_load_audit_export(spark, export, tmp_path):
    intake.load_audit_export(spark, export, str(tmp_path / "out"))
    assert read_output_row_counts(
        spark, tmp_path / "out", "audits", TICKET, "i_27"
    ) == Counter([(1, 1), (2, None), (6, 1)])
    assert (
        read_output_row_counts(
            spark,
            tmp_path / "out",
            "quarantine",
            "line_no",
            "line",
            "reason",
            "bad_column",
        )
        == EXPECTED_QUARANTINE_ROWS
    )


def test_load_complete_audits(spark, export, tmp_path):
    (counts,) = intake.load_complete_audits(
        spark, export, str(tmp_path / "out")
    ).collect()
    assert counts[1:] == (5, 3, 2, 1)
    audits_df = spark.read.parquet(str(tmp_path / "out" / "audits"))
    assert audits_df.dtypes == [(name, dtype) for name, _, dtype, _ in AUDIT_COLUMNS]
    assert read_output_row_counts(
        spark, tmp_path / "out", "audits", TICKET, LABEL
    ) == Counter([(1, 1), (6, 0)])
    assert (
        read_output_row_counts(
            spark,
            tmp_path / "out",
            "quarantine",
            "line_no",
            "line",
            "reason",
            "bad_column",
        )
        == EXPECTED_QUARANTINE_ROWS
    )


def test_describe_audit_export(spark, export):
    column_profiles = {
        row.column_name: row[2:]
        for row in intake.describe_audit_export(spark, export).collect()
    }
    assert column_profiles["i:2"] == ("string", "feature", 4, 0)
    assert column_profiles["i:27"] == ("integer", "feature", 3, 1)
    assert column_profiles["timestamp:Reviewed"] == ("timestamp", "ignored", 4, 0)


def test_rejected_csv_lines_are_quarantined_with_raw_text(spark, awkward_dir, tmp_path):
    intake.audit_csv_rejected_lines(spark, awkward_dir, str(tmp_path))
    rejected_ids = set(
        run_sql(AUDIT_CSV_REJECTED_LINES, awkward_dir)["line_id"].to_pylist()
    )
    lines = sql_rows("SELECT line_id, line FROM audit_csv_lines", awkward_dir)
    expected = Counter(
        (line_id, line.removesuffix("\r"))
        for line_id, line in lines
        if line_id in rejected_ids
    )
    assert (
        expected
        and read_output_row_counts(spark, tmp_path, "quarantine", "line_id", "line")
        == expected
    )


@pytest.mark.parametrize(
    "query", [review_scoring.forest_soft_scores, review_scoring.boosted_scores_decoded]
)
def test_reports_reviews_with_invalid_features(spark, awkward_dir, tmp_path, query):
    query(spark, awkward_dir, output=str(tmp_path))
    reviews = read_rows_with_gaps(awkward_dir, "pending_reviews")
    expected = Counter(
        (row["id_review"], row["id_version"], row["gaps"])
        for row in reviews
        if row["gaps"]
    )
    assert (
        expected
        and read_output_row_counts(spark, tmp_path, "unusable_reviews", "*") == expected
    )


def test_reports_audits_with_invalid_features(spark, awkward_dir, tmp_path):
    intake.audit_feature_vectors(spark, awkward_dir, output=str(tmp_path))
    expected = Counter(
        (row[TICKET], row["gaps"])
        for row in read_rows_with_gaps(awkward_dir, "claim_audits")
        if row["gaps"]
    )
    assert (
        expected
        and read_output_row_counts(spark, tmp_path, "unusable_rows", "*") == expected
    )


def test_reports_null_in_required_non_feature_column(spark):
    df = create_local_df(
        spark, [(None, 1, 1), ("a", 2, 0)], "note string, x int, y int"
    )
    examples = prepare_examples(
        df, ColumnRoles("y", ignored=("note",), required=("note",))
    )
    assert [tuple(row) for row in examples.unusable.collect()] == [(1, False, ["note"])]
    assert examples.rows.count() == 1
