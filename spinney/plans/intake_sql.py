"""DuckDB SQL equivalents of the queries in :mod:`spinney.plans.intake`."""

from spinney.plans.score_reports_sql import curve_ctes
from spinney.sources.tables import AUDIT_COLUMNS, AUDIT_FEATURES, AUDIT_ROLES

FEATURE_LIST = f"[{', '.join(f'{name}::DOUBLE' for name in AUDIT_FEATURES)}]"
FINITE_FEATURES = f"coalesce({' AND '.join(f'isfinite({name}::DOUBLE)' for name in AUDIT_FEATURES)}, false)"
REQUIRED_PRESENT = " AND ".join(f"{name} IS NOT NULL" for name in AUDIT_ROLES.required)
LINE_TEXT = "IF(ends_with(line, chr(13)), line[:-2], line)"

_DECIMAL = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_SPELLINGS = {
    "int": r"[+-]?\d+",
    "bigint": r"[+-]?\d+",
    "double": f"{_DECIMAL}|NaN|[+-]?Infinity",
    "boolean": "[tT][rR][uU][eE]|[fF][aA][lL][sS][eE]",
    "timestamp": r"(\d{3}[1-9]|\d\d[1-9]0|\d[1-9]00|[1-9]000)-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d",
}


def cast_csv_field(text: str, kind: str) -> str:
    """Build a SQL expression that casts a CSV field to ``kind``, or yields null if its format is invalid."""
    kind = kind.removesuffix("_ntz")
    return f"CASE WHEN regexp_full_match({text}, '{_SPELLINGS[kind]}') THEN try_cast({text} AS {kind}) END"


# CTEs: ``biopsy_fields`` (each line's raw fields and parsed numbers) and ``biopsy_points`` (labeled points).
BIOPSY_POINTS = f"""
biopsy_fields AS (
    SELECT *, {LINE_TEXT} AS text, string_split(text, ',') AS fields,
        [
            CASE WHEN regexp_full_match(field, ' *{_DECIMAL} *') AND isfinite(try_cast(trim(field) AS DOUBLE))
            THEN try_cast(trim(field) AS DOUBLE) END
            FOR field IN fields[2:11]
        ] AS numbers
    FROM biopsy_lines
), biopsy_points AS (
    SELECT line_id, file_name, (numbers[10] = 4)::INT AS label, numbers[1:9] AS features
    FROM biopsy_fields WHERE len(fields) = 11 AND list_count(numbers) = 10
)"""

_TYPED_FIELDS = ", ".join(
    f"{cast_csv_field(f'fields[{index}]', dtype)} AS {name}"
    for index, (name, _, dtype, _) in enumerate(AUDIT_COLUMNS, start=1)
)
_MISFITS = " ".join(
    f"WHEN fields[{index}] <> '' AND {name} IS NULL THEN '{name}'"
    for index, (name, *_) in enumerate(AUDIT_COLUMNS, start=1)
)

# CTEs: ``csv_fields`` (every line split into fields) and ``csv_records`` (typed and validated records).
CSV_RECORDS = f"""
csv_fields AS (
    SELECT *, {LINE_TEXT} AS text,
        [
            IF(
                starts_with(field, '"'),
                replace(regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)$', 1), '""', '"')
                    || regexp_extract(field, '(?s)^"((?:[^"]|"")*)"?(.*)$', 2),
                field
            )
            FOR field IN regexp_extract_all(',' || text, ',("(?:[^"]|"")*"?[^,]*|[^,]*)', 1)
        ] AS fields
    FROM audit_csv_lines
), csv_values AS (
    SELECT *, {_TYPED_FIELDS} FROM csv_fields WHERE line_no > 1 AND text <> ''
), csv_records AS (
    SELECT *, len(fields)::INT AS n_fields, CASE WHEN len(fields) = 50 THEN CASE {_MISFITS} END END AS bad_column,
        len(fields) = 50 AND bad_column IS NULL AS is_good
    FROM csv_values
)"""

BIOPSY_LABELED_POINTS = (
    f"WITH {BIOPSY_POINTS} SELECT line_id, label, features FROM biopsy_points"
)

BIOPSY_REJECTED_LINES = f"""
WITH {BIOPSY_POINTS}
SELECT line_id, file_name, line_no,
    CASE WHEN replace(text, ' ', '') = '' THEN 'blank' WHEN len(fields) <> 11 THEN 'field_count'
        WHEN fields[7] = '?' THEN 'missing' ELSE 'bad_number' END AS reason,
    len(fields)::INT AS n_fields,
    CASE reason WHEN 'missing' THEN 6
        WHEN 'bad_number' THEN list_position([number IS NULL FOR number IN numbers], true) END::INT AS bad_field
FROM biopsy_fields WHERE line_id NOT IN (SELECT line_id FROM biopsy_points)
"""

BIOPSY_FIELD_CHECK = f"""
WITH {BIOPSY_POINTS}
SELECT field_no::INT AS field_no, count(numbers[field_no]) AS n_numbers,
    count(*) FILTER (fields[field_no + 1] = '?') AS n_missing,
    count(*) FILTER (fields[field_no + 1] <> '?' AND numbers[field_no] IS NULL) AS n_bad,
    min(numbers[field_no]) AS min_value, max(numbers[field_no]) AS max_value
FROM range(1, 11) AS positions(field_no) LEFT JOIN (FROM biopsy_fields WHERE len(fields) = 11) ON true GROUP BY 1
"""

AUDIT_CSV_REJECTED_LINES = f"""
WITH {CSV_RECORDS}
SELECT line_id, file_name, line_no, n_fields, IF(n_fields = 50, 'bad_value', 'field_count') AS reason, bad_column
FROM csv_records WHERE NOT is_good
"""

AUDIT_REQUIRED_NOT_NULL = f"SELECT * FROM claim_audits WHERE {REQUIRED_PRESENT}"

AUDIT_FEATURE_VECTORS = f"""
SELECT id_audit_ticket, has_qa_failure, {FEATURE_LIST} AS features FROM claim_audits WHERE {FINITE_FEATURES}
"""

AUDIT_FEATURE_CHECK = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, {position} AS position, count(*) - count(x) AS n_null,
        count(*) FILTER (isnan(x)) AS n_nan, count(*) FILTER (isinf(x)) AS n_infinite,
        count(*) FILTER (isfinite(x)) AS n_finite, min(x) FILTER (isfinite(x)) AS min_value,
        max(x) FILTER (isfinite(x)) AS max_value, n_finite < count(*) AS blocks_training
    FROM (SELECT {name}::DOUBLE AS x FROM claim_audits WHERE {REQUIRED_PRESENT})
    """ for position, name in enumerate(AUDIT_FEATURES))

_SCREENED = [
    (name, role) for name, _, _, role in AUDIT_COLUMNS if role in ("feature", "dropped")
]
_STACKED = " UNION ALL ".join(
    f"SELECT '{name}' AS column_name, has_qa_failure AS label, {name}::DOUBLE AS score FROM claim_audits"
    for name, _ in _SCREENED
)

COLUMN_AUROC_SCREEN = f"""
WITH stacked AS ({_STACKED}), {curve_ctes("stacked", "column_name")}
SELECT column_name, role, coalesce(n_positive + n_negative, 0) AS n_rows, coalesce(n_positive, 0) AS n_failures,
    coalesce(auroc, 0) AS auroc
FROM (VALUES {", ".join(map(str, _SCREENED))}) AS screened(column_name, role) LEFT JOIN areas USING (column_name)
"""
