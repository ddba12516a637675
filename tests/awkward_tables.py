"""Small edge-case tables for tests. All rows added here, including malformed lines, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from spinney.sources.tables import AUDIT_COLUMNS

MODEL_TABLES = ["ensembles", "ensemble_nodes"]
EDGE_CASE_SCORES = [
    0.0,
    -0.0,
    0.05,
    0.15,
    0.5,
    1.0,
    -1.5,
    1e-300,
    1e300,
    math.inf,
    -math.inf,
    math.nan,
    None,
]
EDGE_CASE_FILE_NAMES = ["plain.data", "_hidden", "a b+c%20:d.gz", "größe/ü=1", "007"]

EDGE_CASE_BIOPSY_LINES = [
    "1,1,2,3,4,5,6,7,8,9,4",
    "1,1,2,3,4,5,6,7,8,9,4",
    "2,1,2,3,4,5,6,7,8,9,2\r",
    "3,1,2,3,4,5,6,7,8,9,4\r\r",
    "a\rb, 1 ,+2,3.,.4,5e0,-6E-1,007,8,9, 4.0",
    "?,1,1,1,1,1,1,1,1,1,3",
    "😀,1,1,1,1,1,?,1,1,1,2",
    ",?,1,1,1,1,?,1,1,1,2",
    "4,?,1,1,1,1, ?,1,1,1,2",
    *(
        f"5,1,1,{token},1,1,1,1,1,1,2"
        for token in ["1e999", "-1e999", "NaN", "Infinity", "1d", "0x1p3", "５", "\t1"]
    ),
    *(
        f"6,1,1,1,1,1,1,1,1,1,{token}"
        for token in ["", ".", "+", "1e", "1 1", '"4"', "4,", "4 "]
    ),
    "",
    "\r",
    "   ",
    "\t",
    ",,,,,,,,,,",
    "7;1;1;1;1;1;1;1;1;1;2",
    "8,1,1,1,1,1,?",
    ",".join(["9"] * 30_000),
]

# Raw values to substitute into a valid record, keyed by field index.
EDGE_CASE_CSV_FIELDS = {
    0: [
        "9223372036854775807",
        "9223372036854775808",
        "+7",
        "007",
        "1.0",
        " 1",
        '"12"',
        '""',
        '"1"2',
        '1"2',
    ],
    4: ["2147483648", "-2147483648", "1e3", "５", " ", "-", "+", ".", "x", "\t"],
    6: [
        "2022-02-30 10:00:00",
        "2022-09-25 02:30:00",
        "2022-05-10 24:00:00",
        "2022-05-10T11:11:40",
        "2022-05-10",
    ],
    11: [
        "NaN",
        "-Infinity",
        "+Infinity",
        "inf",
        "nan",
        "1.",
        ".5",
        "1e-3",
        "1d",
        '"1,5"',
        '"say ""no"", twice"',
    ],
    18: ["TRUE", "False", "t", "1", "yes", ""],
    49: ['"12.5', '"12,5', '"12.5"', "12.5,", "12.5\r\r", '"3"\r'],
}


def write_edge_case_tables(source_dir: str, output_dir: Path) -> str:
    """Copy the tables in ``source_dir``, extending or replacing their rows with edge cases."""
    tables = {
        path.stem: pq.read_table(path)
        for path in Path(source_dir).glob("*.parquet")
        if path.stem in _BUILDERS
    }
    for name, build in _BUILDERS.items():
        rows = build(tables[name].to_pylist(), random.Random(name))
        pq.write_table(
            pa.Table.from_pylist(rows, tables[name].schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_empty_tables(source_dir: str, output_dir: Path) -> str:
    """Write empty copies of the tables in ``source_dir``. Model tables keep their rows."""
    for name in _BUILDERS:
        table = pq.read_table(f"{source_dir}/{name}.parquet")
        pq.write_table(
            table if name in MODEL_TABLES else table.slice(0, 0),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _to_line_records(lines_by_file: dict[str, list[str]]) -> list[dict]:
    numbered_lines = [
        (name, line_no, line)
        for name, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, start=1)
    ]
    return [
        {"line_id": line_id, "file_name": name, "line_no": line_no, "line": line}
        for line_id, (name, line_no, line) in enumerate(numbered_lines)
    ][::-1]


def _build_biopsy_lines(rows: list[dict], _: random.Random) -> list[dict]:
    sample_lines = [row["line"] for row in rows[:200]]
    file_contents = [
        EDGE_CASE_BIOPSY_LINES + sample_lines,
        [""],
        sample_lines[:3],
        EDGE_CASE_BIOPSY_LINES[::-1],
        ["\ufeff" + sample_lines[0]],
    ]
    return _to_line_records(dict(zip(EDGE_CASE_FILE_NAMES, file_contents, strict=True)))


def _build_csv_lines(rows: list[dict], _: random.Random) -> list[dict]:
    header = ",".join(name for _, name, _, _ in AUDIT_COLUMNS)
    valid_line = next(
        row["line"].strip()
        for row in rows[1:]
        if ",," not in row["line"] and '"' not in row["line"]
    )
    fields = valid_line.split(",")
    mutated_lines = [
        ",".join([*fields[:index], value, *fields[index + 1 :]])
        for index, values in EDGE_CASE_CSV_FIELDS.items()
        for value in values
    ]
    malformed_lines = [
        "",
        "\r",
        "   ",
        "," * 49,
        '"' + valid_line,
        valid_line + valid_line * 600,
        valid_line[:40],
        header,
    ]
    quoted_line = ",".join(f'"{field}"' for field in fields)
    file_contents = [
        [
            header.replace("cnt:MUTs", '"cnt:muts"') + "\r",
            valid_line,
            valid_line,
            quoted_line,
            *mutated_lines,
            *malformed_lines,
        ],
        [header],
        [valid_line, valid_line + "\r"],
        ["", valid_line],
        ["a,b", "1,2"],
    ]
    return _to_line_records(dict(zip(EDGE_CASE_FILE_NAMES, file_contents, strict=True)))


def _build_audits(rows: list[dict], _: random.Random) -> list[dict]:
    rows = [row | {"cnt_muts": None} for row in rows[:400]]
    overrides = [
        {"ratio_pages_cited": math.nan},
        {"ratio_pages_cited": -math.inf},
        {"claimed_amount": -0.0},
        {"has_qa_failure": -1},
        {"has_qa_failure": None},
        {"i_5": None},
        {"id_audit_ticket": -5},
    ]
    return rows + [rows[0] | override for override in overrides] + [rows[1]] * 200


def _build_extract(rows: list[dict], _: random.Random) -> list[dict]:
    first_ticket = {"id_audit_ticket": 1}
    label_variants = [
        "Yes",
        "yes ",
        " no",
        "",
        "é",
        "～",
        "\U0001f600",
        "no",
        "no",
        "yes",
    ]
    overrides = [{"has_qa_failure": label} for label in label_variants] + [
        {"claimed_amount": math.inf},
        {"i_2": -1},
    ]
    return rows + [rows[0] | first_ticket | override for override in overrides]


def _build_reviews(rows: list[dict], _: random.Random) -> list[dict]:
    base_row = next(
        row
        for row in rows
        if None not in row.values() and math.isfinite(row["ratio_pages_cited"])
    )
    early = datetime(2024, 8, 14, 23, 59, 59)
    late = datetime(2024, 8, 15)
    revisions = [
        (1, 1, early, {}),
        (1, 2, late, {"i_27": None}),
        (2, 2, early, {"id_claim_schema": None}),
        (2, 1, late, {"i_27": 20}),
        (3, 1, None, {"id_claim_schema": None}),
        (4, 1, early, {"ratio_pages_cited": math.nan}),
        (4, 3, None, {}),
        *((review_id, 1, early, {}) for review_id in range(10, 40)),
    ]
    edge_case_rows = [
        base_row
        | {
            "id_review": review_id,
            "id_version": version,
            "timestamp_reviewed": reviewed_at,
        }
        | override
        for review_id, version, reviewed_at, override in revisions
    ]
    return edge_case_rows + rows + edge_case_rows


def _build_scores(_: list[dict], draw: random.Random) -> list[dict]:
    labels_by_model = {
        "a": [0, 1, 9, None],
        "A": [0, 1],
        "a ": [1],
        "": [0],
        "～": [0, 0, 0, 1],
        "\U0001f600": [0, 1],
    }
    rows = []
    for score_id in range(900):
        model = draw.choice(list(labels_by_model))
        rows.append(
            {
                "score_id": score_id,
                "model_name": model,
                "id_review": draw.randrange(60),
                "id_claim_schema": draw.choice([None, 0, 1, 1, 1, 2]),
                "scored_at": datetime(2019, 12, 31, 23, 30)
                + timedelta(days=draw.choice([0, 1, 60, 61, 400, 1700])),
                "score": (
                    0.25
                    if model == "\U0001f600"
                    else draw.choice([*EDGE_CASE_SCORES, draw.random(), draw.random()])
                ),
                "prediction": 0 if model == "～" else draw.choice([0, 1, 1, None, 2]),
                "label": draw.choice(labels_by_model[model]),
            }
        )
    unlabeled_row = rows[0] | {
        "score_id": 900,
        "model_name": "never audited",
        "label": None,
    }
    return [*rows, unlabeled_row, *rows[::7]]


def _build_fold_scores(_: list[dict], draw: random.Random) -> list[dict]:
    validation_rows = [
        (fold, draw.choice([0, 1, 1, 9]), draw.choice(EDGE_CASE_SCORES))
        for fold in (0, 1, 2, 3) * 25
    ]
    candidates = [
        ("gini", 3, 20),
        ("gini", 3, 5),
        ("Gini", 3, 20),
        ("entropy", 2, 20),
        ("entropy", 9, 1),
    ]
    columns = [
        "id_audit_ticket",
        "impurity",
        "max_depth",
        "num_trees",
        "fold",
        "label",
        "score",
    ]
    return [
        dict(zip(columns, (ticket_id, *candidate, *row), strict=True))
        for candidate in candidates
        for ticket_id, row in enumerate(validation_rows)
        if candidate[2] != 1 or row[0] != 1
    ]


def _build_nodes(rows: list[dict], draw: random.Random) -> list[dict]:
    """Make node numbers non-contiguous, and replace two forest trees with a single leaf and a chain of depth 70."""

    def make_node(
        tree_no: int, node_no: int, left_no: int = -1, right_no: int = -1
    ) -> dict:
        split_fields = (
            {"feature_no": 29, "threshold": node_no / 2, "gain": 0.01}
            if left_no >= 0
            else {}
        )
        id_fields = {
            "tree_no": tree_no,
            "node_no": node_no,
            "left_no": left_no,
            "right_no": right_no,
        }
        leaf_defaults = {
            "tree_weight": 1.0,
            "feature_no": -1,
            "threshold": 0.0,
            "gain": 0.0,
            "n_rows": 5,
        }
        return (
            {"model_name": "qa_forest", "node_value": draw.random()}
            | leaf_defaults
            | id_fields
            | split_fields
        )

    chain_nodes = [
        make_node(1, node_no, node_no + 1, node_no + 2) for node_no in range(0, 140, 2)
    ] + [make_node(1, node_no) for node_no in [*range(1, 140, 2), 140]]
    other_tree_nodes = [
        row for row in rows if row["model_name"] != "qa_forest" or row["tree_no"] > 1
    ]
    renumbered_nodes = [
        row
        | {
            key: row[key] * 7919 % 10007
            for key in ("node_no", "left_no", "right_no")
            if row[key] > 0
        }
        for row in [*other_tree_nodes, make_node(0, 0), *chain_nodes]
    ]
    return draw.sample(renumbered_nodes, len(renumbered_nodes))


_BUILDERS = {
    "biopsy_lines": _build_biopsy_lines,
    "audit_csv_lines": _build_csv_lines,
    "claim_audits": _build_audits,
    "claim_audits_clean": _build_extract,
    "pending_reviews": _build_reviews,
    "review_scores": _build_scores,
    "fold_scores": _build_fold_scores,
    "ensembles": lambda rows, _: rows,
    "ensemble_nodes": _build_nodes,
}
