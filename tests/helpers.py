"""Helpers for comparing Spark results with DuckDB and brute-force reference implementations."""

import math
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, Row, SparkSession

from spinney.plans.intake_sql import FINITE_FEATURES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            file_pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{file_pattern}')"
            )
        return connection.sql(sql).to_arrow_table()


def sql_rows(sql: str, data_dir: str) -> list[tuple]:
    return [tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist()]


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing doubles to nine digits."""
    assert [(field.name, _format_type(field.type)) for field in actual.schema] == [
        (field.name, _format_type(field.type)) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_table(df.toArrow(), run_sql(sql, data_dir))


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return [tuple(row) for row in _sorted_rows(df.toArrow())]


def count_usable_audits(data_dir):
    usable_predicate = f"has_qa_failure IN (0, 1) AND {FINITE_FEATURES}"
    return Counter(
        sql_rows(
            f"SELECT id_audit_ticket, has_qa_failure FROM claim_audits WHERE {usable_predicate}",
            data_dir,
        )
    )


def read_report(spark, folder, name):
    return spark.read.parquet(str(folder / name))


def held_out(rows, *result_cols):
    """Return the test split, asserting that it is about 30% of the rows and the only split with non-null results."""
    assert all(
        (row[name] is None) == (row.split == "train")
        for row in rows
        for name in result_cols
    )
    test_rows = [row for row in rows if row.split == "test"]
    assert abs(len(test_rows) - 0.3 * len(rows)) <= 3 * math.sqrt(len(rows))
    return test_rows


def get_query_plan(df: DataFrame, capsys: pytest.CaptureFixture) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override config values on the shared session."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def find_leaf(nodes: dict[int, Row], features: list[float]) -> Row:
    """Traverse a tree keyed by node number in plain Python, and return the leaf for ``features``."""
    node = nodes[0]
    while node.left_no >= 0:
        node = nodes[
            (
                node.left_no
                if features[node.feature_no] <= node.threshold
                else node.right_no
            )
        ]
    return node


def collect_trees(nodes: DataFrame) -> list[dict[int, Row]]:
    """Collect a node table into one dictionary per tree, keyed by node number."""
    trees: dict[int, dict[int, Row]] = {}
    for node in nodes.collect():
        trees.setdefault(node.tree_no, {})[node.node_no] = node
    return [trees[tree_no] for tree_no in sorted(trees)]


def brute_force_auroc(pairs: list[tuple[float, int]]) -> float:
    """Compute AUROC from ``(score, label)`` rows by comparing every positive with every negative."""
    positives = [score for score, label in pairs if label == 1]
    negatives = [score for score, label in pairs if label == 0]
    if not positives or not negatives:
        return float(bool(positives))
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def brute_force_aupr(pairs: list[tuple[float, int]]) -> float:
    """Compute AUPR with the trapezoidal rule, recomputing precision and recall at every threshold."""
    n_positive = sum(label for _, label in pairs)
    if not n_positive:
        return 0.0
    points = []
    for threshold in sorted({score for score, _ in pairs}, reverse=True):
        flagged_labels = [label for score, label in pairs if score >= threshold]
        points.append(
            (
                sum(flagged_labels) / n_positive,
                sum(flagged_labels) / len(flagged_labels),
            )
        )
    return sum(
        (r2 - r1) * (p1 + p2) / 2
        for (r1, p1), (r2, p2) in pairwise([(0, points[0][1]), *points])
    )


def reference_isotonic_fit(pairs: list[tuple[float, int]]) -> dict[float, float]:
    """Return the isotonic fit at each distinct score of ``(score, label)`` rows, using pool adjacent violators."""
    pools: list[tuple[list[float], int, int]] = []
    counts = Counter(score for score, _ in pairs)
    positive_counts = Counter(score for score, label in pairs if label)
    for score in sorted(counts):
        scores, n_positive, size = [score], positive_counts[score], counts[score]
        while pools and pools[-1][1] * size >= n_positive * pools[-1][2]:
            prev_pool = pools.pop()
            scores, n_positive, size = (
                prev_pool[0] + scores,
                prev_pool[1] + n_positive,
                prev_pool[2] + size,
            )
        pools.append((scores, n_positive, size))
    return {
        score: n_positive / size
        for scores, n_positive, size in pools
        for score in scores
    }


def _format_type(data_type: pa.DataType) -> str:
    return (
        f"list of {data_type.value_type}"
        if pa.types.is_list(data_type)
        else str(data_type)
    )


def _sorted_rows(table: pa.Table) -> list[list]:
    def sort_key(value: object) -> str:
        return f"{value + 0.0:.7e}" if isinstance(value, float) else repr(value)

    rows = [
        list(row)
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    ]
    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def _is_close(found: object, wanted: object) -> bool:
    if isinstance(found, list) and isinstance(wanted, list):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
