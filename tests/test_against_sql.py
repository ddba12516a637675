"""Test every report that has a SQL equivalent against DuckDB, on typical, edge-case and empty tables."""

import pytest

from spinney.operators.frames import concurrently
from spinney.plans import (
    explanations,
    explanations_sql,
    feature_reports,
    feature_reports_sql,
    intake,
    intake_sql,
    model_reports,
    model_reports_sql,
    preparation,
    preparation_sql,
    review_scoring,
    review_scoring_sql,
    score_reports,
    score_reports_sql,
)
from spinney.streaming import arrivals, arrivals_sql, monitoring, monitoring_sql
from tests.helpers import assert_matches_sql

MODULES = {
    intake: intake_sql,
    preparation: preparation_sql,
    score_reports: score_reports_sql,
    review_scoring: review_scoring_sql,
    model_reports: model_reports_sql,
    explanations: explanations_sql,
    feature_reports: feature_reports_sql,
    arrivals: arrivals_sql,
    monitoring: monitoring_sql,
}
CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_report_matches_sql(spark, small_dir, awkward_dir, empty_dir, query, sql):
    def check_dataset(data_dir):
        try:
            assert_matches_sql(query(spark, data_dir), sql, data_dir)
        except Exception as exc:
            exc.add_note(f"on the tables in {data_dir}")
            raise

    concurrently(spark, check_dataset, [small_dir, awkward_dir, empty_dir])
