"""DuckDB reference queries for the results of :mod:`spinney.plans.audit_forest` that can be expressed in SQL."""

from spinney.plans.intake_sql import FINITE_FEATURES

BACKTEST_SIZES = f"""
WITH audits AS MATERIALIZED (FROM claim_audits WHERE has_qa_failure IN (0, 1) AND {FINITE_FEATURES}),
quarters AS (
    SELECT date_trunc('quarter', timestamp_reviewed)::DATE AS quarter_start, count(*) AS n_test,
        count(*) FILTER (has_qa_failure = 1) AS n_test_failures
    FROM audits WHERE timestamp_reviewed IS NOT NULL GROUP BY ALL
)
SELECT quarter_start, count(has_qa_failure) AS n_train, count(*) FILTER (has_qa_failure = 1) AS n_train_failures,
    n_test, n_test_failures
FROM quarters LEFT JOIN audits ON timestamp_reviewed < quarter_start AND timestamp_audit_started < quarter_start
GROUP BY ALL
"""
