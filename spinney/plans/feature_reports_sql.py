"""DuckDB SQL equivalents of the queries in :mod:`spinney.plans.feature_reports`."""

from spinney.plans.intake_sql import FEATURE_LIST
from spinney.plans.model_reports_sql import AUDITS
from spinney.sources.tables import AUDIT_FEATURES

_POSITIONS = f"unnest(range({len(AUDIT_FEATURES)})) AS position"
_NAMES = f"names AS (SELECT unnest({AUDIT_FEATURES}) AS feature, {_POSITIONS})"

REVIEW_FEATURE_DRIFT = f"""
WITH {_NAMES}, cells AS MATERIALIZED (
    SELECT audited, position, IF(isfinite(value), value, NULL) AS value FROM (
        SELECT true AS audited, {_POSITIONS}, unnest({FEATURE_LIST}) AS value FROM claim_audits
        UNION ALL SELECT false, {_POSITIONS}, unnest({FEATURE_LIST}) FROM (SELECT DISTINCT * FROM pending_reviews)
    )
), gaps AS (
    SELECT position, abs(
        count(*) FILTER (audited) OVER up_to / nullif(count(*) FILTER (audited) OVER whole, 0)
        - count(*) FILTER (NOT audited) OVER up_to / nullif(count(*) FILTER (NOT audited) OVER whole, 0)) AS gap
    FROM cells WHERE value IS NOT NULL
    WINDOW whole AS (PARTITION BY position), up_to AS (PARTITION BY position ORDER BY value)
)
SELECT feature, count(value) FILTER (audited) AS n_audited, count(value) FILTER (NOT audited) AS n_pending,
    count(*) FILTER (audited AND value IS NULL) AS n_audited_missing,
    count(*) FILTER (NOT audited AND value IS NULL) AS n_pending_missing, distance
FROM names LEFT JOIN cells USING (position)
LEFT JOIN (SELECT position, max(gap) AS distance FROM gaps GROUP BY position) USING (position)
GROUP BY feature, distance
"""

REVIEW_DRIFT_BY_FORM = f"""
WITH {_NAMES}, cells AS (
    SELECT audited, id_claim_schema, position, IF(isfinite(value), value + 0.0, NULL) AS value FROM (
        SELECT true AS audited, id_claim_schema, {_POSITIONS}, unnest({FEATURE_LIST}) AS value FROM claim_audits
        UNION ALL SELECT false, id_claim_schema, {_POSITIONS}, unnest({FEATURE_LIST})
        FROM (SELECT DISTINCT * FROM pending_reviews)
    )
), gaps AS (
    SELECT *, abs(count(value) FILTER (audited) OVER up_to * count(value) FILTER (NOT audited) OVER whole
        - count(value) FILTER (NOT audited) OVER up_to * count(value) FILTER (audited) OVER whole) AS gap
    FROM cells WINDOW whole AS (PARTITION BY id_claim_schema, position), up_to AS (whole ORDER BY value NULLS LAST)
)
SELECT id_claim_schema, feature,
    count(value) FILTER (audited) AS n_audited, count(value) FILTER (NOT audited) AS n_pending,
    count(*) FILTER (audited AND value IS NULL) AS n_audited_missing,
    count(*) FILTER (NOT audited AND value IS NULL) AS n_pending_missing,
    max(gap) / nullif(n_audited * n_pending, 0) AS distance,
    IF(distance IS NULL, NULL, first(value ORDER BY gap DESC, value NULLS LAST)) AS at_value,
    sqrt((1 / nullif(n_audited, 0) + 1 / nullif(n_pending, 0)) * ln(2 * {len(AUDIT_FEATURES)} / 0.05) / 2)
        AS critical_distance,
    distance > critical_distance AS drifted
FROM gaps JOIN names USING (position) GROUP BY id_claim_schema, feature
"""

FEATURE_CORRELATIONS = f"""
WITH {_NAMES}, {AUDITS}, cells AS MATERIALIZED (
    SELECT *,
        rank() OVER (PARTITION BY position ORDER BY value) + count(*) OVER (PARTITION BY position, value) / 2 AS rank
    FROM (SELECT row_id, {_POSITIONS}, unnest(features) AS value FROM audits)
), pairs AS (
    SELECT a.position AS one, b.position AS other, corr(a.value, b.value) AS pearson, corr(a.rank, b.rank) AS spearman
    FROM cells AS a JOIN cells AS b ON a.row_id = b.row_id AND a.position < b.position
    GROUP BY ALL HAVING min(a.value) < max(a.value) AND min(b.value) < max(b.value)
)
SELECT a.feature AS feature_a, b.feature AS feature_b, (SELECT count(*) FROM audits) AS n_rows, pearson, spearman
FROM names AS a JOIN names AS b ON a.position < b.position LEFT JOIN pairs ON one = a.position AND other = b.position
"""
