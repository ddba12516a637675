"""DuckDB SQL equivalents of :mod:`spinney.plans.review_scoring`, using recursive CTEs for tree traversal."""

from spinney.plans.intake_sql import BIOPSY_POINTS, FEATURE_LIST, FINITE_FEATURES


def tree_traversal_ctes(rows: str, *model_names: str) -> str:
    """Build the ``leaves`` and ``scores`` CTEs. Table ``rows`` must have ``features`` and a unique ``row_id``."""
    return f"""
    trees AS MATERIALIZED (FROM ensemble_nodes WHERE model_name IN ({", ".join(map(repr, model_names))})),
    visits(row_id, model_name, tree_no, node_no) AS (
        SELECT row_id, model_name, tree_no, node_no FROM {rows}, trees WHERE node_no = 0
        UNION ALL
        SELECT row_id, model_name, tree_no, IF(features[feature_no + 1] <= threshold, left_no, right_no)
        FROM visits JOIN trees USING (model_name, tree_no, node_no) JOIN {rows} USING (row_id) WHERE left_no >= 0
    ), leaves AS (
        FROM visits JOIN trees USING (model_name, tree_no, node_no) WHERE left_no = -1
    ), scores AS (
        SELECT row_id, model_name, count(*) AS n_trees, fsum(1 - node_value) AS raw_0, fsum(node_value) AS raw_1,
            fsum(node_value) / count(*) AS share, fsum(tree_weight * node_value) AS margin,
            count(*) FILTER (node_value > 0.5)::INT AS votes
        FROM leaves GROUP BY ALL
    )"""


# CTEs: deduplicated ``revisions``, those with valid features (``usable``) and the latest per review (``newest``).
REVISIONS = f"""
revisions AS MATERIALIZED (
    SELECT row_number() OVER (ORDER BY id_review, id_version) AS row_id, * FROM (SELECT DISTINCT * FROM pending_reviews)
), usable AS MATERIALIZED (
    SELECT *, {FEATURE_LIST} AS features FROM revisions WHERE {FINITE_FEATURES}
), newest AS (
    FROM revisions QUALIFY id_version = max(id_version) OVER (PARTITION BY id_review)
)"""

FOREST_SOFT_SCORES = f"""
WITH RECURSIVE {REVISIONS}, {tree_traversal_ctes("usable", "qa_forest", "qa_forest_wide")}
SELECT model_name, id_review, id_version, raw_0, raw_1, share AS probability, (share > 0.5)::INT AS prediction
FROM usable JOIN scores USING (row_id)
"""

BOOSTED_SCORES_DECODED = f"""
WITH RECURSIVE {REVISIONS}, {tree_traversal_ctes("usable", "qa_boost")}
SELECT id_review, id_version, margin, 1 / (1 + exp(-2 * margin)) AS probability, (margin > 0)::INT AS prediction,
    class_labels[prediction + 1] AS predicted_label
FROM usable JOIN scores USING (row_id) JOIN ensembles USING (model_name)
"""

FOREST_HARD_VOTES = f"""
WITH RECURSIVE {BIOPSY_POINTS}, samples AS MATERIALIZED (SELECT line_id AS row_id, * FROM biopsy_points),
{tree_traversal_ctes("samples", "biopsy_forest")}
SELECT line_id, label, votes, (votes > n_trees / 2)::INT AS prediction FROM samples JOIN scores USING (row_id)
"""

RISKIEST_REVIEWS = f"""
WITH RECURSIVE {REVISIONS}, {tree_traversal_ctes("usable", "qa_forest")}
SELECT id_claim_schema,
    (row_number() OVER (PARTITION BY id_claim_schema ORDER BY round(share, 9) DESC, id_review))::INT AS place,
    id_review, id_version, share AS probability
FROM newest JOIN scores USING (row_id) QUALIFY place <= 10
"""

REVIEW_SCORE_UPSERT = f"""
WITH RECURSIVE {REVISIONS}, {tree_traversal_ctes("usable", "qa_forest")},
first_load AS (
    SELECT id_review, max(id_version) AS first_version FROM revisions
    WHERE timestamp_reviewed < TIMESTAMP '2024-08-15' GROUP BY ALL
)
SELECT id_review, id_version, share AS probability,
    CASE WHEN first_version IS NULL THEN 'inserted' WHEN first_version < id_version THEN 'updated' ELSE 'kept' END
        AS change
FROM newest LEFT JOIN scores USING (row_id) LEFT JOIN first_load USING (id_review)
"""
