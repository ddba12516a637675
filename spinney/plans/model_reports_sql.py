"""DuckDB SQL equivalents of the queries in :mod:`spinney.plans.model_reports`."""

from spinney.plans.intake_sql import FEATURE_LIST, FINITE_FEATURES
from spinney.plans.review_scoring_sql import tree_traversal_ctes
from spinney.plans.score_reports_sql import cells, report

AUDITS = f"""
audits AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, has_qa_failure AS label, {FEATURE_LIST} AS features
    FROM claim_audits WHERE has_qa_failure IN (0, 1) AND {FINITE_FEATURES}
)"""

STORED_MODEL_EVALUATION = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_forest", "qa_forest_wide", "qa_boost")},
judged AS (
    SELECT model_name, label, round(IF(kind = 'forest', share, margin), 9) AS score,
        (score > IF(kind = 'forest', 0.5, 0))::INT AS prediction
    FROM audits JOIN scores USING (row_id) JOIN ensembles USING (model_name)
), {report("judged", "model_name")}
SELECT model_name, coalesce(n_rows, 0) AS n_rows, accuracy, coalesce(auroc, 0) AS auroc, coalesce(aupr, 0) AS aupr
FROM (SELECT DISTINCT model_name FROM trees) LEFT JOIN report USING (model_name)
"""

FOREST_QUALITY_BY_TREE_COUNT = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_forest_wide")},
sizes AS (SELECT unnest([1, 5, 20, 50, 100, 200]) AS num_trees),
judged AS (
    SELECT num_trees, label, round(fsum(node_value) / count(*), 9) AS score, (score > 0.5)::INT AS prediction
    FROM audits JOIN leaves USING (row_id) JOIN sizes ON tree_no < num_trees GROUP BY row_id, num_trees, label
), {report("judged", "num_trees")}
SELECT num_trees, coalesce(n_rows, 0) AS n_rows, accuracy, coalesce(auroc, 0) AS auroc
FROM sizes LEFT JOIN report USING (num_trees)
"""

BOOSTED_ERROR_BY_ROUND = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_boost")},
margins AS (
    SELECT tree_no, label, sum(tree_weight * node_value) OVER (PARTITION BY row_id ORDER BY tree_no) AS margin
    FROM audits JOIN leaves USING (row_id)
)
SELECT tree_no + 1 AS n_rounds, count(label) AS n_rows, count(*) FILTER ((margin > 0)::INT <> label) AS n_wrong,
    avg(((margin > 0)::INT <> label)::INT) AS error_rate, avg(ln(1 + exp(-2 * (2 * label - 1) * margin))) AS log_loss
FROM (SELECT DISTINCT tree_no FROM trees) LEFT JOIN margins USING (tree_no) GROUP BY tree_no
"""

BOOSTED_CLASS_THRESHOLDS = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_boost")}
SELECT threshold_percent, {cells("1 / (1 + exp(-2 * margin)) > threshold_percent / 100")}
FROM (SELECT unnest([10, 30, 50, 70, 90]) AS threshold_percent) LEFT JOIN (audits JOIN scores USING (row_id)) ON true
GROUP BY threshold_percent
"""

SOFT_VERSUS_HARD_VOTING = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_forest", "qa_forest_wide")},
decided AS (
    SELECT model_name, (share > 0.5)::INT AS soft_prediction, (2 * votes > n_trees)::INT AS hard_prediction, label,
        2 * votes = n_trees AS is_tied
    FROM audits JOIN scores USING (row_id)
), grid AS (
    FROM (SELECT DISTINCT model_name FROM trees),
        (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(soft_prediction, hard_prediction)
)
SELECT model_name, soft_prediction, hard_prediction, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_failures,
    count(*) FILTER (is_tied) AS n_tied_votes
FROM grid LEFT JOIN decided USING (model_name, soft_prediction, hard_prediction) GROUP BY ALL
"""

LEAF_AUDIT_COUNTS = f"""
WITH RECURSIVE {AUDITS}, {tree_traversal_ctes("audits", "qa_forest", "qa_boost")}
SELECT model_name, tree_no, node_no, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_failures,
    avg(label) AS failure_rate
FROM (SELECT model_name, tree_no, node_no FROM trees WHERE left_no = -1)
    LEFT JOIN (audits JOIN leaves USING (row_id)) USING (model_name, tree_no, node_no)
GROUP BY model_name, tree_no, node_no
"""

PREDICTION_PREVIEW = f"""
WITH RECURSIVE first_rows AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY id_audit_ticket, has_qa_failure, features) AS row_id
    FROM (SELECT *, {FEATURE_LIST} AS features FROM claim_audits_clean)
    WHERE has_qa_failure IN ('yes', 'no') AND {FINITE_FEATURES} QUALIFY row_id <= 5
), {tree_traversal_ctes("first_rows", "qa_boost")}
SELECT row_id::INT AS place, id_audit_ticket, class_labels[IF(margin > 0, 2, 1)] AS predicted_label, has_qa_failure,
    features
FROM first_rows JOIN scores USING (row_id) JOIN ensembles USING (model_name)
"""

STORED_FEATURE_IMPORTANCES = """
WITH features AS (
    SELECT model_name, unnest(range(len(feature_names)))::INT AS feature_no, unnest(feature_names) AS feature
    FROM ensembles WHERE kind = 'forest'
), splits AS (
    SELECT *, gain * n_rows / nullif(sum(gain * n_rows) OVER (PARTITION BY model_name, tree_no), 0) AS credit
    FROM ensemble_nodes WHERE left_no >= 0
), shares AS (
    SELECT model_name, feature_no, feature,
        coalesce(sum(credit) / nullif(sum(sum(credit)) OVER (PARTITION BY model_name), 0), 0) AS importance
    FROM features LEFT JOIN splits USING (model_name, feature_no) GROUP BY model_name, feature_no, feature
)
SELECT *, (row_number() OVER largest_first)::INT AS place FROM shares
WINDOW largest_first AS (PARTITION BY model_name ORDER BY round(importance, 12) DESC, feature, feature_no)
"""

TREE_NODE_LISTING = """
WITH RECURSIVE placed AS (
    SELECT *, NULL::INT AS parent_no, '' AS path FROM ensemble_nodes WHERE node_no = 0
    UNION ALL
    SELECT child.*, parent.node_no, parent.path || IF(child.node_no = parent.left_no, 'L', 'R')
    FROM placed AS parent JOIN ensemble_nodes AS child USING (model_name, tree_no)
    WHERE child.node_no IN (parent.left_no, parent.right_no)
)
SELECT model_name, tree_no, node_no, parent_no, length(path)::INT AS depth, path,
    IF(left_no >= 0, feature_names[feature_no + 1], NULL) AS feature, IF(left_no >= 0, threshold, NULL) AS threshold,
    IF(left_no = -1, node_value, NULL) AS leaf_value,
    (
        SELECT count(*) FROM placed AS leaf
        WHERE leaf.model_name = node.model_name AND leaf.tree_no = node.tree_no AND leaf.left_no = -1
            AND starts_with(leaf.path, node.path)
    )::INT AS n_leaves,
    tree_weight
FROM placed AS node JOIN ensembles USING (model_name)
"""
