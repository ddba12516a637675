"""DuckDB SQL equivalents of :mod:`spinney.plans.score_reports`, using standard window functions."""

JUDGED = "label IN (0, 1) AND prediction IN (0, 1)"
RANKABLE = "label IN (0, 1) AND NOT isnan(score)"


def curve_ctes(rows: str, by: str) -> str:
    """Build the ``points`` and ``areas`` CTEs per ``by`` group. Table ``rows`` must have ``label`` and ``score``."""
    return f"""
    tied AS (
        SELECT {by}, CASE WHEN score = 0 THEN 0.0 ELSE score END AS threshold,
            sum(label)::BIGINT AS n_positive, sum(1 - label)::BIGINT AS n_negative
        FROM {rows} WHERE {RANKABLE} GROUP BY ALL
    ), running AS (
        SELECT *, row_number() OVER downwards AS point_no,
            (sum(n_positive) OVER downwards)::BIGINT AS tp, (sum(n_negative) OVER downwards)::BIGINT AS fp,
            (sum(n_positive) OVER whole)::BIGINT AS total_positive,
            (sum(n_negative) OVER whole)::BIGINT AS total_negative
        FROM tied WINDOW whole AS (PARTITION BY {by}), downwards AS (PARTITION BY {by} ORDER BY threshold DESC)
    ), points AS (
        SELECT *, tp / (tp + fp) AS precision, tp / greatest(total_positive, 1) AS recall,
            fp / greatest(total_negative, 1) AS fpr, 2 * tp / (total_positive + tp + fp) AS f1,
            5 * tp / (total_positive + 4 * tp + 4 * fp) AS f05
        FROM running
    ), trapezoids AS (
        SELECT *, (fpr - lag(fpr, 1, 0) OVER downwards) * (recall + lag(recall, 1, 0) OVER downwards) / 2 AS under_roc,
            (recall - lag(recall, 1, 0) OVER downwards)
                * (precision + coalesce(lag(precision) OVER downwards, precision)) / 2 AS under_pr
        FROM points WINDOW downwards AS (PARTITION BY {by} ORDER BY point_no)
    ), areas AS (
        SELECT {by}, max(tp) AS n_positive, max(fp) AS n_negative, count(*) AS n_thresholds,
            CASE WHEN max(tp) = 0 THEN 0.0 WHEN max(fp) = 0 THEN 1.0 ELSE sum(under_roc) END AS auroc,
            sum(under_pr) AS aupr
        FROM trapezoids GROUP BY ALL
    )"""


def report(rows: str, by: str) -> str:
    """Build the ``report`` CTE with accuracy, AUROC and AUPR. Table ``rows`` must also have ``prediction``."""
    join_condition = " AND ".join(
        f"hits.{key} IS NOT DISTINCT FROM areas.{key}" for key in by.split(", ")
    )
    return f"""
    counted AS (SELECT * FROM {rows} WHERE {JUDGED} AND {RANKABLE}),
    {curve_ctes("counted", by)},
    hits AS (SELECT {by}, count(*) AS n_rows, avg((label = prediction)::INT) AS accuracy FROM counted GROUP BY ALL),
    report AS (SELECT hits.*, n_positive, auroc, aupr FROM hits JOIN areas ON {join_condition})"""


def cells(predicted_positive: str) -> str:
    """Build the aggregate expressions for the four confusion matrix counts."""
    return f"""
    count(*) FILTER (label = 1 AND {predicted_positive}) AS tp, count(*) FILTER (label = 0 AND {predicted_positive}) AS fp,
    count(*) FILTER (label = 1 AND NOT {predicted_positive}) AS fn, count(*) FILTER (label = 0 AND NOT {predicted_positive}) AS tn"""


_MODEL_POINTS = curve_ctes("review_scores", "model_name")
_CANDIDATE = "impurity, max_depth, num_trees"

ACCURACY_AND_ERROR = f"""
SELECT model_name, count(*) AS n_rows, count(*) FILTER (label = prediction) AS n_correct,
    avg((label = prediction)::INT) AS accuracy, avg((label <> prediction)::INT) AS error_rate
FROM review_scores WHERE {JUDGED} GROUP BY ALL
"""

CONFUSION_MATRIX = f"""
SELECT model_name, actual AS label, predicted AS prediction,
    count(*) FILTER (review_scores.label = actual AND review_scores.prediction = predicted) AS n_rows
FROM (FROM review_scores WHERE {JUDGED}) AS review_scores,
    (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(actual, predicted)
GROUP BY model_name, actual, predicted
"""

HARD_PREDICTION_METRICS = f"""
WITH judged AS (SELECT model_name, label, prediction::DOUBLE AS score FROM review_scores WHERE {JUDGED}),
{curve_ctes("judged", "model_name")},
matrix AS (SELECT model_name, {cells("score = 1")} FROM judged GROUP BY model_name)
SELECT model_name, tp, fp, fn, tn, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, 5 * tp / greatest(5 * tp + 4 * fp + fn, 1) AS f05, auroc, aupr
FROM matrix JOIN areas USING (model_name)
"""

AREA_UNDER_ROC = (
    f"WITH {_MODEL_POINTS} SELECT model_name, n_positive, n_negative, auroc FROM areas"
)

AREA_UNDER_PR = (
    f"WITH {_MODEL_POINTS} SELECT model_name, n_positive, n_thresholds, aupr FROM areas"
)

EVALUATION_REPORT = f"""
WITH {report("review_scores", "model_name")} SELECT model_name, n_rows, accuracy, auroc, aupr FROM report
"""

EVALUATION_BY_CLAIM_SCHEMA = f"""
WITH {report("review_scores", "model_name, id_claim_schema")}
SELECT model_name, id_claim_schema, n_rows, n_positive, accuracy, auroc, aupr FROM report
"""

EVALUATION_BY_MONTH = f"""
WITH dated AS (
    SELECT *, date_trunc('month', scored_at)::DATE AS month_start FROM review_scores WHERE {JUDGED} AND {RANKABLE}
), months AS (
    SELECT model_name, month_start, count(*) AS n_rows, avg((label <> prediction)::INT) AS error_rate
    FROM dated GROUP BY ALL
), spans AS (
    SELECT model_name, month_start, false AS pooled, label, score FROM dated
    UNION ALL
    SELECT months.model_name, months.month_start, true, label, score
    FROM months JOIN dated ON months.model_name = dated.model_name AND dated.month_start <= months.month_start
), {curve_ctes("spans", "model_name, month_start, pooled")}
SELECT model_name, month_start, n_rows, error_rate,
    max(auroc) FILTER (NOT pooled) AS auroc, max(auroc) FILTER (pooled) AS auroc_to_date
FROM months JOIN areas USING (model_name, month_start) GROUP BY model_name, month_start, n_rows, error_rate
"""

PAIRED_MODEL_COMPARISON = f"""
WITH latest AS (
    SELECT model_name, id_review, label = prediction AS is_right FROM review_scores WHERE {JUDGED}
    QUALIFY row_number() OVER (PARTITION BY model_name, id_review ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_reviews,
    count(*) FILTER (a.is_right AND b.is_right) AS both_right,
    count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
    count(*) FILTER (b.is_right AND NOT a.is_right) AS only_b_right,
    count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
    avg(a.is_right::INT - b.is_right::INT) AS accuracy_gap
FROM latest AS a JOIN latest AS b ON a.id_review = b.id_review AND a.model_name < b.model_name GROUP BY 1, 2
"""

THRESHOLD_COUNTS = f"""
WITH {_MODEL_POINTS}
SELECT model_name, threshold, n_positive, n_negative, tp, fp, total_positive, total_negative FROM points
"""

PRECISION_RECALL_BY_THRESHOLD = (
    f"WITH {_MODEL_POINTS} SELECT model_name, threshold, precision, recall FROM points"
)

F_MEASURE_BY_THRESHOLD = (
    f"WITH {_MODEL_POINTS} SELECT model_name, threshold, f1, f05 FROM points"
)

BEST_F_MEASURE_THRESHOLD = f"""
WITH {_MODEL_POINTS}
SELECT model_name, measure, threshold, IF(measure = 'f1', f1, f05) AS f_value, precision, recall, tp + fp AS n_flagged
FROM points, (VALUES ('f1'), ('f05')) AS measures(measure)
QUALIFY row_number() OVER (PARTITION BY model_name, measure ORDER BY f_value DESC, threshold DESC) = 1
"""

PR_CURVE = f"""
WITH {_MODEL_POINTS}
SELECT model_name, point_no, threshold, recall, precision FROM points
UNION ALL SELECT model_name, 0, NULL, 0, precision FROM points WHERE point_no = 1
"""

ROC_CURVE = f"""
WITH {_MODEL_POINTS}
SELECT model_name, point_no, threshold, fpr, recall AS tpr FROM points
UNION ALL SELECT model_name, 0, NULL, 0, 0 FROM areas
UNION ALL SELECT model_name, n_thresholds + 1, NULL, 1, 1 FROM areas
"""

SEARCH_FOLD_METRICS = f"""
WITH predicted AS (SELECT *, (score > 0.5)::INT AS prediction FROM fold_scores),
{report("predicted", f"{_CANDIDATE}, fold")}
SELECT {_CANDIDATE}, fold, n_rows, n_positive, accuracy, auroc, aupr FROM report
"""

SEARCH_BEST_CANDIDATE = f"""
WITH {curve_ctes("fold_scores", f"{_CANDIDATE}, fold")},
candidates AS (
    SELECT {_CANDIDATE}, count(*)::INT AS n_folds, IF(count(*) = 3, avg(auroc), NULL) AS mean_auroc
    FROM areas WHERE fold IN (0, 1, 2) GROUP BY ALL
)
SELECT *, IF(n_folds = 3, row_number() OVER best_first, NULL)::INT AS place FROM candidates
WINDOW best_first AS (ORDER BY round(mean_auroc, 9) DESC NULLS LAST, impurity <> 'gini', {_CANDIDATE})
"""

SCORE_CALIBRATION = """
SELECT model_name, band::INT AS band, count(*) AS n_rows, sum(label)::BIGINT AS n_failures,
    min(score) AS min_score, max(score) AS max_score, favg(score) AS mean_score, avg(label) AS failure_rate
FROM (
    SELECT *, 1 + 10 * (rank() OVER (model ORDER BY score) - 1) // count(*) OVER model AS band
    FROM review_scores WHERE label IN (0, 1) AND isfinite(score) WINDOW model AS (PARTITION BY model_name)
) GROUP BY ALL
"""
