"""DuckDB reference queries for the final output tables of :mod:`spinney.streaming.monitoring`."""

from spinney.plans.score_reports_sql import JUDGED, RANKABLE, cells

STREAM_CONFUSION_MATRIX = f"""
SELECT model_name, {cells("prediction = 1")}, avg((label = prediction)::INT) AS accuracy
FROM (SELECT DISTINCT ON (score_id) * FROM review_scores) WHERE {JUDGED} GROUP BY model_name
"""

STREAM_DAILY_ACCURACY = f"""
SELECT model_name, scored_at::DATE AS scored_on, count(*) AS n_scored, count(*) FILTER ({JUDGED}) AS n_judged,
    count(*) FILTER ({JUDGED} AND label = prediction) AS n_correct, n_correct / nullif(n_judged, 0) AS accuracy
FROM (SELECT DISTINCT ON (score_id) * FROM review_scores) GROUP BY 1, 2
"""

STREAM_THRESHOLD_METRICS = f"""
SELECT model_name, step_no::INT AS step_no, tp, fp, tp / nullif(tp + fp, 0) AS precision,
    tp / greatest(tp + fn, 1) AS recall, fp / greatest(fp + tn, 1) AS fpr
FROM (
    SELECT model_name, step_no, {cells("score >= step_no / 20")}
    FROM review_scores, range(21) AS steps(step_no) WHERE {RANKABLE} GROUP BY model_name, step_no
)
"""
