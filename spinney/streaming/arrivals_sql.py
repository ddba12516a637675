"""DuckDB reference queries for the final output tables of :mod:`spinney.streaming.arrivals`."""

from spinney.plans.intake_sql import BIOPSY_POINTS
from spinney.plans.review_scoring_sql import REVISIONS, tree_traversal_ctes

STREAM_BIOPSY_LABELED_POINTS = f"WITH {BIOPSY_POINTS} SELECT line_id, file_name, label, features FROM biopsy_points"

STREAM_REVIEW_SCORING = f"""
WITH RECURSIVE {REVISIONS}, {tree_traversal_ctes("usable", "qa_boost")}
SELECT id_review, id_version, 1 / (1 + exp(-2 * margin)) AS probability,
    class_labels[IF(margin > 0, 2, 1)] AS predicted_label
FROM newest LEFT JOIN (scores JOIN ensembles USING (model_name)) USING (row_id)
"""
