"""DuckDB reference queries for :mod:`spinney.plans.explanations`. Shapley values are summed over all subsets."""

from spinney.plans.intake_sql import FEATURE_LIST, FINITE_FEATURES
from spinney.plans.model_reports_sql import AUDITS
from spinney.plans.review_scoring_sql import REVISIONS, tree_traversal_ctes

# CTEs for the forest's feature ``names``, ``branches``, ``leaves`` and path ``conditions`` (one per leaf and feature).
_FOREST = """
trees AS MATERIALIZED (FROM ensemble_nodes WHERE model_name = 'qa_forest'),
names AS (
    SELECT unnest(feature_names) AS feature, generate_subscripts(feature_names, 1) - 1 AS feature_no
    FROM ensembles WHERE model_name = 'qa_forest'
), branches AS MATERIALIZED (
    SELECT up.tree_no, up.node_no AS parent_no, down.node_no AS child_no, up.feature_no, up.threshold,
        down.node_no = up.left_no AS is_left,
        coalesce(down.n_rows / nullif(sum(down.n_rows) OVER (PARTITION BY up.tree_no, up.node_no), 0), 0.5) AS share
    FROM trees AS up JOIN trees AS down ON up.tree_no = down.tree_no AND down.node_no IN (up.left_no, up.right_no)
), leaves AS MATERIALIZED (
    SELECT row_number() OVER () AS leaf, tree_no, node_no,
        node_value / (SELECT count(*) FROM trees WHERE node_no = 0) AS value
    FROM trees WHERE left_no = -1
), climbs(leaf, tree_no, child_no) AS (
    SELECT leaf, tree_no, node_no FROM leaves
    UNION ALL SELECT leaf, tree_no, parent_no FROM climbs JOIN branches USING (tree_no, child_no)
), conditions AS MATERIALIZED (
    SELECT leaf, feature_no, product(share) AS share,
        coalesce(max(threshold) FILTER (NOT is_left), '-inf'::DOUBLE) AS low,
        coalesce(min(threshold) FILTER (is_left), 'inf'::DOUBLE) AS high,
        1 << (row_number() OVER (PARTITION BY leaf) - 1) AS flag, count(*) OVER (PARTITION BY leaf) AS size
    FROM climbs JOIN branches USING (tree_no, child_no) GROUP BY leaf, feature_no
)"""

_IS_MET = "(features[feature_no + 1] > low AND features[feature_no + 1] <= high)"

# CTEs that compute the Shapley values in ``explained``. Subsets of a leaf's features are encoded as bitmasks.
_EXPLAINED = f"""{REVISIONS}, {_FOREST},
cases AS MATERIALIZED (
    SELECT row_id, leaf, size, bit_or(IF({_IS_MET}, flag, 0)) AS met FROM usable, conditions GROUP BY ALL
), worths AS MATERIALIZED (
    SELECT leaf, met, known, product(IF(known & flag = 0, share, (met & flag > 0)::INT)) AS worth
    FROM (SELECT leaf, met, unnest(range(1 << size)) AS known FROM (SELECT DISTINCT leaf, size, met FROM cases))
    JOIN conditions USING (leaf) GROUP BY ALL
), parts AS (
    SELECT leaf, met, feature_no, fsum(
        IF(known & flag = 0, -worth, worth) * gamma(bit_count(known & ~flag) + 1)
        * gamma(size - bit_count(known & ~flag)) / gamma(size + 1)) AS part
    FROM worths JOIN conditions USING (leaf) GROUP BY ALL
), contributions AS (
    SELECT row_id, feature_no, fsum(value * part) AS total
    FROM cases JOIN parts USING (leaf, met) JOIN leaves USING (leaf) GROUP BY ALL
), ends AS (
    SELECT row_id, fsum(value * coalesce(share, 1)) AS baseline,
        fsum(value) FILTER (met IS NULL OR met = (1 << size) - 1) AS probability
    FROM (SELECT row_id, leaf, value FROM usable, leaves) LEFT JOIN cases USING (row_id, leaf)
    LEFT JOIN (SELECT leaf, product(share) AS share FROM conditions GROUP BY leaf) USING (leaf) GROUP BY row_id
), explained AS (
    SELECT *, coalesce(total, 0) AS contribution
    FROM (FROM usable JOIN ends USING (row_id), names) LEFT JOIN contributions USING (row_id, feature_no)
)"""

REVIEW_SCORE_EXPLANATIONS = f"""
WITH RECURSIVE {_EXPLAINED}
SELECT id_review, id_version, feature, contribution, baseline, probability FROM explained
"""

FLAGGED_REVIEW_REASONS = f"""
WITH RECURSIVE {_EXPLAINED}
SELECT id_review, id_version, probability,
    (row_number() OVER (PARTITION BY row_id ORDER BY contribution DESC, feature_no))::INT AS place,
    feature, features[feature_no + 1] AS value, contribution
FROM explained WHERE probability > 0.5 AND contribution > 0 QUALIFY place <= 3
"""

REVIEW_CONTRIBUTION_SUMMARY = f"""
WITH RECURSIVE {_EXPLAINED}
SELECT feature, count(contribution) AS n_rows, avg(contribution) AS mean_contribution,
    avg(abs(contribution)) AS mean_absolute_contribution,
    min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM names LEFT JOIN explained USING (feature) GROUP BY feature
"""

# CTEs for all feature ``pairs`` and the per-row ``interactions`` of pairs on the same root-to-leaf path.
_INTERACTIONS = f"""{_EXPLAINED},
pairs AS (
    SELECT a.feature_no AS one, b.feature_no AS other, a.feature AS feature_a, b.feature AS feature_b
    FROM names AS a JOIN names AS b ON a.feature_no < b.feature_no
), leaf_pairs AS (
    SELECT a.leaf, a.size, a.feature_no AS one, b.feature_no AS other, a.flag | b.flag AS flags
    FROM conditions AS a JOIN conditions AS b ON a.leaf = b.leaf AND a.feature_no < b.feature_no
), pair_parts AS (
    SELECT leaf, met, one, other, fsum(
        IF(bit_count(known & flags) = 1, -worth, worth) * gamma(bit_count(known & ~flags) + 1)
        * gamma(size - bit_count(known & ~flags) - 1) / gamma(size)) AS part
    FROM worths JOIN leaf_pairs USING (leaf) GROUP BY ALL
), interactions AS (
    SELECT row_id, one, other, fsum(value * part) AS interaction
    FROM cases JOIN pair_parts USING (leaf, met) JOIN leaves USING (leaf) GROUP BY ALL
)"""

REVIEW_STRONGEST_INTERACTIONS = f"""
WITH RECURSIVE {_INTERACTIONS}
SELECT id_review, id_version,
    (row_number() OVER (PARTITION BY row_id ORDER BY abs(interaction) DESC, one, other))::INT AS place,
    feature_a, feature_b, interaction
FROM usable JOIN interactions USING (row_id) JOIN pairs USING (one, other) WHERE interaction <> 0 QUALIFY place <= 3
"""

FOREST_FEATURE_INTERACTIONS = f"""
WITH RECURSIVE {_INTERACTIONS}
SELECT feature_a, feature_b, n_rows, coalesce(fsum(interaction), 0) / nullif(n_rows, 0) AS mean_interaction,
    coalesce(fsum(abs(interaction)), 0) / nullif(n_rows, 0) AS mean_absolute_interaction,
    IF(n_rows > 0, coalesce(max(abs(interaction)), 0), NULL) AS max_absolute_interaction
FROM (SELECT *, (SELECT count(*) FROM usable) AS n_rows FROM pairs) LEFT JOIN interactions USING (one, other)
GROUP BY feature_a, feature_b, n_rows
"""

# CTE for the ``intervals`` between each feature's split thresholds.
_INTERVALS = """
intervals AS MATERIALIZED (
    SELECT feature_no, top, (row_number() OVER rising - 1)::INT AS interval_no,
        coalesce(lag(top) OVER rising, '-inf'::DOUBLE) AS bottom
    FROM (SELECT feature_no, threshold AS top FROM branches UNION SELECT feature_no, 'inf'::DOUBLE FROM names)
    WINDOW rising AS (PARTITION BY feature_no ORDER BY top)
)"""

FOREST_PARTIAL_DEPENDENCE = f"""
WITH RECURSIVE {AUDITS}, {_FOREST},
{_INTERVALS},
obstacles AS (
    SELECT leaf, obstacle, count(*) AS n_rows FROM (
        SELECT row_id, leaf, max(feature_no) FILTER (NOT {_IS_MET}) AS obstacle
        FROM audits, (leaves LEFT JOIN conditions USING (leaf))
        GROUP BY row_id, leaf HAVING count(*) FILTER (NOT {_IS_MET}) <= 1
    ) GROUP BY ALL
), means AS (
    SELECT feature_no, interval_no, fsum(value * n_rows) / (SELECT count(*) FROM audits) AS mean_probability
    FROM (FROM obstacles JOIN leaves USING (leaf), intervals) LEFT JOIN conditions USING (leaf, feature_no)
    WHERE coalesce(obstacle = feature_no, true) AND coalesce(low <= bottom AND top <= high, true)
    GROUP BY feature_no, interval_no
), own AS (
    SELECT feature_no, interval_no, count(*) AS n_rows, count(*) FILTER (label = 1) AS n_failures
    FROM audits, intervals WHERE features[feature_no + 1] > bottom AND features[feature_no + 1] <= top GROUP BY ALL
)
SELECT feature, interval_no, IF(isfinite(bottom), bottom, NULL) AS lower_bound,
    IF(isfinite(top), top, NULL) AS upper_bound, mean_probability,
    coalesce(n_rows, 0) AS n_rows, coalesce(n_failures, 0) AS n_failures
FROM intervals JOIN names USING (feature_no)
LEFT JOIN means USING (feature_no, interval_no) LEFT JOIN own USING (feature_no, interval_no)
"""


def _score_delta_ctes(rows: str) -> str:
    """Build CTEs for the original scores of ``rows`` (``own``) and their score deltas (``moves``).

    Each delta is the change in score from moving a single feature into another interval.
    """
    return f"""{_FOREST}, {_INTERVALS},
    near AS MATERIALIZED (
        SELECT row_id, leaf, value, max(feature_no) FILTER (NOT {_IS_MET}) AS obstacle
        FROM {rows}, (leaves LEFT JOIN conditions USING (leaf))
        GROUP BY row_id, leaf, value HAVING count(*) FILTER (NOT {_IS_MET}) <= 1
    ), own AS (
        SELECT row_id, fsum(value) AS probability FROM near WHERE obstacle IS NULL GROUP BY row_id
    ), moves AS MATERIALIZED (
        SELECT row_id, feature_no, bottom, top,
            fsum(value * ((low <= bottom AND top <= high)::INT - (obstacle IS NULL)::INT)) AS change
        FROM near JOIN conditions USING (leaf) JOIN intervals USING (feature_no)
        WHERE coalesce(obstacle = feature_no, true) GROUP BY ALL
    )"""


FOREST_LOCAL_EFFECTS = f"""
WITH RECURSIVE {AUDITS}, {_score_delta_ctes("audits")},
beside AS (
    SELECT row_id, feature_no, unnest([bottom, top]) AS threshold
    FROM audits, intervals WHERE features[feature_no + 1] > bottom AND features[feature_no + 1] <= top
), steps AS (
    SELECT feature_no, threshold, count(*) AS n_rows, avg(coalesce(above - below, 0)) AS local_effect FROM beside
    NATURAL LEFT JOIN (SELECT row_id, feature_no, top AS threshold, change AS below FROM moves)
    NATURAL LEFT JOIN (SELECT row_id, feature_no, bottom AS threshold, change AS above FROM moves) GROUP BY ALL
)
SELECT feature, threshold, coalesce(n_rows, 0) AS n_rows, local_effect,
    sum(coalesce(local_effect, 0)) OVER (PARTITION BY feature_no ORDER BY threshold) AS accumulated_effect
FROM (SELECT DISTINCT feature_no, threshold FROM branches) JOIN names USING (feature_no)
LEFT JOIN steps USING (feature_no, threshold)
"""

FLAGGED_REVIEW_COUNTERFACTUALS = f"""
WITH RECURSIVE {REVISIONS}, {_score_delta_ctes("usable")},
clearing AS (
    SELECT row_id, feature, features[feature_no + 1] AS value, probability + change AS new_probability,
        IF(top < features[feature_no + 1], top, bottom) AS bound
    FROM moves JOIN own USING (row_id) JOIN usable USING (row_id) JOIN names USING (feature_no)
    WHERE round(probability + change, 9) <= 0.5
), nearest AS (
    FROM clearing QUALIFY row_number() OVER (PARTITION BY row_id, feature ORDER BY abs(bound - value), bound) = 1
)
SELECT id_review, id_version, probability, feature, value,
    CASE WHEN bound < value THEN 'at_most' WHEN bound >= value THEN 'above' END AS direction, bound, new_probability
FROM usable JOIN own USING (row_id) LEFT JOIN nearest USING (row_id) WHERE round(probability, 9) > 0.5
"""

INCOMPLETE_REVIEW_RISK = f"""
WITH RECURSIVE {REVISIONS}, {_FOREST},
incomplete AS MATERIALIZED (
    SELECT row_id, id_review, id_version, [IF(isfinite(x), x, NULL) FOR x IN {FEATURE_LIST}] AS features
    FROM revisions WHERE NOT {FINITE_FEATURES}
), visits(row_id, tree_no, parent_no, weight) AS (
    SELECT row_id, tree_no, node_no, 1::DOUBLE FROM incomplete, trees WHERE node_no = 0
    UNION ALL
    SELECT row_id, tree_no, child_no, weight * IF(features[feature_no + 1] IS NULL, share, 1)
    FROM visits JOIN branches USING (tree_no, parent_no) JOIN incomplete USING (row_id)
    WHERE coalesce((features[feature_no + 1] <= threshold) = is_left, true)
), by_tree AS (
    SELECT row_id, fsum(weight * node_value) AS expected, min(node_value) AS lowest, max(node_value) AS highest
    FROM visits JOIN trees ON visits.tree_no = trees.tree_no AND parent_no = node_no WHERE left_no = -1
    GROUP BY row_id, trees.tree_no
)
SELECT id_review, id_version, (len(features) - list_count(features))::INT AS n_missing, avg(expected) AS probability,
    avg(lowest) AS lower_bound, avg(highest) AS upper_bound,
    CASE WHEN lower_bound > 0.5 THEN 'yes' WHEN upper_bound <= 0.5 THEN 'no' ELSE 'open' END AS verdict
FROM incomplete JOIN by_tree USING (row_id) GROUP BY id_review, id_version, n_missing
"""

REVIEW_CONFORMAL_VERDICTS = f"""
WITH RECURSIVE {AUDITS}, {REVISIONS},
together AS MATERIALIZED (
    SELECT -row_id AS row_id, label, features FROM audits UNION ALL SELECT row_id, NULL, features FROM usable
), {tree_traversal_ctes("together", "qa_forest")},
ranked AS (
    SELECT row_id, score,
        (1 + count(*) FILTER (label = 0) OVER falling) / (1 + count(*) FILTER (label = 0) OVER ()) AS p_negative,
        (1 + count(*) FILTER (label = 1) OVER rising) / (1 + count(*) FILTER (label = 1) OVER ()) AS p_positive
    FROM (SELECT row_id, label, round(share, 9) AS score FROM together JOIN scores USING (row_id))
    WINDOW falling AS (ORDER BY score DESC), rising AS (ORDER BY score)
)
SELECT id_review, id_version, score, p_negative, p_positive,
    IF(p_positive > 0.05, IF(p_negative > 0.05, 'open', 'yes'), IF(p_negative > 0.05, 'no', 'unusual')) AS verdict
FROM usable JOIN ranked USING (row_id)
"""
