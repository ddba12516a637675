"""DuckDB SQL equivalents of selected corpus reports, run against the same tables."""

SUBSTRING_DEDUP = r"""
WITH texts AS (
    SELECT row_number() OVER () AS row_no, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
),
words AS (
    SELECT row_no, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM texts
),
windows AS (
    SELECT *, CASE WHEN place + 12 <= n_words THEN string_agg(word, ' ') OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) END AS phrase
    FROM words
),
judged AS (SELECT *, phrase IS NOT NULL AND min(doc_id) OVER (PARTITION BY phrase) < doc_id AS repeats FROM windows),
covered AS (
    SELECT *, coalesce(bool_or(repeats) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN 12 PRECEDING AND CURRENT ROW), false) AS removed
    FROM judged
),
totals AS (
    SELECT row_no, count(*) FILTER (removed) AS n_removed,
           string_agg(word, ' ' ORDER BY place) FILTER (NOT removed) AS kept
    FROM covered GROUP BY row_no
)
SELECT doc_id, len(words)::BIGINT AS n_words, coalesce(n_removed, 0) AS n_removed,
       sha256(coalesce(kept, '')) AS kept_sha256
FROM texts LEFT JOIN totals USING (row_no)
"""

EXACT_DEDUP = r"""
WITH texts AS (
    SELECT doc_id, length(coalesce(text, '')) AS n_chars,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS plain
    FROM documents
)
SELECT doc_id, first_value(doc_id) OVER preferred AS keep_id, count(*) OVER (PARTITION BY plain) AS group_size,
       row_number() OVER preferred = 1 AS kept, sha256(plain) AS text_sha256
FROM texts
WINDOW preferred AS (PARTITION BY plain ORDER BY n_chars DESC, doc_id NULLS LAST)
"""

_TERMS = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""

BENCHMARK_DECONTAMINATION = f"""
WITH texts AS MATERIALIZED (SELECT row_number() OVER () AS row_no, doc_id, {_TERMS} AS words FROM documents),
items AS (SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS size FROM benchmark WHERE size > 0),
windows AS MATERIALIZED (
    SELECT item_id, size, array_to_string(words[start + 1 : start + size], ' ') AS phrase
    FROM (SELECT *, unnest(range(len(words) - size + 1)) AS start FROM items)
),
stretches AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS start FROM texts)
),
phrases AS (
    SELECT row_no, start, size, array_to_string(ahead[:size], ' ') AS phrase
    FROM stretches JOIN (SELECT DISTINCT size FROM windows) ON size <= len(ahead)
),
totals AS (
    SELECT row_no, count(DISTINCT place) AS n_hit, count(DISTINCT item_id) AS n_items,
           array_to_string(list_sort(list(DISTINCT item_id::VARCHAR)), ',') AS listed
    FROM (SELECT row_no, item_id, unnest(range(start, start + size)) AS place FROM phrases NATURAL JOIN windows)
    GROUP BY row_no
)
SELECT doc_id, len(words)::BIGINT AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(listed, '')) AS items_sha256, totals.n_hit IS NOT NULL AS contaminated
FROM texts LEFT JOIN totals USING (row_no)
"""
