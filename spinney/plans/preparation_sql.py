"""DuckDB SQL equivalents of the queries in :mod:`spinney.plans.preparation`."""

from spinney.plans.intake_sql import FINITE_FEATURES

LABEL_DICTIONARY = """
WITH labels AS (
    SELECT 'claim_audits' AS source, has_qa_failure::VARCHAR AS label FROM claim_audits
    UNION ALL SELECT 'claim_audits_clean', has_qa_failure FROM claim_audits_clean
)
SELECT source, label, (row_number() OVER (PARTITION BY source ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
    count(*) AS n_rows
FROM labels WHERE label IS NOT NULL GROUP BY source, label
"""

LABEL_INDEX_AND_DECODE = """
SELECT id_audit_ticket, (dense_rank() OVER (ORDER BY n_rows DESC, has_qa_failure) - 1)::INT AS label_index,
    has_qa_failure AS decoded_label
FROM (SELECT *, count(*) OVER (PARTITION BY has_qa_failure) AS n_rows FROM claim_audits_clean)
"""

KEYED_TRAIN_TEST_SPLIT = """
SELECT id_audit_ticket, (('0x' || md5('1234:' || id_audit_ticket)[:8])::BIGINT % 10000)::INT AS bucket,
    IF(bucket < 7000, 'train', 'test') AS split, count(*) AS n_rows
FROM claim_audits GROUP BY id_audit_ticket
"""

CROSS_VALIDATION_FOLDS = f"""
SELECT id_audit_ticket, (('0x' || md5('fold:1234:' || id_audit_ticket)[:8])::BIGINT % 3)::INT AS fold,
    count(*) AS n_rows, sum(has_qa_failure)::BIGINT AS n_failures
FROM claim_audits WHERE has_qa_failure IN (0, 1) AND {FINITE_FEATURES} GROUP BY id_audit_ticket
"""
