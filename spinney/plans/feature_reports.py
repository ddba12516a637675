"""Model-independent reports on feature drift and feature correlation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinney.operators.correlation import correlations
from spinney.operators.drift import ks_critical_value, feature_drift
from spinney.plans.preparation import audit_examples
from spinney.plans.review_scoring import REVISION
from spinney.sources.tables import AUDIT_FEATURES, read_table


def review_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift from all audits to pending revisions. Scores may be unreliable if ``distance`` is large."""
    return _rename_drift_columns(_review_drift(spark, data_dir).drop("at_value"))


def review_drift_by_form(
    spark: SparkSession, data_dir: str, false_alarm_rate: float = 0.05
) -> DataFrame:
    """Measure feature drift per claim form, to detect shifts that the overall distribution masks.

    A feature is flagged as ``drifted`` if its distance exceeds the ``critical_distance`` for the form's sample
    size. For a form with no drift, the chance of flagging any feature is at most about ``false_alarm_rate``.
    """
    drift = _review_drift(spark, data_dir, "id_claim_schema")
    with_threshold = drift.withColumn(
        "critical_distance", ks_critical_value(false_alarm_rate / len(AUDIT_FEATURES))
    )
    return _rename_drift_columns(
        with_threshold.withColumn("drifted", col("distance") > col("critical_distance"))
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson and Spearman correlations on the valid audits, to identify redundant features."""
    examples = audit_examples(spark, data_dir)
    return correlations(examples.rows, examples.features)


def _review_drift(spark: SparkSession, data_dir: str, *by: str) -> DataFrame:
    audits, reviews = (
        read_table(spark, data_dir, table)
        for table in ("claim_audits", "pending_reviews")
    )
    pending = reviews.select(*REVISION, *by, *AUDIT_FEATURES).dropDuplicates(REVISION)
    return feature_drift(audits, pending, AUDIT_FEATURES, by=by)


def _rename_drift_columns(drift: DataFrame) -> DataFrame:
    return drift.toDF(
        *[
            name.replace("before", "audited").replace("after", "pending")
            for name in drift.columns
        ]
    )
