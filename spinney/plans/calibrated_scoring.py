"""Calibrate a saved model on held-out labelled data and predict calibrated probabilities for unlabelled rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinney.functions.columns import column
from spinney.operators.calibration import apply_calibration, fit_calibration
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles, has_valid_features, unusable_rows
from spinney.operators.scoring import with_rounded_score
from spinney.plans.preparation import TICKET
from spinney.plans.results import write_tables
from spinney.plans.review_scoring import REVISION
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import AUDIT_ROLES, read_keyed_table, read_table
from spinney.storage import resolve_output_folder, require_unused_output, write_table


def calibrate_and_score(
    labelled_df: DataFrame,
    roles: ColumnRoles,
    unlabelled_df: DataFrame,
    keys: Sequence[str],
    model_dir: str,
    name: str,
    output: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Fit a calibration for the saved model ``name`` on ``labelled_df`` and use it to score ``unlabelled_df``.

    Writes the ``calibration`` table, which :func:`score_calibrated` can reuse, and returns the ``scores``
    computed from the saved copy. Invalid rows from the two inputs are written to ``unusable_audits``
    (with their ``keep`` columns) and ``unusable_reviews``, respectively. The model is never refitted.
    """
    spark = labelled_df.sparkSession
    require_unused_output(spark, output)
    model = load_ensemble(spark, model_dir, name)
    output_dir = resolve_output_folder(spark, output, "calibrated_scores")
    examples = prepare_examples(labelled_df, roles, keep)
    knots_df = fit_calibration(with_rounded_score(model, examples.rows))
    write_table(
        knots_df.select(lit(name).alias("model_name"), "*").coalesce(1),
        f"{output_dir}/calibration",
    )
    tables = {
        "scores": score_calibrated(
            unlabelled_df, keys, model_dir, name, f"{output_dir}/calibration"
        ),
        "unusable_audits": examples.unusable,
        "unusable_reviews": unusable_rows(unlabelled_df, model.feature_names, keys),
    }
    return write_tables(output_dir, tables)["scores"]


def score_calibrated(
    df: DataFrame, keys: Sequence[str], model_dir: str, name: str, calibration_path: str
) -> DataFrame:
    """Return distinct ``keys``, ``score`` and calibrated ``probability`` values for rows with finite features.

    Raises ``ValueError`` if the calibration at ``calibration_path`` was fitted for a different model.
    """
    spark = df.sparkSession
    model = load_ensemble(spark, model_dir, name)
    knots_df = spark.read.parquet(calibration_path)
    if mismatched_row := knots_df.filter(col("model_name") != name).first():
        raise ValueError(
            f"{calibration_path} calibrates {mismatched_row.model_name!r}, not {name!r}"
        )
    scored_df = with_rounded_score(
        model, df.filter(has_valid_features(df, model.feature_names))
    )
    return apply_calibration(
        scored_df.select(*map(column, keys), "score").distinct(), knots_df
    )


def qa_calibrated_scoring_job(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_forest",
    output: str | None = None,
) -> DataFrame:
    """Score pending revisions with failure probabilities calibrated on audit outcomes."""
    audits_df = read_keyed_table(spark, data_dir, "claim_audits")
    reviews_df = read_table(spark, data_dir, "pending_reviews")
    return calibrate_and_score(
        audits_df,
        AUDIT_ROLES,
        reviews_df,
        REVISION,
        data_dir,
        name,
        output,
        keep=[TICKET],
    )
