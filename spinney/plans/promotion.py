"""Model retraining and promotion: a new forest replaces the saved model only if it is significantly better."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinney.functions.columns import column
from spinney.operators.ensembles import export_ensemble
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles, validate_features
from spinney.operators.frames import create_local_df
from spinney.operators.scoring import with_rounded_score
from spinney.operators.significance import compare_areas
from spinney.operators.splits import TEST
from spinney.operators.training import ForestParams, train
from spinney.plans.audit_forest import DEFAULT_FOREST
from spinney.plans.preparation import AUDIT_SEED, TICKET
from spinney.plans.results import write_tables
from spinney.sources.model_store import load_ensemble, next_version, save_ensemble
from spinney.sources.tables import AUDIT_ROLES, read_keyed_table
from spinney.storage import resolve_output_folder, stage

log = logging.getLogger(__name__)

# One-sided test at the 2.5% level: a model with no real improvement is promoted in 1 of 40 runs.
REQUIRED_STANDARD_ERRORS = 1.96

_DECISION_SCHEMA = (
    "model_name string, n_test_positive bigint, n_test_negative bigint, new_auroc double, old_auroc double, "
    "auroc_gain double, standard_error double, promoted boolean"
)


def retrain_and_promote(
    df: DataFrame,
    roles: ColumnRoles,
    model_folder: str,
    name: str,
    output: str | None = None,
    *,
    seed: int = AUDIT_SEED,
    params: ForestParams = DEFAULT_FOREST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Train a new forest, compare it with the saved model ``name``, and publish the selected model.

    About 70% of the valid rows are used for training and the rest for the comparison. Returns the
    ``keep`` columns, ``label``, ``split``, ``new_score`` and ``old_score`` for every valid row, along
    with the test set's ``auroc_gain``, its ``standard_error`` and whether the new forest was ``promoted``.

    Each run creates a version under ``output`` containing the ``result``, ``decision`` and
    ``unusable_rows`` tables, plus the selected model saved as ``name``. The model is written last, so
    :func:`~spinney.sources.model_store.current_version` returns the previous version until the run completes.
    """
    spark = df.sparkSession
    old_model = load_ensemble(spark, model_folder, name)
    examples = prepare_examples(df, roles, keep).split(seed)
    validate_features(examples.rows, old_model.feature_names)
    new_model = export_ensemble(
        spark,
        train(examples.train, examples.features, params, seed=seed),
        roles.classes,
    )
    with_scores = with_rounded_score(
        old_model,
        with_rounded_score(new_model, examples.rows, "new_score"),
        "old_score",
    )
    scored = stage(
        with_scores.select(
            *map(column, keep), "label", "split", "new_score", "old_score"
        )
    )

    comparison = compare_areas(
        scored.filter(col("split") == TEST), new="new_score", old="old_score"
    )
    promoted = comparison.is_better(REQUIRED_STANDARD_ERRORS)
    log.info("%s is %s: %s", name, "replaced" if promoted else "kept", comparison)
    metric_cols = {
        field: lit(getattr(comparison, field)).cast("double")
        for field in ("auroc_gain", "standard_error")
    }
    tables = {
        "result": scored.withColumns(metric_cols | {"promoted": lit(promoted)}),
        "decision": create_local_df(
            spark, [(name, *comparison, promoted)], _DECISION_SCHEMA
        ),
        "unusable_rows": examples.unusable,
    }
    version_dir = next_version(spark, resolve_output_folder(spark, output, "promotion"))
    result = write_tables(version_dir, tables)["result"]
    save_ensemble(new_model if promoted else old_model, version_dir, name)
    return result


def qa_model_promotion_job(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_forest",
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`retrain_and_promote` on the audits, using a saved audit forest as the baseline."""
    audits = read_keyed_table(spark, data_dir, "claim_audits")
    return retrain_and_promote(
        audits, AUDIT_ROLES, data_dir, name, output, seed=seed, keep=[TICKET]
    )
