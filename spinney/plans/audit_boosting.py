"""Gradient-boosted trees with fixed hyperparameters that predict whether a claim review fails its audit."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinney.functions.columns import column
from spinney.operators import inspection, labels, metrics, scoring
from spinney.operators.ensembles import export_ensemble
from spinney.operators.examples import ORIGINAL_LABEL_COLUMN, prepare_examples
from spinney.operators.features import ColumnRoles, build_assembler
from spinney.operators.frames import preview, union_all
from spinney.operators.training import BoostingParams, fit_pipeline, train
from spinney.plans.preparation import (
    AUDIT_SEED,
    TICKET,
    audit_examples,
    extract_examples,
)
from spinney.plans.results import JobResult
from spinney.sources.delimited import read_keyed_csv
from spinney.sources.tables import EXTRACT_ROLES
from spinney.storage import checkpoint, require_unused_output

DEFAULT_BOOSTING = BoostingParams()

# More bins, a lower learning rate and row subsampling, with class thresholds that flag more failures.
CAUTIOUS_BOOSTING = BoostingParams(
    max_bins=64, step_size=0.05, subsampling_rate=0.8, thresholds=(0.7, 0.3)
)


def run_boosted_trees(
    spark: SparkSession,
    path: str,
    roles: ColumnRoles,
    seed: int = AUDIT_SEED,
    keep: Sequence[str] = (),
    output: str | None = None,
) -> DataFrame:
    """Run :func:`boosted_trees` on CSV files with a header, save all outputs and return the result."""
    require_unused_output(spark, output)
    return boosted_trees(read_keyed_csv(spark, path), roles, seed=seed, keep=keep).save(
        output
    )


def boosted_trees(
    df: DataFrame,
    roles: ColumnRoles,
    *,
    seed: int = AUDIT_SEED,
    params: BoostingParams = DEFAULT_BOOSTING,
    keep: Sequence[str] = (),
) -> JobResult:
    """Index the labels, train boosted trees on about 70% of the valid rows, and predict labels for the rest.

    The result contains the ``keep`` columns, label, ``label_index``, ``split`` and overall ``test_error``
    for every valid row, plus ``prediction`` and ``predicted_label`` for test rows. The indexer is fitted
    on both splits to avoid unseen test labels. Reports include a five-row test preview and the trees.
    Regardless of the label index order, ``params.thresholds`` follow the order of ``roles.classes``
    and the saved model scores the positive class.
    """
    params.check()
    examples = prepare_examples(df, roles, keep).split(seed)
    examples = replace(
        examples,
        rows=examples.rows.withColumn(
            "_label_text", col(ORIGINAL_LABEL_COLUMN).cast("string")
        ),
    )
    indexer = labels.fit_label_indexer(examples.rows, "_label_text")
    positive_row = examples.rows.filter(col("label") == 1).select("_label_text").first()
    positive_class = 0 if positive_row and positive_row[0] == indexer.labels[0] else 1
    if params.thresholds and positive_class == 0:
        params = replace(params, thresholds=params.thresholds[::-1])
    classifier = params.estimator("label_index", seed)
    stages = [
        indexer,
        build_assembler(examples.features),
        classifier,
        labels.build_label_decoder(indexer.labels),
    ]
    pipeline = fit_pipeline(examples.train, stages)
    model = replace(
        export_ensemble(df.sparkSession, pipeline, indexer.labels),
        positive_class=positive_class,
    )

    original_label = col(ORIGINAL_LABEL_COLUMN).alias(roles.label)
    output_cols = [
        *map(column, keep),
        original_label,
        col("label_index").cast("int"),
        "split",
    ]
    scored_df = scoring.score(pipeline, examples.test)
    predictions_df = checkpoint(
        scored_df.select(*output_cols, "prediction", "predicted_label")
    )
    test_error = (
        metrics.error_rate(predictions_df, label="label_index").first().error_rate
    )
    result_df = union_all(
        [indexer.transform(examples.train).select(*output_cols), predictions_df]
    )
    preview_df = preview(
        scored_df.select("predicted_label", original_label, "features")
    )
    reports = {
        "preview": scoring.project_predictions(preview_df, preview_df.columns),
        "trees": inspection.describe_trees(model),
        "unusable_rows": examples.unusable,
    }
    return JobResult(
        "boosted_trees",
        result_df.withColumn("test_error", lit(test_error).cast("double")),
        reports,
        model,
    )


def boosted_tree_listing(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Train boosted trees on the full cleaned extract and list their splits and leaves with feature names."""
    examples = extract_examples(spark, data_dir)
    pipeline = train(examples.rows, examples.features, DEFAULT_BOOSTING, seed=seed)
    return inspection.describe_trees(
        export_ensemble(spark, pipeline, EXTRACT_ROLES.classes)
    )


def boosted_trees_with_options(
    spark: SparkSession,
    data_dir: str,
    params: BoostingParams = CAUTIOUS_BOOSTING,
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Train with ``params`` and return every valid audit with its split assignment, plus scores for test rows."""
    params.check()
    examples = audit_examples(spark, data_dir).split(seed)
    scored_df = scoring.score(
        train(examples.train, examples.features, params, seed=seed), examples.test
    )
    output_cols = [TICKET, "label", "split"]
    return union_all(
        [
            examples.train.select(*output_cols),
            scored_df.select(*output_cols, "margin", "probability", "prediction"),
        ]
    )
