"""Diagnosis job: parse raw biopsy lines and train a small random forest that classifies by majority vote."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when, xxhash64

from spinney.functions.hashing import content_key
from spinney.operators import curves, metrics, records, scoring
from spinney.operators.ensembles import export_ensemble
from spinney.operators.examples import Examples
from spinney.operators.frames import union_all
from spinney.operators.records import RecordLayout
from spinney.operators.splits import ROW_KEY, assign_split, with_row_key
from spinney.operators.training import ForestParams, train
from spinney.plans.results import JobResult, figures
from spinney.sources.tables import BIOPSY_LAYOUT, read_line_table
from spinney.sources.text import read_lines_with_positions, with_line_numbers
from spinney.storage import checkpoint, require_unused_output, stage

DIAGNOSIS_SEED = 5043
DIAGNOSIS_FOREST = ForestParams(num_trees=20, max_depth=3, impurity="gini")


def run_diagnosis(
    spark: SparkSession,
    path: str,
    seed: int = DIAGNOSIS_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run the same steps as :func:`forest_from_lines` on headerless text files and save all outputs."""
    require_unused_output(spark, output)
    lines_df = read_lines_with_positions(spark, path).withColumn(
        ROW_KEY, xxhash64("line")
    )
    numbered_df = with_line_numbers(_parse_for_staging(lines_df, BIOPSY_LAYOUT))
    keyed_df = numbered_df.withColumn(
        ROW_KEY, content_key(col(ROW_KEY), col("line_no"))
    )
    return _diagnose(
        assign_split(keyed_df, ROW_KEY, seed=seed),
        BIOPSY_LAYOUT,
        DIAGNOSIS_FOREST,
        seed,
    ).save(output)


def forest_from_lines(
    lines_df: DataFrame,
    *,
    layout: RecordLayout = BIOPSY_LAYOUT,
    params: ForestParams = DIAGNOSIS_FOREST,
    seed: int = DIAGNOSIS_SEED,
) -> JobResult:
    """Parse the ``line`` column, train on about 70% of the valid rows and evaluate majority voting on the rest.

    The result is one row of counts and test metrics, with null for undefined metrics. Reports
    include the confusion matrix, curves computed from the binary predictions, and the rejected lines.
    """
    return _diagnose(
        assign_split(
            with_row_key(_parse_for_staging(lines_df, layout)), ROW_KEY, seed=seed
        ),
        layout,
        params,
        seed,
    )


def diagnosis_forest_votes(
    spark: SparkSession, data_dir: str, seed: int = DIAGNOSIS_SEED
) -> DataFrame:
    """Return every valid biopsy line with its split assignment, plus vote counts and predictions for test rows."""
    examples, pipeline = _fit_stored_lines(spark, data_dir, seed)
    scored_df = scoring.score_by_vote(export_ensemble(spark, pipeline), examples.test)
    return union_all([examples.train, scored_df]).select(
        "line_id", "label", "split", "votes", "prediction"
    )


def diagnosis_vote_curves(
    spark: SparkSession, data_dir: str, seed: int = DIAGNOSIS_SEED
) -> DataFrame:
    """Return test precision, recall, F1 and F0.5 when predicting malignant at ``threshold`` or more votes."""
    examples, pipeline = _fit_stored_lines(spark, data_dir, seed)
    scored_df = scoring.score_by_vote(export_ensemble(spark, pipeline), examples.test)
    return _threshold_metrics(curves.threshold_counts(scored_df, score="votes"))


def diagnosis_probability_curves(
    spark: SparkSession, data_dir: str, seed: int = DIAGNOSIS_SEED
) -> DataFrame:
    """Return test metrics at each predicted probability, which gives much finer thresholds than vote counts."""
    examples, pipeline = _fit_stored_lines(spark, data_dir, seed)
    return curves.threshold_counts(
        scoring.score(pipeline, examples.test), score="probability"
    ).select(
        "threshold",
        "tp",
        "fp",
        curves.precision().alias("precision"),
        curves.recall().alias("recall"),
        curves.false_positive_rate().alias("fpr"),
        curves.f_measure(1).alias("f1"),
        *figures(n_usable=examples.rows.count()),
    )


def _parse_for_staging(lines_df: DataFrame, layout: RecordLayout) -> DataFrame:
    """Parse lines into one column per feature, retaining the raw text only for rejected lines."""
    parsed_df = records.expand_features(
        records.parse_lines(lines_df, layout), layout.feature_names
    )
    return parsed_df.withColumn("line", when(col("reason").isNotNull(), col("line")))


def _fit(
    parsed_df: DataFrame, layout: RecordLayout, params: ForestParams, seed: int
) -> tuple[Examples, PipelineModel]:
    is_valid = col("reason").isNull()
    rejected_df = parsed_df.filter(~is_valid).drop(
        ROW_KEY, "split", "label", *layout.feature_names
    )
    examples = Examples(parsed_df.filter(is_valid), layout.feature_names, rejected_df)
    return examples, train(examples.train, examples.features, params, seed=seed)


def _fit_stored_lines(
    spark: SparkSession, data_dir: str, seed: int
) -> tuple[Examples, PipelineModel]:
    """Train on ``biopsy_lines``, staging the parsed rows first because training scans its input several times."""
    lines_df = read_line_table(spark, data_dir, "biopsy_lines").select(
        "line_id", "line"
    )
    parsed_df = stage(
        assign_split(_parse_for_staging(lines_df, BIOPSY_LAYOUT), "line_id", seed=seed)
    )
    return _fit(parsed_df, BIOPSY_LAYOUT, DIAGNOSIS_FOREST, seed)


def _threshold_metrics(counts_df: DataFrame) -> DataFrame:
    return curves.rates_by_threshold(
        counts_df,
        precision=curves.precision(),
        recall=curves.recall(),
        f1=curves.f_measure(1),
        f05=curves.f_measure(0.5),
    )


def _diagnose(
    parsed_df: DataFrame, layout: RecordLayout, params: ForestParams, seed: int
) -> JobResult:
    examples, pipeline = _fit(parsed_df, layout, params, seed)
    forest = export_ensemble(parsed_df.sparkSession, pipeline)
    predictions_df = checkpoint(
        scoring.score_by_vote(forest, examples.test).select("label", "prediction")
    )
    counts_df = checkpoint(curves.threshold_counts(predictions_df, score="prediction"))

    tp, fp, fn, tn = (col(name) for name in ("tp", "fp", "fn", "tn"))
    summary_df = metrics.compute_prediction_metrics(predictions_df).select(
        *figures(n_lines=parsed_df.count(), **examples.sizes()),
        tp,
        fp,
        fn,
        tn,
        metrics.confusion_accuracy().alias("accuracy"),
        when((tp + fn > 0) & (fp + tn > 0), col("auroc")).alias("auroc"),
        when((tp + fn > 0) & (tp + fp > 0), col("aupr")).alias("aupr"),
    )
    reports = {
        "confusion_matrix": metrics.confusion_matrix(predictions_df),
        "threshold_metrics": _threshold_metrics(counts_df),
        "pr_curve": curves.pr_curve(counts_df),
        "roc_curve": curves.roc_curve(counts_df),
        "rejected_lines": examples.unusable,
    }
    return JobResult("diagnosis_forest", summary_df, reports, forest)
