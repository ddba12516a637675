"""Random forests with fixed hyperparameters that predict whether a claim review fails its audit."""

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, size

from spinney.functions.columns import column
from spinney.functions.hashing import salted_hash
from spinney.operators import inspection, metrics, scoring
from spinney.operators.backtesting import backtest
from spinney.operators.ensembles import export_ensemble, get_input_features
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles, has_valid_features
from spinney.operators.frames import concurrently, create_local_df, union_all
from spinney.operators.out_of_bag import train_with_out_of_bag_scores
from spinney.operators.splits import ROW_KEY
from spinney.operators.training import BoostingParams, ForestParams, train
from spinney.plans.preparation import AUDIT_SEED, TICKET, audit_examples
from spinney.plans.results import JobResult, figures
from spinney.plans.review_scoring import REVISION
from spinney.sources.model_store import to_model_tables
from spinney.sources.tables import AUDIT_ROLES, read_keyed_table, read_table
from spinney.storage import (
    cached,
    checkpoint,
    resolve_output_folder,
    require_unused_output,
    write_table,
)

DEFAULT_FOREST = ForestParams()


def default_forest(
    df: DataFrame,
    roles: ColumnRoles,
    *,
    seed: int = AUDIT_SEED,
    params: ForestParams = DEFAULT_FOREST,
    keep: Sequence[str] = (),
) -> JobResult:
    """Train a forest on about 70% of the valid rows and score the rest.

    The result contains the ``keep`` columns, ``label`` and ``split`` for every valid row, plus ``probability``
    and ``prediction`` for test rows. Reports include test metrics, feature importances and the trees.
    """
    spark = df.sparkSession
    examples = prepare_examples(df, roles, keep).split(seed)
    pipeline = train(examples.train, examples.features, params, seed=seed)
    forest = export_ensemble(spark, pipeline, roles.classes)
    output_cols = [*map(column, keep), "label", "split"]
    scored_df = checkpoint(
        scoring.score(forest, examples.test).select(
            *output_cols, "probability", "prediction"
        )
    )
    reports = {
        "test_metrics": metrics.evaluation_report(scored_df, score="probability"),
        "feature_importances": inspection.feature_importances(spark, pipeline),
        "trees": inspection.describe_trees(forest),
        "unusable_rows": examples.unusable,
    }
    return JobResult(
        "default_forest",
        union_all([examples.train.select(*output_cols), scored_df]),
        reports,
        forest,
    )


def qa_default_forest_job(
    spark: SparkSession,
    data_dir: str,
    roles: ColumnRoles = AUDIT_ROLES,
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`default_forest` on the audits and save its result, reports and model."""
    require_unused_output(spark, output)
    audits_df = read_keyed_table(spark, data_dir, "claim_audits")
    return default_forest(audits_df, roles, seed=seed, keep=[TICKET]).save(output)


def out_of_bag_forest(
    df: DataFrame,
    roles: ColumnRoles,
    *,
    seed: int = AUDIT_SEED,
    params: ForestParams = DEFAULT_FOREST,
    keep: Sequence[str] = (),
) -> JobResult:
    """Train a forest on all valid rows and evaluate it using out-of-bag (OOB) predictions.

    The result contains the ``keep`` columns, ``label``, ``probability``, ``n_trees_out`` and
    ``oob_probability`` for every valid row, plus the overall ``oob_error``. Reports include OOB metrics.
    """
    examples = prepare_examples(df, roles, keep)
    forest, oob_df = train_with_out_of_bag_scores(
        examples.rows, examples.features, params, seed=seed, class_labels=roles.classes
    )
    scored_df = checkpoint(
        oob_df.select(
            *map(column, keep), "label", "probability", "n_trees_out", "oob_probability"
        )
    )
    predictions_df = scored_df.withColumn(
        "prediction", (col("oob_probability") > 0.5).cast("int")
    )
    oob_error = lit(metrics.error_rate(predictions_df).first().error_rate).cast(
        "double"
    )
    reports = {
        "oob_metrics": metrics.evaluation_report(
            predictions_df, score="oob_probability"
        ),
        "unusable_rows": examples.unusable,
    }
    return JobResult(
        "out_of_bag_forest",
        scored_df.withColumn("oob_error", oob_error),
        reports,
        forest,
    )


def forest_out_of_bag_scores(
    spark: SparkSession,
    data_dir: str,
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`out_of_bag_forest` on the audits and save its result, reports and model."""
    require_unused_output(spark, output)
    audits_df = read_keyed_table(spark, data_dir, "claim_audits")
    return out_of_bag_forest(audits_df, AUDIT_ROLES, seed=seed, keep=[TICKET]).save(
        output
    )


def qa_backtest_job(
    spark: SparkSession,
    data_dir: str,
    seed: int = AUDIT_SEED,
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """Backtest the forest by training on audits started before each quarter and testing on that quarter's reviews."""
    review_time_col = "timestamp_reviewed"
    audit_time_col = "timestamp_audit_started"
    examples = prepare_examples(
        read_keyed_table(spark, data_dir, "claim_audits"),
        AUDIT_ROLES,
        [review_time_col, audit_time_col],
    )
    backtest_df = backtest(
        examples.rows,
        examples.features,
        params,
        time=review_time_col,
        known=[audit_time_col],
        seed=seed,
    )
    return backtest_df.withColumnsRenamed(
        {
            "period_start": "quarter_start",
            "n_train_positive": "n_train_failures",
            "n_test_positive": "n_test_failures",
        }
    )


def forest_feature_importances(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Train a forest on all valid audits and return its feature importances in descending order."""
    return inspection.feature_importances(
        spark, forest_on_all_audits(spark, data_dir, seed)
    )


def forest_tree_listing(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Train a forest on all valid audits and list each tree node with its path from the root."""
    forest = export_ensemble(spark, forest_on_all_audits(spark, data_dir, seed))
    return inspection.list_nodes(*to_model_tables(forest, "audit_forest")).drop(
        "model_name"
    )


def train_save_and_score(
    spark: SparkSession,
    data_dir: str,
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Train on all valid audits, save the ``pipeline``, and score pending reviews with the saved copy."""
    output_dir = resolve_output_folder(spark, output, "audit_forest")
    forest_on_all_audits(spark, data_dir, seed).save(f"{output_dir}/pipeline")
    scored_df = score_with_saved_pipeline(
        read_table(spark, data_dir, "pending_reviews"),
        f"{output_dir}/pipeline",
        REVISION,
    )
    return write_table(scored_df, f"{output_dir}/scores")


def score_with_saved_pipeline(
    df: DataFrame, path: str, keys: Sequence[str]
) -> DataFrame:
    """Score ``df`` and return distinct rows of ``keys``, ``scorable``, ``probability`` and ``prediction``.

    The saved pipeline resolves features by name, so a missing feature column raises an error.
    """
    pipeline = PipelineModel.load(path)
    is_scorable = has_valid_features(df, get_input_features(pipeline)).alias("scorable")
    return (
        scoring.score(pipeline, df)
        .select(*keys, is_scorable, "probability", "prediction")
        .distinct()
    )


def forest_feature_elimination(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED, n_fits: int = 4
) -> DataFrame:
    """Run recursive feature elimination, keeping the top half by importance each round, and report test AUROC.

    Features that can be removed without lowering ``test_auroc`` are candidates for the drop list.
    """
    examples = audit_examples(spark, data_dir).split(seed)
    features, pipelines = examples.features, {}
    with cached(examples.train.select("label", *features)) as train_df:
        for round_no in range(1, n_fits + 1):
            pipelines[round_no] = train(train_df, features, DEFAULT_FOREST, seed=seed)
            top_features = list(inspection.ranked_features(pipelines[round_no]))[
                : (len(features) + 1) // 2
            ]
            features = [name for name in features if name in top_features]

    scored_df = union_all(
        scoring.score(pipeline, examples.test).select(
            lit(round_no).alias("round_no"), "label", "probability"
        )
        for round_no, pipeline in pipelines.items()
    )
    auroc_df = metrics.area_under_roc(scored_df, score="probability", by=["round_no"])
    features_by_round = [
        (round_no, get_input_features(pipeline))
        for round_no, pipeline in pipelines.items()
    ]
    return (
        create_local_df(
            spark, features_by_round, "round_no int, features array<string>"
        )
        .join(auroc_df, "round_no", "left")
        .select(
            "round_no",
            size("features").alias("n_features"),
            "features",
            col("auroc").alias("test_auroc"),
        )
    )


def forest_learning_curve(
    spark: SparkSession,
    data_dir: str,
    percents: Sequence[int] = (10, 25, 50, 100),
    seed: int = AUDIT_SEED,
) -> DataFrame:
    """Return test metrics for forests trained on nested subsets of the training set.

    A curve that is still rising suggests more audits would help. A plateau suggests a smaller
    extract would perform as well at lower cost.
    """
    examples = audit_examples(spark, data_dir).split(seed)
    sample_bucket = (salted_hash(col(ROW_KEY), f"share:{seed}") % 100).alias(
        "_percentile"
    )
    with cached(
        examples.train.select("label", *examples.features, sample_bucket)
    ) as train_df:

        def train_and_score(percent: int) -> DataFrame:
            sample_df = train_df.filter(col("_percentile") < percent)
            scored_df = scoring.score(
                train(sample_df, examples.features, DEFAULT_FOREST, seed=seed),
                examples.test,
            )
            size_cols = [
                lit(percent).alias("train_percent"),
                *figures(n_train=sample_df.count()),
            ]
            return scored_df.select(*size_cols, "label", "probability", "prediction")

        predictions_df = union_all(concurrently(spark, train_and_score, percents))
    report_df = metrics.evaluation_report(
        predictions_df, score="probability", by=["train_percent", "n_train"]
    )
    return report_df.withColumnRenamed("n_rows", "n_test").drop("n_positive")


def forest_versus_boosting(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> DataFrame:
    """Compare a random forest, boosted trees and a majority-class baseline on the same test set."""
    examples = audit_examples(spark, data_dir).split(seed)
    model_params = {"forest": DEFAULT_FOREST, "boosted": BoostingParams()}
    with cached(examples.train.select("label", *examples.features)) as train_df:
        n_train, n_failures = train_df.agg(
            count("*"), count_if(col("label") == 1)
        ).first()

        def train_and_score(name: str) -> DataFrame:
            return scoring.score(
                train(train_df, examples.features, model_params[name], seed=seed),
                examples.test,
            )

        scores_by_model = dict(
            zip(
                model_params,
                concurrently(spark, train_and_score, model_params),
                strict=True,
            )
        )

    baseline_cols = {
        "probability": lit(n_failures / n_train),
        "prediction": lit(int(2 * n_failures > n_train)),
    }
    scores_by_model["majority"] = examples.test.withColumns(baseline_cols)
    predictions_df = union_all(
        df.select(lit(name).alias("learner"), "label", *baseline_cols)
        for name, df in scores_by_model.items()
    )
    return metrics.evaluation_report(
        predictions_df, score="probability", by=["learner"]
    ).select(
        "learner",
        (col("n_rows") + n_train).alias("n_usable"),
        col("n_rows").alias("n_test"),
        col("n_positive").alias("n_test_positive"),
        "accuracy",
        "auroc",
        "aupr",
    )


def forest_on_all_audits(
    spark: SparkSession, data_dir: str, seed: int = AUDIT_SEED
) -> PipelineModel:
    """Train the default forest on all valid audits, without a test split."""
    examples = audit_examples(spark, data_dir)
    return train(examples.rows, examples.features, DEFAULT_FOREST, seed=seed)
