"""Reports on the structure of saved models and their performance on audited reviews."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count_if, inline, lit, struct

from spinney.functions.columns import safe_divide
from spinney.functions.rates import logistic_loss
from spinney.operators import inspection, metrics, scoring
from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.features import feature_array
from spinney.operators.frames import preview, create_local_df, fill_missing_keys
from spinney.operators.tree_sums import sum_over_trees
from spinney.plans.preparation import LABEL, TICKET, audit_examples, extract_examples
from spinney.plans.review_scoring import QA_FORESTS
from spinney.sources.model_store import load_ensemble, load_ensembles, read_model_tables


def stored_model_evaluation(
    spark: SparkSession, data_dir: str, names: Sequence[str] = (*QA_FORESTS, "qa_boost")
) -> DataFrame:
    """Compute accuracy, AUROC and AUPR for each saved model on all valid audits."""
    audits = audit_examples(spark, data_dir).rows

    def predict(model: Ensemble, df: DataFrame) -> DataFrame:
        raw_score = col("probability" if model.kind == FOREST else "margin")
        return (
            scoring.score(model, df)
            .drop("prediction")
            .select("*", *_prediction_columns(model, raw_score))
        )

    scored = scoring.apply_models(
        audits, load_ensembles(spark, data_dir, names), predict, ["score", "prediction"]
    )
    report = metrics.evaluation_report(
        scored.select("label", inline("by_model")), by=["model_name"]
    )
    models = create_local_df(spark, [(name,) for name in names], "model_name string")
    return fill_missing_keys(
        models, report.drop("n_positive"), zero=["n_rows", "auroc", "aupr"]
    )


def forest_quality_by_tree_count(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_forest_wide",
    tree_counts: Sequence[int] = (1, 5, 20, 50, 100, 200),
) -> DataFrame:
    """Compute accuracy and AUROC using a forest's first N trees, to choose a cost-effective tree count."""
    forest = load_ensemble(spark, data_dir, name)
    scored = scoring.score_by_tree_count(
        forest, audit_examples(spark, data_dir).rows, tree_counts
    )
    predictions = scored.select(
        "num_trees", "label", *_prediction_columns(forest, col("score"))
    )
    report = metrics.evaluation_report(predictions, by=["num_trees"])
    tree_counts_df = create_local_df(
        spark, [(count,) for count in tree_counts], "num_trees int"
    )
    return fill_missing_keys(
        tree_counts_df, report.drop("n_positive", "aupr"), zero=["n_rows", "auroc"]
    )


def boosted_error_by_round(
    spark: SparkSession, data_dir: str, name: str = "qa_boost"
) -> DataFrame:
    """Compute error rate and log loss after each boosting round, to see where additional trees stop helping."""
    model = load_ensemble(spark, data_dir, name)
    tree_counts = range(1, model.n_trees + 1)
    label, margin = col("label"), col("score")
    error_count = count_if((margin > 0) != (label == 1))
    errors = (
        scoring.score_by_tree_count(
            model, audit_examples(spark, data_dir).rows, tree_counts
        )
        .groupBy(col("num_trees").alias("n_rounds"))
        .agg(
            F.count("*").alias("n_rows"),
            error_count.alias("n_wrong"),
            safe_divide(error_count, F.count("*")).alias("error_rate"),
            avg(logistic_loss(label, margin)).alias("log_loss"),
        )
    )
    rounds_df = create_local_df(
        spark, [(count,) for count in tree_counts], "n_rounds int"
    )
    return fill_missing_keys(rounds_df, errors, zero=["n_rows", "n_wrong"])


def boosted_class_thresholds(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_boost",
    percents: Sequence[int] = (10, 30, 50, 70, 90),
) -> DataFrame:
    """Compute a confusion matrix for each threshold t, using t for class 1 and 1 - t for class 0."""
    scored = scoring.score(
        load_ensemble(spark, data_dir, name), audit_examples(spark, data_dir).rows
    )
    confusion_matrices = [
        struct(
            lit(percent).alias("threshold_percent"),
            *metrics.confusion_counts(col("label"), col("probability") > percent / 100),
        )
        for percent in percents
    ]
    return scored.agg(array(*confusion_matrices).alias("cells")).select(inline("cells"))


def soft_versus_hard_voting(
    spark: SparkSession, data_dir: str, names: Sequence[str] = QA_FORESTS
) -> DataFrame:
    """Cross-tabulate each forest's soft and hard voting predictions, to show which is correct when they disagree."""
    audits = audit_examples(spark, data_dir).rows

    def predict(forest: Ensemble, df: DataFrame) -> DataFrame:
        summed = sum_over_trees(
            df,
            forest,
            {"raw_1": scoring.leaf_output(forest), "votes": scoring.leaf_vote()},
        )
        soft_prediction = (col("raw_1") / forest.n_trees > 0.5).cast("int")
        return summed.withColumns(
            {
                "soft_prediction": soft_prediction,
                "lead": 2 * col("votes") - forest.n_trees,
            }
        )

    scored = scoring.apply_models(
        audits,
        load_ensembles(spark, data_dir, names),
        predict,
        ["soft_prediction", "lead"],
    )
    prediction_counts = (
        scored.select("label", inline("by_model"))
        .groupBy(
            "model_name",
            "soft_prediction",
            (col("lead") > 0).cast("int").alias("hard_prediction"),
        )
        .agg(
            F.count("*").alias("n_rows"),
            count_if(col("label") == 1).alias("n_failures"),
            count_if(col("lead") == 0).alias("n_tied_votes"),
        )
    )
    keys = [(name, soft, hard) for name in names for soft in (0, 1) for hard in (0, 1)]
    return fill_missing_keys(
        create_local_df(
            spark, keys, "model_name string, soft_prediction int, hard_prediction int"
        ),
        prediction_counts,
        zero=["n_rows", "n_failures", "n_tied_votes"],
    )


def leaf_audit_counts(
    spark: SparkSession, data_dir: str, names: Sequence[str] = ("qa_forest", "qa_boost")
) -> DataFrame:
    """Count audits and failures per leaf of the saved trees, to check whether leaf predictions are still accurate."""
    leaves = inspection.leaf_counts(
        load_ensembles(spark, data_dir, names), audit_examples(spark, data_dir).rows
    )
    failure_rate = safe_divide(col("n_failures"), col("n_rows"))
    return leaves.withColumnRenamed("n_positive", "n_failures").withColumn(
        "failure_rate", failure_rate
    )


def prediction_preview(
    spark: SparkSession, data_dir: str, name: str = "qa_boost", n: int = 5
) -> DataFrame:
    """Return the first ``n`` audits of the cleaned extract with their predicted label, true label and features."""
    examples = extract_examples(spark, data_dir)
    sort_keys = [TICKET, LABEL, *examples.features]
    scored = scoring.score(
        load_ensemble(spark, data_dir, name),
        preview(examples.rows.select(*sort_keys), n, sort_keys),
    )
    return scored.select(
        "place",
        TICKET,
        "predicted_label",
        LABEL,
        feature_array(examples.features).alias("features"),
    )


def stored_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features of each saved forest by impurity-based importance."""
    return inspection.stored_importances(*read_model_tables(spark, data_dir))


def tree_node_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every node of the saved trees with its position, and its split feature and threshold or leaf value."""
    return inspection.list_nodes(*read_model_tables(spark, data_dir))


def _prediction_columns(model: Ensemble, raw_score: Column) -> list[Column]:
    score = F.round(raw_score, scoring.SCORE_DECIMALS)
    return [
        score.alias("score"),
        (score > (0.5 if model.kind == FOREST else 0.0))
        .cast("int")
        .alias("prediction"),
    ]
