"""Evaluation metrics and curves for the models in the score log and the candidates of a logged grid search."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spinney.operators import calibration, comparison, curves, metrics
from spinney.sources.tables import read_table

MODEL = ["model_name"]
CANDIDATE = ["impurity", "max_depth", "num_trees"]
F_MEASURES = {"f1": 1.0, "f05": 0.5}


def accuracy_and_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accuracy and error rate of each model's logged predictions."""
    return metrics.accuracy(_read_scores(spark, data_dir), by=MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's rows by actual and predicted class."""
    return metrics.confusion_matrix(_read_scores(spark, data_dir), by=MODEL)


def hard_prediction_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's classification metrics using only its 0/1 predictions."""
    return metrics.compute_prediction_metrics(_read_scores(spark, data_dir), by=MODEL)


def area_under_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the ROC curve (AUROC)."""
    return metrics.area_under_roc(_read_scores(spark, data_dir), by=MODEL)


def area_under_pr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact area under the precision-recall curve (AUPR)."""
    return metrics.area_under_pr(_read_scores(spark, data_dir), by=MODEL)


def approximate_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate AUROC and AUPR within a small, known error bound, for logs too expensive to sort in full."""
    return metrics.approximate_auc_metrics(_read_scores(spark, data_dir), by=MODEL)


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's accuracy, AUROC and AUPR, using the same rows for all three metrics."""
    return metrics.evaluation_report(_read_scores(spark, data_dir), by=MODEL).drop(
        "n_positive"
    )


def evaluation_by_claim_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, AUROC and AUPR per model and claim form, to find the forms where a model underperforms."""
    return metrics.evaluation_report(
        _read_scores(spark, data_dir), by=[*MODEL, "id_claim_schema"]
    )


def evaluation_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly error rate and monthly and cumulative AUROC, to see when it needs retraining."""
    return comparison.evaluate_by_month(
        _read_scores(spark, data_dir), time="scored_at", by=MODEL
    )


def paired_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the reviews both scored, so that neither benefits from an easier sample."""
    pairs = comparison.compare_model_pairs(
        _read_scores(spark, data_dir),
        model="model_name",
        item="id_review",
        recency=["scored_at", "score_id"],
    )
    return pairs.withColumnRenamed("n_items", "n_reviews")


def threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's class counts at and above every threshold."""
    return _threshold_counts(spark, data_dir).drop("point_no", "n_thresholds")


def precision_recall_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every threshold."""
    return curves.rates_by_threshold(
        _threshold_counts(spark, data_dir),
        precision=curves.precision(),
        recall=curves.recall(),
    )


def f_measure_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's F1 and F0.5 (which favours precision) at every threshold."""
    measures = {name: curves.f_measure(beta) for name, beta in F_MEASURES.items()}
    return curves.rates_by_threshold(_threshold_counts(spark, data_dir), **measures)


def best_f_measure_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the decision thresholds that maximize F1 and F0.5 for each model."""
    return curves.find_best_thresholds(_threshold_counts(spark, data_dir), F_MEASURES)


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curve."""
    return curves.pr_curve(_threshold_counts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curve."""
    return curves.roc_curve(_threshold_counts(spark, data_dir))


def thinned_roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each model's ROC curve to at most 1,000 exact points for plotting."""
    return curves.downsample_roc_curve(_threshold_counts(spark, data_dir))


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's mean score and failure rate per score decile. They match if the model is calibrated."""
    bins = calibration.compute_calibration_bins(_read_scores(spark, data_dir), by=MODEL)
    return bins.withColumnsRenamed(
        {"n_positive": "n_failures", "positive_rate": "failure_rate"}
    )


def search_fold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, AUROC and AUPR per candidate and fold from a grid search's held-out scores."""
    held_out = read_table(spark, data_dir, "fold_scores").withColumn(
        "prediction", (col("score") > 0.5).cast("int")
    )
    return metrics.evaluation_report(held_out, by=[*CANDIDATE, "fold"])


def search_best_candidate(
    spark: SparkSession, data_dir: str, folds: int = 3
) -> DataFrame:
    """Rank grid search candidates by mean AUROC. Break ties by preferring Gini, then the smaller forest."""
    fold_aurocs = metrics.area_under_roc(
        read_table(spark, data_dir, "fold_scores"), by=[*CANDIDATE, "fold"]
    )
    tie_breakers = [col("impurity") != "gini", *map(col, CANDIDATE)]
    return comparison.rank_candidates(
        fold_aurocs, candidate=CANDIDATE, folds=folds, tie_order=tie_breakers
    )


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_scores")


def _threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return curves.threshold_counts(_read_scores(spark, data_dir), by=MODEL)
