"""Explain a saved forest's predictions per review, per feature and across all audits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, inline_outer, lit, posexplode, when

from spinney.operators import attribution, interactions, permutation, what_if
from spinney.operators.conformal import conformal_p_values, conformal_verdict
from spinney.operators.dependence import partial_dependence
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import has_valid_features
from spinney.operators.incomplete import score_with_bounds
from spinney.operators.scoring import SCORE_DECIMALS, with_rounded_score
from spinney.plans.preparation import AUDIT_SEED, audit_examples
from spinney.plans.review_scoring import REVISION
from spinney.sources.model_store import load_ensemble
from spinney.sources.tables import read_table
from spinney.storage import stage


def review_score_explanations(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Return each feature's Shapley contribution to each valid revision's probability, relative to the baseline."""
    forest = load_ensemble(spark, data_dir, name)
    explanations_df = attribution.explain(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True)
    )
    contributions_df = explanations_df.select(
        *REVISION, "baseline", "score", posexplode("contributions")
    )
    return contributions_df.select(
        *REVISION,
        get(lit(list(forest.feature_names)), "pos").alias("feature"),
        col("col").alias("contribution"),
        "baseline",
        col("score").alias("probability"),
    )


def flagged_review_reasons(
    spark: SparkSession, data_dir: str, name: str = "qa_forest", n: int = 3
) -> DataFrame:
    """Return the top ``n`` risk-increasing features and their values for each revision predicted to fail."""
    forest = load_ensemble(spark, data_dir, name)
    flagged_df = attribution.explain(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True)
    ).filter("score > 0.5")
    reasons_df = flagged_df.select(
        *REVISION, "score", posexplode(attribution.top_reasons(forest, n))
    )
    return reasons_df.select(
        *REVISION,
        col("score").alias("probability"),
        (col("pos") + 1).alias("place"),
        "col.*",
    )


def review_contribution_summary(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Summarise the magnitude and direction of feature contributions across pending reviews. Requires no labels."""
    forest = load_ensemble(spark, data_dir, name)
    explanations_df = attribution.explain(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True)
    )
    return attribution.summarise_contributions(forest, explanations_df).drop("position")


def review_strongest_interactions(
    spark: SparkSession, data_dir: str, name: str = "qa_forest", n: int = 3
) -> DataFrame:
    """Return the ``n`` strongest pairwise feature interactions for each valid revision."""
    forest = load_ensemble(spark, data_dir, name)
    interactions_df = interactions.strongest_interactions(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True), n
    )
    pairs_df = interactions_df.select(*REVISION, posexplode("interactions"))
    return pairs_df.select(*REVISION, (col("pos") + 1).alias("place"), "col.*")


def forest_feature_interactions(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Summarise pairwise feature interactions across pending reviews.

    Features that interact should not be interpreted in isolation.
    """
    forest = load_ensemble(spark, data_dir, name)
    return interactions.interaction_summary(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True)
    )


def permutation_importances(
    spark: SparkSession, data_dir: str, name: str = "qa_forest", seed: int = AUDIT_SEED
) -> DataFrame:
    """Return a saved forest's drop in AUROC when each feature is permuted, using audits it was not trained on."""
    forest = load_ensemble(spark, data_dir, name)
    return permutation.permutation_importances(
        forest, audit_examples(spark, data_dir).rows, seed=seed
    )


def forest_partial_dependence(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Return the partial dependence of audit failure probability on each feature, with observed failure counts."""
    dependence_df = partial_dependence(
        load_ensemble(spark, data_dir, name), audit_examples(spark, data_dir).rows
    )
    return dependence_df.withColumnsRenamed(
        {"mean_score": "mean_probability", "n_positive": "n_failures"}
    )


def forest_local_effects(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Return the local effect on failure probability at each split threshold, using audits in adjacent intervals."""
    return what_if.local_effects(
        load_ensemble(spark, data_dir, name), audit_examples(spark, data_dir).rows
    )


def flagged_review_counterfactuals(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """For each revision predicted to fail, return the smallest change to each single feature that flips the prediction.

    A revision with no single-feature counterfactual has one row with a null ``feature``.
    """
    forest = load_ensemble(spark, data_dir, name)
    counterfactuals_df = what_if.counterfactuals(
        forest,
        _select_pending_revisions(spark, data_dir, forest, complete=True),
        cutoff=0.5,
    )
    flagged_df = counterfactuals_df.filter(
        F.round("score", SCORE_DECIMALS) > 0.5
    ).select(*REVISION, "score", inline_outer("changes"))
    return flagged_df.withColumnsRenamed(
        {"score": "probability", "new_score": "new_probability"}
    )


def incomplete_review_risk(
    spark: SparkSession, data_dir: str, name: str = "qa_forest"
) -> DataFrame:
    """Return the failure probability and its bounds for each revision with missing features.

    The ``verdict`` is ``open`` if the missing values could change the prediction.
    """
    forest = load_ensemble(spark, data_dir, name)
    scored_df = score_with_bounds(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=False)
    )
    verdict = (
        when(col("lower_bound") > 0.5, "yes")
        .when(col("upper_bound") <= 0.5, "no")
        .otherwise("open")
    )
    probability = col("score").alias("probability")
    return scored_df.select(
        *REVISION,
        "n_missing",
        probability,
        "lower_bound",
        "upper_bound",
        verdict.alias("verdict"),
    )


def review_conformal_verdicts(
    spark: SparkSession,
    data_dir: str,
    name: str = "qa_forest",
    miss_rate: float = 0.05,
    false_alarm_rate: float = 0.05,
) -> DataFrame:
    """Classify valid revisions by conformal prediction at the given error rates, abstaining when inconclusive.

    ``p_negative`` and ``p_positive`` are the p-values of a revision's ``score`` against the passed
    and failed audits, respectively.
    """
    forest = load_ensemble(spark, data_dir, name)
    audits_df = with_rounded_score(forest, audit_examples(spark, data_dir).rows)
    reviews_df = with_rounded_score(
        forest, _select_pending_revisions(spark, data_dir, forest, complete=True)
    )
    p_values_df = conformal_p_values(
        stage(reviews_df.select(*REVISION, "score")), audits_df
    )
    return p_values_df.withColumn(
        "verdict", conformal_verdict(miss_rate, false_alarm_rate)
    )


def _select_pending_revisions(
    spark: SparkSession, data_dir: str, model: Ensemble, *, complete: bool
) -> DataFrame:
    """Return deduplicated pending revisions with all features valid if ``complete``, otherwise with any invalid."""
    reviews_df = read_table(spark, data_dir, "pending_reviews").select(
        *REVISION, *model.feature_names
    )
    is_valid = has_valid_features(reviews_df, model.feature_names)
    return reviews_df.filter(is_valid if complete else ~is_valid).dropDuplicates(
        REVISION
    )
