"""Column expressions that compute rates, AUC and probabilities from counts and margins."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, greatest, lit, log1p, when

from spinney.functions.columns import safe_divide


def f_beta(tp: Column, fp: Column, positives: Column, beta: float) -> Column:
    """Compute the F-beta score, weighting recall ``beta`` times as much as precision; 0 with no true positives."""
    if not beta > 0:
        raise ValueError(f"beta must be positive, not {beta}")
    beta_squared = float(beta) ** 2
    return safe_divide((1 + beta_squared) * tp, beta_squared * positives + tp + fp, 0.0)


def auroc_from_pairs(
    concordant_pairs: Column, positives: Column, negatives: Column
) -> Column:
    """Compute AUROC from the number of positive-negative pairs in which the positive row scores higher.

    Single-class input matches Spark's evaluator: 0 if there are no positives, otherwise 1.
    """
    total_pairs = positives.cast("double") * negatives
    return (
        when(positives == 0, 0.0)
        .when(negatives == 0, 1.0)
        .otherwise(concordant_pairs / total_pairs)
    )


def margin_to_probability(margin: Column) -> Column:
    """Convert the margin of boosted trees with logistic loss to the probability of class 1."""
    return 1 / (1 + exp(-2 * margin))


def logistic_loss(label: Column, margin: Column) -> Column:
    """Compute ``ln(1 + exp(-2 y margin))`` for ``y = 2 label - 1``, in a form that cannot overflow."""
    exponent = -2 * (2 * label - 1) * margin
    return greatest(exponent, lit(0.0)) + log1p(exp(-F.abs(exponent)))
