"""Score DataFrames with trained models.

Results are plain columns rather than vectors. A row with a null, NaN or infinite feature is kept
with null outputs, so an invalid row neither fails the job nor receives a misleading score.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    element_at,
    lit,
    posexplode,
    struct,
    when,
)

from spinney.functions.columns import column, with_codegen_barrier
from spinney.functions.rates import margin_to_probability
from spinney.operators.ensembles import (
    FOREST,
    Ensemble,
    get_classifier,
    get_input_features,
)
from spinney.operators.features import validate_features, has_valid_features
from spinney.operators.labels import decode_label
from spinney.operators.tree_sums import sum_over_trees

# Round scores before ranking so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 9


def score(model: Ensemble | PipelineModel, df: DataFrame) -> DataFrame:
    """Append the positive-class ``probability``, the ``prediction`` (1 if positive) and the raw scores.

    A forest's raw scores are ``raw_0`` and ``raw_1``, the leaf class probabilities summed over all
    trees. A boosted model's raw score is ``margin``. Class thresholds, if set, shift the decision
    boundary. Models with class labels also add ``predicted_label``.
    """
    if isinstance(model, PipelineModel):
        return _score_pipeline(model, df)
    probability = col("probability")
    if model.kind == FOREST:
        raw = col("raw_1")
        scored = sum_over_trees(df, model, {"raw_1": leaf_output(model)})
        scored = scored.withColumns(
            {"raw_0": model.n_trees - raw, "probability": raw / model.n_trees}
        )
        decision_value = probability - 0.5
    else:
        scored = sum_over_trees(df, model, {"margin": leaf_output(model)})
        scored = scored.withColumn("probability", margin_to_probability(col("margin")))
        decision_value = col("margin")
    if model.thresholds:
        decision_value = probability - model.thresholds[model.positive_class] / sum(
            model.thresholds
        )

    # As in Spark ML, ties resolve to the model's internal class index 0.
    is_positive = decision_value > 0 if model.positive_class else decision_value >= 0
    labels = (
        model.class_labels
        if model.positive_class
        else (*model.class_labels, None)[1::-1]
    )
    return decode_label(
        scored.withColumn("prediction", is_positive.cast("int")), "prediction", labels
    )


def score_vectors(
    pipeline: PipelineModel, assembled_df: DataFrame, is_valid: Column
) -> DataFrame:
    """Score already assembled ``features`` as in :func:`score`, with null outputs where ``is_valid`` is false."""
    return _format_predictions(
        pipeline, get_classifier(pipeline).transform(assembled_df), is_valid
    )


def with_rounded_score(model: Ensemble, df: DataFrame, out: str = "score") -> DataFrame:
    """Append only a forest's probability or a boosted model's margin, rounded for stable ranking."""
    score_col = col(out) / model.n_trees if model.kind == FOREST else col(out)
    return sum_over_trees(df, model, {out: leaf_output(model)}).withColumn(
        out, F.round(score_col, SCORE_DECIMALS)
    )


def apply_models(
    df: DataFrame,
    models: Mapping[str, Ensemble],
    score_fn: Callable[[Ensemble, DataFrame], DataFrame],
    output_cols: Sequence[str],
) -> DataFrame:
    """Apply several models in one scan, collecting each ``model_name`` and its ``output_cols`` in ``by_model``."""
    temp_cols = [f"_model{i}" for i in range(len(models))]
    for temp_col, (name, model) in zip(temp_cols, models.items(), strict=True):
        output_struct = struct(lit(name).alias("model_name"), *output_cols).alias(
            temp_col
        )
        df = score_fn(model, df).select(*map(column, df.columns), output_struct)
    return df.withColumn("by_model", array(*temp_cols)).drop(*temp_cols)


def score_by_vote(forest: Ensemble, df: DataFrame) -> DataFrame:
    """Append ``votes``, the number of trees predicting class 1, and the majority vote as ``prediction``.

    Ties resolve to 0. This can differ from the soft voting in :func:`score`, where confident trees count for more.
    """
    if forest.kind != FOREST:
        raise ValueError("only the trees of a forest vote")
    votes_df = sum_over_trees(df, forest, {"votes": leaf_vote()})
    return votes_df.withColumns(
        {
            "votes": col("votes").cast("int"),
            "prediction": (2 * col("votes") > forest.n_trees).cast("int"),
        }
    )


def score_by_tree_count(
    model: Ensemble, df: DataFrame, tree_counts: Sequence[int]
) -> DataFrame:
    """Return one row per input row and ``num_trees``, with the ``score`` from trees indexed below ``num_trees``.

    The score is a forest's probability or a boosted model's margin. Each tree is traversed once.
    """
    cutoffs = sorted(set(tree_counts))
    actual_counts = [
        sum(tree_no < cutoff for tree_no in model.tree_sizes) for cutoff in cutoffs
    ]
    divisors = [
        max(n_trees, 1) if model.kind == FOREST else 1 for n_trees in actual_counts
    ]
    cumulative_sums = aggregate(
        "_parts",
        array(lit(0.0)),
        lambda acc, x: array_append(acc, element_at(acc, -1) + x),
    )
    index = col("_at")
    return (
        sum_over_trees(df, model, {"_parts": leaf_output(model)}, cutoffs)
        .withColumn("_parts", F.slice(cumulative_sums, 2, len(cutoffs)))
        .select("*", posexplode("_parts").alias("_at", "_total"))
        .withColumns(
            {
                "num_trees": lit(cutoffs)[index],
                "score": col("_total") / lit(divisors)[index],
            }
        )
        .drop("_parts", "_at", "_total")
    )


def leaf_output(model: Ensemble) -> Column:
    """Return a leaf's contribution to the model's raw score, as an expression over the node table."""
    value = col("node_value")
    if model.kind == FOREST:
        return value if model.positive_class else 1 - value
    return col("tree_weight") * (value if model.positive_class else -value)


def leaf_vote() -> Column:
    """Return whether a forest's leaf predicts class 1, as an expression over the node table."""
    return col("node_value") > 0.5


def project_predictions(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Select ``cols``, converting Spark ML vectors to arrays for compatibility with other readers."""
    vector_cols = {
        field.name for field in df.schema if isinstance(field.dataType, VectorUDT)
    }
    return df.select(
        *[
            (
                vector_to_array(column(name)).alias(name)
                if name in vector_cols
                else column(name)
            )
            for name in cols
        ]
    )


def _score_pipeline(pipeline: PipelineModel, df: DataFrame) -> DataFrame:
    features = get_input_features(pipeline)
    validate_features(df, features)
    return _format_predictions(
        pipeline, pipeline.transform(df), has_valid_features(df, features)
    )


def _format_predictions(
    pipeline: PipelineModel, scored: DataFrame, is_valid: Column
) -> DataFrame:
    raw = vector_to_array(col("rawPrediction"))
    if isinstance(get_classifier(pipeline), RandomForestClassificationModel):
        output_cols = {"raw_0": raw[0], "raw_1": raw[1]}
    else:
        output_cols = {"margin": raw[1]}
    output_cols |= {
        "probability": vector_to_array(col("probability"))[1],
        "prediction": col("prediction").cast("int"),
    }
    if "predicted_label" in scored.columns:
        output_cols["predicted_label"] = col("predicted_label")
    masked_cols = {
        name: with_codegen_barrier(when(is_valid, value))
        for name, value in output_cols.items()
    }
    return scored.withColumns(masked_cols).drop("rawPrediction")
