"""Train a random forest per group, such as a claim form, and compare it with a pooled forest trained on all groups."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, expr, isnull, lit, when

from spinney.functions.columns import column
from spinney.operators import inspection, metrics, scoring
from spinney.operators.examples import prepare_examples
from spinney.operators.features import ColumnRoles
from spinney.operators.frames import union_all
from spinney.operators.many_forests import (
    MAX_BROADCAST_ROWS,
    grow_forests,
    score_by_own_forest,
)
from spinney.operators.splits import ROW_KEY, SIDES
from spinney.operators.training import ForestParams
from spinney.plans.audit_forest import DEFAULT_FOREST
from spinney.plans.preparation import AUDIT_SEED, TICKET
from spinney.plans.results import write_tables
from spinney.sources.model_store import (
    forest_summaries,
    load_ensemble,
    read_model_tables,
    save_model_tables,
)
from spinney.sources.tables import AUDIT_ROLES, read_keyed_table
from spinney.storage import (
    broadcast_if_small,
    resolve_output_folder,
    require_unused_output,
    stage,
)

POOLED = "pooled"

_NAME = "_model_name"
_POOLED_SCORE = "_pooled_score"


def forests_by_group(
    df: DataFrame,
    roles: ColumnRoles,
    group_col: str,
    output: str | None = None,
    *,
    seed: int = AUDIT_SEED,
    params: ForestParams = DEFAULT_FOREST,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Train a pooled forest and one forest per group on about 70% of the valid rows, and score the rest with both.

    Returns the ``keep`` columns, ``group_col``, ``label`` and ``split`` for every valid row, plus
    ``pooled_probability`` and ``own_probability`` for test rows. A forest is trained for each non-null group whose
    training rows contain both classes. The returned table is written to ``output`` as ``result``, along with:

    * ``models``: the two model tables, with forests named ``pooled`` and ``<group_col>=<value>``;
    * ``groups``: each group's row counts and, if its test rows contain both classes, pooled and per-group ROC AUC;
    * ``groups_without_forest``: the skipped groups, each with a ``reason``;
    * ``feature_importances`` and ``trees`` for all forests, and the invalid rows in ``unusable_rows``.
    """
    spark = df.sparkSession
    require_unused_output(spark, output)
    output_dir = resolve_output_folder(spark, output, "group_forests")
    passthrough_cols = list(dict.fromkeys([*keep, group_col]))
    examples = prepare_examples(df, roles, passthrough_cols).split(seed)
    # Materialize once: key generation, validation and splitting cost more than most downstream steps.
    required_cols = dict.fromkeys(
        [*passthrough_cols, *examples.features, ROW_KEY, "label", "split"]
    )
    examples = replace(
        examples, rows=stage(examples.rows.select(*map(column, required_cols)))
    )
    model_name = concat(lit(f"{group_col}="), column(group_col).cast("string")).alias(
        _NAME
    )
    sizes_df = stage(
        _group_sizes(
            examples.rows.select(model_name, column(group_col), "split", "label"),
            group_col,
        )
    )

    trainable_groups_df = broadcast_if_small(
        sizes_df.filter("reason IS NULL").select(_NAME), MAX_BROADCAST_ROWS
    )
    group_train_df = examples.train.select("*", model_name).join(
        trainable_groups_df, _NAME, "left_semi"
    )
    train_df = group_train_df.unionByName(examples.train.withColumn(_NAME, lit(POOLED)))
    forests_df = grow_forests(
        train_df, col(_NAME), examples.features, params, seed=seed
    )
    save_model_tables(
        forest_summaries(forests_df, examples.features, roles.classes),
        forests_df,
        f"{output_dir}/models",
    )
    models_df, nodes_df = read_model_tables(spark, f"{output_dir}/models")

    # Score with the pooled forest first, so per-group scoring does not have to return the feature columns.
    test_df = examples.test.withColumn("probability", lit(None).cast("double"))
    if not models_df.isEmpty():
        test_df = scoring.score(
            load_ensemble(spark, f"{output_dir}/models", POOLED), test_df
        )
    output_cols = [*map(column, passthrough_cols), "label", "split"]
    test_df = test_df.withColumn(_POOLED_SCORE, col("probability"))
    test_df = score_by_own_forest(
        test_df,
        model_name,
        examples.features,
        nodes_df,
        [*passthrough_cols, "label", "split", _POOLED_SCORE],
    )
    score_cols = col(_POOLED_SCORE).alias("pooled_probability"), col(
        "probability"
    ).alias("own_probability")
    test_df = stage(test_df.select(*output_cols, *score_cols))
    groups_df = sizes_df.join(
        _group_auc_metrics(test_df.select("*", model_name)), _NAME, "left"
    )
    tables = {
        "result": union_all([examples.train.select(*output_cols), test_df]),
        "groups": groups_df.withColumn(
            "model_name", when(isnull("reason"), col(_NAME))
        ).drop(_NAME, "reason"),
        "groups_without_forest": sizes_df.filter("reason IS NOT NULL").drop(_NAME),
        "feature_importances": inspection.stored_importances(models_df, nodes_df),
        "trees": inspection.describe_stored_trees(models_df, nodes_df),
        "unusable_rows": examples.unusable,
    }
    return write_tables(output_dir, tables)["result"]


def qa_forest_per_form_job(
    spark: SparkSession,
    data_dir: str,
    seed: int = AUDIT_SEED,
    output: str | None = None,
) -> DataFrame:
    """Run :func:`forests_by_group` on the audits by claim form to identify forms that benefit from a separate model."""
    audits_df = read_keyed_table(spark, data_dir, "claim_audits")
    result_df = forests_by_group(
        audits_df, AUDIT_ROLES, "id_claim_schema", output, seed=seed, keep=[TICKET]
    )
    return result_df.withColumnRenamed("own_probability", "form_probability")


def _group_sizes(rows: DataFrame, group_col: str) -> DataFrame:
    count_exprs = []
    for split in SIDES:
        in_split = col("split") == split
        count_exprs.append(count_if(in_split).alias(f"n_{split}"))
        count_exprs.append(
            count_if(in_split & (col("label") == 1)).alias(f"n_{split}_positive")
        )
    skip_reason = (
        when(isnull(_NAME), "no_group")
        .when(col("n_train") == 0, "no_training_rows")
        .when(col("n_train_positive").isin(0, col("n_train")), "one_class")
    )
    return (
        rows.groupBy(_NAME, column(group_col))
        .agg(*count_exprs)
        .withColumn("reason", skip_reason)
    )


def _group_auc_metrics(scored_df: DataFrame) -> DataFrame:
    unpivot_expr = "stack(2, 'pooled', pooled_probability, 'own', own_probability) AS (forest, score)"
    auc_df = metrics.area_under_roc(
        scored_df.selectExpr(_NAME, "label", unpivot_expr), by=[_NAME, "forest"]
    )
    auc_exprs = [
        expr(f"max(IF(forest = '{forest}', auroc, NULL)) AS {forest}_auroc")
        for forest in ("pooled", "own")
    ]
    return (
        auc_df.filter("n_positive > 0 AND n_negative > 0")
        .groupBy(_NAME)
        .agg(*auc_exprs)
    )
