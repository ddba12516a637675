"""Model persistence in two tables: ``ensembles`` (one row per model) and ``ensemble_nodes``.

The ``thresholds`` and ``positive_class`` columns are optional and default to no thresholds and class 1.
Retrained models are stored in numbered version folders, each containing both tables.
"""

import re
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spinney.operators.ensembles import FOREST, Ensemble
from spinney.operators.frames import concurrently, create_local_df
from spinney.storage import is_committed, list_folder, write_table

_MODELS = "ensembles.parquet"
_NODES = "ensemble_nodes.parquet"
_MODEL_SCHEMA = (
    "model_name string, kind string, feature_names array<string>, class_labels array<string>, "
    "thresholds array<double>, positive_class int"
)
_NODE_SCHEMA = (
    "model_name string, tree_no int, node_no int, tree_weight double, feature_no int, threshold double, "
    "left_no int, right_no int, n_rows bigint, node_value double, gain double"
)


def read_model_tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read the model table and the node table."""
    models = spark.read.schema(_MODEL_SCHEMA).parquet(f"{folder}/{_MODELS}")
    return models, spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/{_NODES}")


def load_ensemble(spark: SparkSession, folder: str, name: str) -> Ensemble:
    """Load a saved model by name. Its nodes are loaded lazily."""
    models, nodes = (
        table.filter(col("model_name") == name)
        for table in read_model_tables(spark, folder)
    )
    metadata = models.first()
    if metadata is None:
        raise LookupError(f"there is no model named {name!r} in {folder}")
    trees = nodes.drop("model_name")
    model = Ensemble.from_nodes(
        metadata.kind,
        metadata.feature_names,
        metadata.class_labels,
        trees,
        metadata.thresholds,
    )
    return (
        model
        if metadata.positive_class is None
        else replace(model, positive_class=metadata.positive_class)
    )


def load_ensembles(
    spark: SparkSession, folder: str, names: Sequence[str]
) -> dict[str, Ensemble]:
    """Load several saved models concurrently and return them keyed by name."""
    return dict(
        zip(
            names,
            concurrently(spark, lambda name: load_ensemble(spark, folder, name), names),
            strict=True,
        )
    )


def to_model_tables(model: Ensemble, name: str) -> tuple[DataFrame, DataFrame]:
    """Convert a model to rows for the model and node tables."""
    row = (
        name,
        model.kind,
        model.feature_names,
        model.class_labels,
        model.thresholds,
        model.positive_class,
    )
    summary = create_local_df(model.nodes.sparkSession, [row], _MODEL_SCHEMA)
    return summary, model.nodes.select(lit(name).alias("model_name"), "*")


def forest_summaries(
    nodes: DataFrame, features: Sequence[str], class_labels: Sequence[object]
) -> DataFrame:
    """Build the model table from a node table whose forests all use the same ``features``."""
    return nodes.filter("tree_no = 0 AND node_no = 0").select(
        "model_name",
        lit(FOREST).alias("kind"),
        lit(list(features)).alias("feature_names"),
        lit(list(map(str, class_labels))).alias("class_labels"),
    )


def save_ensemble(model: Ensemble, folder: str, name: str) -> None:
    """Write a model to new tables in ``folder``."""
    save_model_tables(*to_model_tables(model, name), folder)


def save_model_tables(models: DataFrame, nodes: DataFrame, folder: str) -> None:
    """Write models to new tables in ``folder``. Nodes are written first, so every listed model is complete."""
    write_table(nodes, f"{folder}/{_NODES}")
    write_table(models, f"{folder}/{_MODELS}")


def next_version(spark: SparkSession, home: str) -> str:
    """Return the next version's folder under ``home``. Saving a model there publishes it; nothing is overwritten."""
    return f"{home}/version-{max(_list_versions(spark, home), default=0) + 1:06d}"


def current_version(spark: SparkSession, home: str) -> str | None:
    """Return the latest committed version's folder, or ``None``. Versions from interrupted runs are skipped."""
    folders = (
        f"{home}/{name}"
        for _, name in sorted(_list_versions(spark, home).items(), reverse=True)
    )
    return next(
        (folder for folder in folders if is_committed(spark, f"{folder}/{_MODELS}")),
        None,
    )


def _list_versions(spark: SparkSession, home: str) -> dict[int, str]:
    matches = (
        re.fullmatch("version-([0-9]+)", name) for name in list_folder(spark, home)
    )
    return {int(match[1]): match[0] for match in matches if match}
