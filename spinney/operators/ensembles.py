"""Represent a tree ensemble as a DataFrame with one row per node.

This representation lets a model be queried, truncated, merged and scored without Spark ML.
A row is routed to ``left_no`` if feature ``feature_no`` is at most ``threshold``, otherwise to
``right_no``. All three indexes are -1 for leaves. ``node_value`` is the class 1 fraction in a
random forest, and the tree's output in a gradient-boosted model.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, get, lit, regexp_extract, when
from pyspark.sql.types import DoubleType, StructField, StructType

from spinney.functions.columns import safe_divide, unquote_identifier
from spinney.operators.frames import union_all
from spinney.storage import scratch_path

FOREST, BOOSTED = "forest", "boosted"

# Subset of Spark ML's saved-model schema needed to build the node table.
_SAVED_NODE_SCHEMA = """
    treeID int,
    nodeData struct<id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""


@dataclass(frozen=True)
class Ensemble:
    """A random forest or gradient-boosted model.

    ``tree_sizes`` maps each tree index, in ascending order, to its node count. Scores refer to
    ``positive_class``, which is 0 if the trees were fitted on label indexes and the positive label
    was the majority class. ``thresholds`` has one entry per class, as in Spark ML.
    """

    kind: str
    feature_names: tuple[str, ...]
    class_labels: tuple[str, ...]
    nodes: DataFrame
    tree_sizes: dict[int, int]
    thresholds: tuple[float, ...] | None = None
    positive_class: int = 1

    @classmethod
    def from_nodes(
        cls,
        kind: str,
        feature_names: Sequence[str],
        class_labels: Sequence[object],
        nodes: DataFrame,
        thresholds: Sequence[float] | None = None,
    ) -> "Ensemble":
        """Build an ensemble from a node table, computing the tree sizes that determine the scoring strategy."""
        if kind not in (FOREST, BOOSTED):
            raise ValueError(f"a model is a {FOREST} or {BOOSTED}, not {kind!r}")
        tree_sizes = dict(sorted(nodes.groupBy("tree_no").count().collect()))
        if not tree_sizes:
            raise ValueError("the model has no trees")
        class_thresholds = tuple(thresholds) if thresholds else None
        return cls(
            kind,
            tuple(feature_names),
            tuple(map(str, class_labels)),
            nodes,
            tree_sizes,
            class_thresholds,
        )

    @property
    def n_trees(self) -> int:
        """The number of trees."""
        return len(self.tree_sizes)

    @property
    def n_nodes(self) -> int:
        """The total number of nodes across all trees."""
        return sum(self.tree_sizes.values())


def get_classifier(
    pipeline: PipelineModel,
) -> RandomForestClassificationModel | GBTClassificationModel:
    """Return the tree classifier stage of a fitted pipeline."""
    return _get_single_stage(
        pipeline, (RandomForestClassificationModel, GBTClassificationModel)
    )


def get_input_features(pipeline: PipelineModel) -> list[str]:
    """Return the input feature columns of a fitted pipeline, in order."""
    return [
        unquote_identifier(name)
        for name in _get_single_stage(pipeline, (VectorAssembler,)).getInputCols()
    ]


@dataclass(frozen=True)
class SavedTrees:
    """The output ``folder`` of :func:`save_trees` and the metadata needed to load the model."""

    folder: str
    kind: str
    feature_names: list[str]
    tree_weights: list[float]
    thresholds: list[float] | None

    def read(
        self, spark: SparkSession, class_labels: Sequence[object] = (0, 1)
    ) -> Ensemble:
        """Load the trees of all models saved in the folder as a single ensemble."""
        if self.kind == FOREST:
            negatives = get("impurityStats", 0)
            positives = get("impurityStats", 1)
            tree_weight = lit(1.0)
            node_value = safe_divide(positives, negatives + positives, 0.0)
        else:
            tree_weight = lit(self.tree_weights)[col("tree_no")]
            node_value = col("prediction")
        tree_offset = regexp_extract(
            "_metadata.file_path", r"/(\d+)/data/[^/]*$", 1
        ).cast("int")
        saved_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(
            f"{self.folder}/*/data"
        )
        is_split = col("leftChild") >= 0
        nodes_df = saved_df.select(
            (tree_offset + col("treeID")).alias("tree_no"), "nodeData.*"
        ).select(
            "tree_no",
            col("id").alias("node_no"),
            tree_weight.alias("tree_weight"),
            col("split.featureIndex").alias("feature_no"),
            when(is_split, col("split.leftCategoriesOrThreshold")[0])
            .otherwise(0.0)
            .alias("threshold"),
            col("leftChild").alias("left_no"),
            col("rightChild").alias("right_no"),
            col("rawCount").alias("n_rows"),
            node_value.alias("node_value"),
            when(is_split, col("gain")).otherwise(0.0).alias("gain"),
        )
        return Ensemble.from_nodes(
            self.kind, self.feature_names, class_labels, nodes_df, self.thresholds
        )


def save_trees(
    spark: SparkSession, pipeline: PipelineModel, folder: str, tree_offset: int = 0
) -> SavedTrees:
    """Save a fitted pipeline's trees, numbered from ``tree_offset``. Batches of the same forest share a folder."""
    classifier = get_classifier(pipeline)
    classifier.write().session(spark).save(f"{folder}/{tree_offset}")
    thresholds = classifier.getThresholds() if classifier.isSet("thresholds") else None
    if isinstance(classifier, RandomForestClassificationModel):
        return SavedTrees(folder, FOREST, get_input_features(pipeline), [], thresholds)
    return SavedTrees(
        folder,
        BOOSTED,
        get_input_features(pipeline),
        list(classifier.treeWeights),
        thresholds,
    )


def export_ensemble(
    spark: SparkSession,
    pipeline: PipelineModel,
    class_labels: Sequence[object] = (0, 1),
) -> Ensemble:
    """Export a fitted pipeline's trees and class thresholds. Saves the model first, as PySpark has no node API."""
    return save_trees(spark, pipeline, scratch_path(spark, "model")).read(
        spark, class_labels
    )


def merge_forests(forests: Sequence[Ensemble]) -> Ensemble:
    """Merge forests trained on the same features. Each forest must number its trees from 0."""
    offsets = list(accumulate((forest.n_trees for forest in forests[:-1]), initial=0))
    parts = list(zip(offsets, forests, strict=True))
    return replace(
        forests[0],
        nodes=union_all(
            forest.nodes.withColumn("tree_no", col("tree_no") + offset)
            for offset, forest in parts
        ),
        tree_sizes={
            offset + tree: size
            for offset, forest in parts
            for tree, size in forest.tree_sizes.items()
        },
    )


def with_truncated_scores(forest: Ensemble, depths: dict[str, int]) -> Ensemble:
    """Add a node column per entry in ``depths``, holding each leaf's score with the tree truncated at that depth.

    Trees are built top-down and a split never depends on its descendants, so truncating a deep
    forest is equivalent to training a shallow one. Like Spark ML, truncation also prunes subtrees
    whose leaves all predict the same class. Trees are processed one at a time.
    """
    names = list(depths)
    max_depths = np.array(list(depths.values()))

    def add_truncated_scores(tree: pa.Table) -> pa.Table:
        tree = tree.sort_by("node_no")
        node_no = tree["node_no"].to_numpy()
        probs = tree["node_value"].to_numpy()
        is_split = tree["left_no"].to_numpy() >= 0
        left, right = (
            np.searchsorted(node_no, tree[side].to_numpy())
            for side in ("left_no", "right_no")
        )

        splits_by_level, frontier = [], np.array([0])
        while len(splits := frontier[is_split[frontier]]):
            splits_by_level.append(splits)
            frontier = np.concatenate([left[splits], right[splits]])

        # Minimum depth at which each node's subtree predicts both classes.
        mixed_at = np.full(len(probs), np.inf)
        for depth, splits in reversed(list(enumerate(splits_by_level, start=1))):
            disagree = (probs[left[splits]] > 0.5) != (probs[right[splits]] > 0.5)
            mixed_at[splits] = np.where(
                disagree,
                depth,
                np.minimum(mixed_at[left[splits]], mixed_at[right[splits]]),
            )

        is_pruned = mixed_at[:, None] > max_depths
        scores = np.repeat(probs[:, None], len(max_depths), axis=1)
        for splits in splits_by_level:
            for children in (left[splits], right[splits]):
                scores[children] = np.where(
                    is_pruned[splits], scores[splits], scores[children]
                )
                is_pruned[children] |= is_pruned[splits]
        for idx, name in enumerate(names):
            tree = tree.append_column(name, pa.array(scores[:, idx]))
        return tree

    schema = StructType(
        [*forest.nodes.schema, *(StructField(name, DoubleType()) for name in names)]
    )
    return replace(
        forest,
        nodes=forest.nodes.groupBy("tree_no").applyInArrow(
            add_truncated_scores, schema
        ),
    )


def _get_single_stage(
    pipeline: PipelineModel, stage_types: tuple[type, ...]
) -> Transformer:
    matches = [stage for stage in pipeline.stages if isinstance(stage, stage_types)]
    if len(matches) != 1:
        raise ValueError(
            f"expected one {' or '.join(cls.__name__ for cls in stage_types)}, found {len(matches)}"
        )
    return matches[0]
