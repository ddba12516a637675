"""Train and apply one random forest per group, using a few Spark jobs shared by all groups.

Spark ML fits one model at a time, so 300 groups would need 300 fits and as many scans, while fitting
each group in a single task does not scale to large groups. Here each scan adds one level to every tree
of every forest. Tasks build histograms by node, feature and bin; an aggregation merges them; and a
window finds each node's best split. Large groups are split into buckets that are processed in
parallel, and neither rows nor nodes are collected to the driver.

Bootstrap samples are derived from row key hashes, so the same rows produce the same forests on any
cluster. Unlike in Spark ML, each row's out-of-bag trees can also be identified after training.
"""

import math
from collections.abc import Callable, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    least,
    lit,
    log2,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from spinney.functions.columns import column, safe_divide
from spinney.operators import histograms
from spinney.operators.features import (
    validate_features,
    feature_array,
    has_valid_features,
)
from spinney.operators.frames import create_local_df, union_all
from spinney.operators.splits import ROW_KEY
from spinney.operators.training import ForestParams
from spinney.operators.tree_arrays import LAYOUT, TreeArrays
from spinney.shipping import ship_package
from spinney.storage import broadcast_if_small, stage

# As in Spark ML, a model's candidate split thresholds come from a sample of about this many of its rows.
THRESHOLD_SAMPLE_ROWS = 10_000

# Approximate number of feature values and bootstrap counts per bucket, which bounds task memory.
VALUES_PER_BUCKET = 1 << 21

MAX_BINS = 256
MAX_BROADCAST_ROWS = 500_000

_MAX_DRAWS = 12
_NODE_KEYS = ["model_name", "tree_no", "node_no"]
_SPLITS_SCHEMA = (
    "model_name string, tree_no long, node_no long, gain double, feature_no long, bin long, "
    "n_left long, left_value double, n_right long, right_value double"
)


def bootstrap_draws(params: ForestParams, seed: int) -> Column:
    """Return a row's bootstrap count for each tree, as independent Poisson draws derived from its ``ROW_KEY``."""

    def sample_poisson(uniform_hash: Column) -> Column:
        counts = [
            when(uniform_hash <= limit, count)
            for count, limit in enumerate(_poisson_limits(params))
        ]
        return coalesce(*counts, lit(_MAX_DRAWS)).cast("tinyint")

    row_hashes = array_repeat(_row_hash(seed), params.num_trees)
    return transform(
        transform(row_hashes, lambda row_hash, tree_no: xxhash64(row_hash, tree_no)),
        sample_poisson,
    )


def grow_forests(
    df: DataFrame,
    model_name: Column,
    features: Sequence[str],
    params: ForestParams,
    *,
    seed: int,
    sample_rows: int = THRESHOLD_SAMPLE_ROWS,
) -> DataFrame:
    """Train a separate forest for each ``model_name`` and return the nodes in the ``ensemble_nodes`` schema.

    ``df`` must have a ``ROW_KEY``, a 0/1 ``label`` and finite features; rows with a null model name are dropped.
    All rows are used at every level; only the candidate thresholds come from a sample of about ``sample_rows``.
    A node's ``n_rows`` is weighted by the bootstrap counts. If a tree's bootstrap sample is empty, as can
    happen in a tiny group, the tree is a single leaf with the group's positive rate.
    """
    params.check()
    validate_features(df, features)
    if params.max_bins > MAX_BINS:
        raise ValueError(f"max_bins must be at most {MAX_BINS}")
    ship_package(df.sparkSession)
    # Shuffle just one hash per row; each bucket derives the ``bootstrap_draws`` for all trees from it.
    payload_cols = feature_array(features).alias("values"), xxhash64(
        _row_hash(seed)
    ).alias("draw_seed")
    rows = df.select(
        model_name.alias("model_name"), ROW_KEY, "label", *payload_cols
    ).filter("model_name IS NOT NULL")
    poisson_limits = _poisson_limits(params)
    group_sizes = broadcast_if_small(
        rows.groupBy("model_name").agg(F.count("*").alias("size")), MAX_BROADCAST_ROWS
    )

    def compute_thresholds(sample: pa.Table) -> pa.Table:
        return histograms.choose_thresholds(sample, params.max_bins)

    def bin_bucket(bucket: pa.Table, model_thresholds: pa.Table) -> pa.Table:
        return histograms.bin_batch(
            bucket, model_thresholds, params.num_trees, poisson_limits
        )

    is_sampled = (
        pmod(xxhash64(lit(f"thresholds:{seed}"), ROW_KEY), col("size")) < sample_rows
    )
    samples = (
        rows.join(group_sizes, "model_name")
        .filter(is_sampled)
        .select("model_name", "values")
        .groupBy("model_name")
    )
    thresholds = stage(
        samples.applyInArrow(compute_thresholds, histograms.THRESHOLDS_SCHEMA)
    )
    bucket_size = VALUES_PER_BUCKET // (len(features) + params.num_trees) + 1
    buckets = stage(
        _apply_in_buckets(
            rows,
            thresholds,
            group_sizes,
            bucket_size,
            bin_bucket,
            histograms.BINNED_BATCH_SCHEMA,
        )
    )

    splits = create_local_df(df.sparkSession, [], _SPLITS_SCHEMA)
    n_splits = 0
    for depth in range(params.max_depth):
        sorted_splits = sort_array(
            collect_list(struct("tree_no", "node_no", "feature_no", "bin"))
        )
        prior_splits = splits.groupBy("model_name").agg(sorted_splits.alias("splits"))
        prior_splits = (
            broadcast(prior_splits)
            if n_splits <= MAX_BROADCAST_ROWS
            else prior_splits.hint("merge")
        )
        builder = histograms.LevelHistogramBuilder(
            depth, params.features_per_split(len(features)), params.max_bins, seed
        )
        counts = (
            buckets.join(prior_splits, "model_name") if depth else buckets
        ).mapInArrow(builder.count, histograms.COUNTS_SCHEMA)
        level_splits = stage(_find_best_splits(counts, params))
        if not (n_new_splits := level_splits.count()):
            break
        splits = splits.unionByName(level_splits)
        n_splits = n_splits + n_new_splits
    return stage(_build_node_table(_aggregate_root_stats(buckets), splits, thresholds))


def score_by_own_forest(
    df: DataFrame,
    model_name: Column,
    features: Sequence[str],
    nodes: DataFrame,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Append ``probability`` by scoring each row with the forest in ``nodes`` that matches its model name.

    ``df`` must have a ``ROW_KEY``. The probability is null if no forest matches or a feature is invalid.
    List the columns to ``keep`` to avoid shuffling the others and serializing them to Python.
    """
    validate_features(df, features)
    ship_package(df.sparkSession)
    model_key = when(has_valid_features(df, features), model_name).alias("model_name")
    row_struct = struct("*") if keep is None else struct(*map(column, keep))
    rows = df.select(
        model_key,
        ROW_KEY,
        feature_array(features).alias("values"),
        row_struct.alias("row"),
    )
    group_sizes = broadcast_if_small(
        rows.groupBy("model_name").agg(F.count("*").alias("size")), MAX_BROADCAST_ROWS
    )

    def score_bucket(bucket: pa.Table, forest: pa.Table) -> pa.Table:
        if not len(forest):
            return pa.table(
                {
                    "row": bucket["row"],
                    "probability": pa.nulls(len(bucket), pa.float64()),
                }
            )
        trees = TreeArrays.from_table(forest.select([*LAYOUT, "node_value"]))
        leaf_sums = np.zeros((1, len(bucket), 1))
        trees.add_leaves(
            histograms.as_matrix(bucket["values"]),
            np.zeros_like(trees.roots),
            leaf_sums,
        )
        return pa.table(
            {"row": bucket["row"], "probability": leaf_sums.ravel() / len(trees.roots)}
        )

    schema = StructType([rows.schema["row"]]).add("probability", "double")
    scored = _apply_in_buckets(
        rows,
        nodes,
        group_sizes,
        VALUES_PER_BUCKET // len(features) + 1,
        score_bucket,
        schema,
    )
    return scored.select(
        col("row").withField("probability", col("probability")).alias("row")
    ).select("row.*")


def _row_hash(seed: int) -> Column:
    return xxhash64(lit(f"bootstrap:{seed}"), ROW_KEY)


def _poisson_limits(params: ForestParams) -> list[int]:
    """Return the Poisson CDF as inclusive upper bounds on a signed 64-bit hash, one per draw count from 0."""
    rate = params.subsampling_rate
    cdf = accumulate(
        math.exp(-rate) * rate**count / math.factorial(count)
        for count in range(_MAX_DRAWS)
    )
    return [min(int(probability * 2**64), 2**64 - 1) - 2**63 for probability in cdf]


def _apply_in_buckets(
    rows: DataFrame,
    models: DataFrame,
    group_sizes: DataFrame,
    bucket_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
) -> DataFrame:
    """Hash each model's rows into buckets of about ``bucket_size`` and call ``func`` on each with its ``models`` rows."""

    def with_bucket(df: DataFrame, bucket_id: Column) -> DataFrame:
        join_condition = col("model_name").eqNullSafe(col("sized_name"))
        return (
            df.join(group_sizes.toDF("sized_name", "size"), join_condition)
            .withColumn("lot", bucket_id)
            .drop("sized_name", "size")
        )

    n_buckets = ceil(col("size") / bucket_size)
    bucketed_rows = with_bucket(rows, pmod(xxhash64(ROW_KEY), n_buckets)).drop(ROW_KEY)
    replicated_models = with_bucket(models, explode(sequence(lit(0), n_buckets - 1)))

    def apply_if_nonempty(bucket: pa.Table, model: pa.Table) -> pa.Table:
        return func(bucket, model) if len(bucket) else pa.table({})

    cogrouped = bucketed_rows.groupBy("model_name", "lot").cogroup(
        replicated_models.groupBy("model_name", "lot")
    )
    return cogrouped.applyInArrow(apply_if_nonempty, schema)


def _aggregate_root_stats(buckets: DataFrame) -> DataFrame:
    """Compute the root node's ``n_rows`` and ``node_value`` for each model and tree."""
    positive_rate = coalesce(
        safe_divide(F.sum("n_positive"), F.sum("n_rows")),
        F.sum("size_positive") / F.sum("size"),
    )
    return (
        buckets.mapInArrow(histograms.count_roots, histograms.ROOT_COUNTS_SCHEMA)
        .groupBy("model_name", "tree_no")
        .agg(F.sum("n_rows").alias("n_rows"), positive_rate.alias("node_value"))
    )


def _impurity(p: Column, criterion: str) -> Column:
    if criterion == "gini":
        return 2 * p * (1 - p)
    return when(p.isin(0, 1), 0.0).otherwise(-p * log2(p) - (1 - p) * log2(1 - p))


def _find_best_splits(counts: DataFrame, params: ForestParams) -> DataFrame:
    """Find each node's highest-gain split (the feature and the left child's last bin), if any reduces impurity."""
    feature_window = Window.partitionBy(*_NODE_KEYS, "feature_no")
    n_rows, n_positive = (
        F.sum(name).over(feature_window) for name in ("n_rows", "n_positive")
    )
    n_left, n_left_positive = (
        F.sum(name).over(feature_window.orderBy("bin"))
        for name in ("n_rows", "n_positive")
    )
    split_stats = {
        "value": n_positive / n_rows,
        "n_left": n_left,
        "left_value": n_left_positive / n_left,
        "n_right": n_rows - n_left,
        "right_value": safe_divide(n_positive - n_left_positive, n_rows - n_left),
    }
    parent, left, right = (
        _impurity(col(name), params.impurity)
        for name in ("value", "left_value", "right_value")
    )
    gain = parent - (col("n_left") * left + col("n_right") * right) / (
        col("n_left") + col("n_right")
    )
    is_valid = (least("n_left", "n_right") >= params.min_instances) & (
        col("left_value") != col("right_value")
    )
    split = struct(
        "gain", "feature_no", "bin", "n_left", "left_value", "n_right", "right_value"
    )
    return (
        counts.groupBy(*_NODE_KEYS, "feature_no", "bin")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
        .repartition(*_NODE_KEYS)
        .withColumns(split_stats)
        .withColumn("gain", gain)
        .filter(is_valid & (col("gain") >= params.min_info_gain))
        .groupBy(*_NODE_KEYS)
        .agg(F.max(split).alias("split"))
        .select(*_NODE_KEYS, "split.*")
    )


def _build_node_table(
    roots: DataFrame, splits: DataFrame, thresholds: DataFrame
) -> DataFrame:
    """Build the node table, numbering the children of node ``n`` as ``2n + 1`` and ``2n + 2``."""
    stack_expr = "stack(2, 2 * node_no + 1, n_left, left_value, 2 * node_no + 2, n_right, right_value)"
    children = splits.selectExpr(
        "model_name", "tree_no", f"{stack_expr} AS (node_no, n_rows, node_value)"
    )
    feature_thresholds = thresholds.select(
        "model_name", posexplode("thresholds").alias("feature_no", "thresholds")
    )

    def mask_if_leaf(value: Column, name: str) -> Column:
        return when(col("gain").isNull(), -1).otherwise(value).cast("int").alias(name)

    return (
        union_all([roots.withColumn("node_no", lit(0)), children])
        .join(
            splits.join(feature_thresholds, ["model_name", "feature_no"]),
            _NODE_KEYS,
            "left",
        )
        .select(
            "model_name",
            col("tree_no").cast("int"),
            col("node_no").cast("int"),
            lit(1.0).alias("tree_weight"),
            mask_if_leaf(col("feature_no"), "feature_no"),
            coalesce(get("thresholds", col("bin").cast("int")), lit(0.0)).alias(
                "threshold"
            ),
            mask_if_leaf(2 * col("node_no") + 1, "left_no"),
            mask_if_leaf(2 * col("node_no") + 2, "right_no"),
            "n_rows",
            "node_value",
            coalesce("gain", lit(0.0)).alias("gain"),
        )
    )
