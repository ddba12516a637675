"""Traverse the trees of an :class:`Ensemble` and sum the leaf values for each row.

This is a projection: rows are neither shuffled nor exploded per tree. How the trees are
distributed to the executors depends on their measured size.

* Small models are inlined as nested ``IF`` expressions that Spark compiles.
* Larger models are written to shared storage, where tasks read them one shard at a time and traverse
  them with NumPy. This takes one pass over the rows and collects no nodes to the driver.

If Python workers cannot access shared storage, larger models are broadcast instead. Each pass covers a
group of trees, or a range of nodes from one very large tree with each row tracking its current node.
"""

from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    expr,
    floor,
    get,
    lit,
    when,
    zip_with,
)

from spinney.functions.columns import with_codegen_barrier, quote_identifier
from spinney.operators.ensembles import Ensemble
from spinney.operators.features import validate_features, has_valid_features
from spinney.operators.tree_arrays import (
    TreeArrays,
    TreeSource,
    select_node_values,
    per_row,
    write_shards,
)
from spinney.shipping import ship_package, tasks_can_read
from spinney.storage import checkpoint

MAX_INLINE_NODES = 8_000
MAX_INLINE_DEPTH = 30
MAX_BROADCAST_NODES = 4_000_000

_SUMS = "_tree_sums"
_PLACE = "_tree_place"


def sum_over_trees(
    rows: DataFrame,
    model: Ensemble,
    values: dict[str, Column],
    segment_ends: Sequence[int] | None = None,
) -> DataFrame:
    """Append one column per entry of ``values``, summed over the leaves that each row reaches.

    ``values`` are expressions over the model's node table. With ascending ``segment_ends``, each column
    is instead an array whose element ``k`` sums the trees numbered from ``segment_ends[k - 1]`` (inclusive)
    to ``segment_ends[k]`` (exclusive). Rows with a null, NaN or infinite feature get null.
    """
    validate_features(rows, model.feature_names)
    boundaries = (
        [max(model.tree_sizes) + 1] if segment_ends is None else list(segment_ends)
    )
    input_cols = {
        f"_x{i}": expr(f"cast({quote_identifier(name)} AS double)")
        for i, name in enumerate(model.feature_names)
    }
    is_valid = has_valid_features(rows, model.feature_names)

    sizes = {
        tree: size for tree, size in model.tree_sizes.items() if tree < boundaries[-1]
    }
    if not sizes:
        raise ValueError(f"the model has no tree numbered below {boundaries[-1]}")
    model, rows = replace(model, tree_sizes=sizes), rows.withColumns(input_cols)
    if _should_shard(model, len(values)):
        sums = _array_traversal_column(
            write_shards(model, values.values()),
            len(values),
            boundaries,
            list(input_cols),
        )
        rows = rows.withColumn(_SUMS, when(is_valid, sums))
    else:
        rows = _sum_in_passes(
            rows, model, values, boundaries, list(input_cols), is_valid
        )

    n_segments = len(boundaries)
    output_cols = {
        name: (
            F.col(_SUMS)[i]
            if segment_ends is None
            else F.slice(_SUMS, i * n_segments + 1, n_segments)
        )
        for i, name in enumerate(values)
    }
    return rows.withColumns(output_cols).drop(_SUMS, *input_cols)


def distribute_trees(model: Ensemble, values: Sequence[Column]) -> TreeSource:
    """Distribute the full model with per-node ``values``, for tasks that need more than the leaves reached."""
    spark = model.nodes.sparkSession
    ship_package(spark)
    if _should_shard(model, len(values)):
        return write_shards(model, values)
    if model.n_nodes > MAX_BROADCAST_NODES:
        raise ValueError(
            f"{model.n_nodes} nodes are too many to broadcast, and tasks cannot open the shared folder"
        )
    return partial(
        _read_broadcast_trees,
        spark.sparkContext.broadcast(_collect_tree_arrays(model.nodes, values)),
    )


def _should_shard(model: Ensemble, n_values: int) -> bool:
    return model.n_nodes * n_values > MAX_INLINE_NODES and tasks_can_read(
        model.nodes.sparkSession
    )


def _sum_in_passes(
    rows: DataFrame,
    model: Ensemble,
    values: dict[str, Column],
    boundaries: list[int],
    input_cols: list[str],
    is_valid: Column,
) -> DataFrame:
    """Append ``_SUMS`` using trees collected to the driver, at most ``MAX_BROADCAST_NODES`` values per pass."""
    spark, broadcasts = rows.sparkSession, []
    limit = max(1, MAX_BROADCAST_NODES // len(values))
    all_nodes = checkpoint(model.nodes) if model.n_nodes > limit else model.nodes
    for pass_no, (first_tree, last_tree) in enumerate(
        _plan_passes(model.tree_sizes, limit)
    ):
        if pass_no:
            rows = _finish_pass(rows, broadcasts)
        nodes = all_nodes.filter(F.col("tree_no").between(first_tree, last_tree))
        if model.tree_sizes[first_tree] > limit:
            initial_df = rows.withColumn(_PLACE, when(is_valid, array(lit(0.0))))
            rows = _traverse_in_chunks(initial_df, nodes, values, input_cols, limit)
            leaf_values = [get(_PLACE, 1 + i) for i in range(len(values))]
            segment = bisect_right(boundaries, first_tree)
            terms = [
                value if i == segment else lit(0.0)
                for value in leaf_values
                for i in range(len(boundaries))
            ]
            sums = when(is_valid, array(*terms))
        else:
            trees = _collect_tree_arrays(nodes, values.values())
            if (
                trees.values.size <= MAX_INLINE_NODES
                and trees.depths.max() <= MAX_INLINE_DEPTH
            ):
                sums = with_codegen_barrier(
                    when(is_valid, _inline_sum_column(trees, boundaries))
                )
            else:
                ship_package(spark)
                broadcasts.append(spark.sparkContext.broadcast(trees))
                sums = when(
                    is_valid,
                    _array_traversal_column(
                        partial(_read_broadcast_trees, broadcasts[-1]),
                        len(values),
                        boundaries,
                        input_cols,
                    ),
                )
        if pass_no:
            sums = zip_with(_SUMS, sums, lambda acc, x: acc + x)
        rows = rows.withColumn(_SUMS, sums).drop(_PLACE)
    return rows


def _plan_passes(sizes: dict[int, int], limit: int) -> Iterator[tuple[int, int]]:
    """Yield inclusive ranges of tree numbers, each covering at most ``limit`` nodes or a single tree."""
    first_tree, n_nodes = min(sizes), 0
    for tree, size in sizes.items():
        if n_nodes and n_nodes + size > limit:
            yield first_tree, tree - 1
            first_tree, n_nodes = tree, 0
        n_nodes += size
    yield first_tree, max(sizes)


def _finish_pass(rows: DataFrame, shared: list[Broadcast]) -> DataFrame:
    """Checkpoint the rows, then destroy the broadcast variables they no longer depend on."""
    rows = checkpoint(rows)
    while shared:
        shared.pop().destroy()
    return rows


def _traverse_in_chunks(
    rows: DataFrame,
    nodes: DataFrame,
    values: dict[str, Column],
    input_cols: Iterable[str],
    limit: int,
) -> DataFrame:
    """Traverse a single tree in chunks of ``limit`` node numbers, one chunk per pass.

    ``_PLACE`` holds a row's current node number, or -1 followed by the leaf values once it reaches a leaf.
    One iteration over the chunks suffices if children have higher numbers than their parents, as in Spark ML.
    """
    chunk_id_col = floor(F.col("node_no") / limit)
    chunk_ids = sorted(
        row[0] for row in nodes.select(chunk_id_col).distinct().collect()
    )
    node_cols = ["node_no", "feature_no", "threshold", "left_no", "right_no"]
    while not rows.filter(F.col(_PLACE)[0] >= 0).isEmpty():
        for chunk_id in chunk_ids:
            chunk_df = nodes.filter(chunk_id_col == chunk_id).select(
                *node_cols, *[value.cast("double") for value in values.values()]
            )
            sorted_table = (
                chunk_df.toDF(*node_cols, *values).toArrow().sort_by("node_no")
            )
            broadcast = rows.sparkSession.sparkContext.broadcast(
                [col.to_numpy() for col in sorted_table.columns]
            )
            rows = _finish_pass(
                rows.withColumn(
                    _PLACE, _chunk_traversal_column(broadcast, list(input_cols))
                ),
                [broadcast],
            )
    return rows


def _chunk_traversal_column(shared: Broadcast, input_cols: Sequence[str]) -> Column:
    n_features = len(input_cols)

    @arrow_udf("array<double>")
    def traverse_chunk(feature_batch: pa.Array, state_batch: pa.Array) -> pa.Array:
        node_no, feature_no, threshold, left_no, right_no, *values = shared.value
        x = (
            feature_batch.flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(-1, n_features)
        )
        padded = pc.list_slice(
            state_batch.fill_null([-1.0]),
            0,
            1 + len(values),
            return_fixed_size_list=True,
        )
        state = (
            padded.flatten()
            .to_numpy(zero_copy_only=False, writable=True)
            .reshape(len(x), -1)
        )
        active_rows = np.arange(len(x))
        while len(active_rows):
            node = np.searchsorted(node_no, state[active_rows, 0]).clip(
                max=len(node_no) - 1
            )
            in_chunk = node_no[node] == state[active_rows, 0]
            active_rows, node = active_rows[in_chunk], node[in_chunk]
            goes_right = x[active_rows, feature_no[node]] > threshold[node]
            next_node = np.where(goes_right, right_no[node], left_no[node])
            state[active_rows] = np.stack(
                [next_node, *(value[node] for value in values)], axis=1
            )
        return pa.ListArray.from_arrays(
            np.arange(len(x) + 1, dtype=np.int32) * state.shape[1], state.ravel()
        )

    return traverse_chunk(array(*input_cols), F.col(_PLACE))


def _collect_tree_arrays(nodes: DataFrame, values: Iterable[Column]) -> TreeArrays:
    return TreeArrays.from_table(select_node_values(nodes, values).toArrow())


def _read_broadcast_trees(shared: Broadcast) -> list[TreeArrays]:
    return [shared.value]


def _inline_sum_column(trees: TreeArrays, boundaries: Sequence[int]) -> Column:
    def build_subtree_sql(node: int, value_index: int) -> str:
        left, right = trees.children[node]
        if left == node:
            return f"{float(trees.values[node, value_index])!r}D"
        left_sql = build_subtree_sql(left, value_index)
        right_sql = build_subtree_sql(right, value_index)
        condition = f"_x{trees.feature[node]} <= {float(trees.threshold[node])!r}D"
        return (
            left_sql
            if left_sql == right_sql
            else f"IF({condition}, {left_sql}, {right_sql})"
        )

    def build_sum_sql(terms: list[str]) -> str:
        if len(terms) <= 32:
            return f"({' + '.join(terms) or '0D'})"
        return f"({build_sum_sql(terms[: len(terms) // 2])} + {build_sum_sql(terms[len(terms) // 2 :])})"

    sums = [
        build_sum_sql(
            [
                build_subtree_sql(root, value_index)
                for root in trees.roots[trees.segments(boundaries) == segment]
            ]
        )
        for value_index in range(trees.values.shape[1])
        for segment in range(len(boundaries))
    ]
    return expr(f"array({', '.join(sums)})")


def _array_traversal_column(
    source: TreeSource,
    n_values: int,
    boundaries: Sequence[int],
    input_cols: Sequence[str],
) -> Column:
    def sum_leaf_values(x: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(boundaries), len(x), n_values))
        for trees in source():
            trees.add_leaves(x, trees.segments(boundaries), sums)
        return sums.transpose(1, 2, 0).reshape(len(x), -1)

    return per_row(sum_leaf_values, array(*input_cols), len(input_cols))
