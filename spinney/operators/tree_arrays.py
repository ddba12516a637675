"""NumPy representation of trees for use in tasks, and helpers to distribute it to the executors.

A model is either broadcast or written to shared storage as shards of whole trees that tasks read
sequentially. Sharding collects no nodes to the driver and scales to any model size.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, expr

from spinney.operators.ensembles import Ensemble
from spinney.shipping import open_in_task
from spinney.storage import list_folder, scratch_path

LAYOUT = ["tree_no", "node_no", "feature_no", "threshold", "left_no", "right_no"]
NODES_PER_SHARD = 500_000

# Number of feature values a task buffers before each pass over the model.
VALUES_PER_BLOCK = 1 << 22

# Number of rows per traversal batch, chosen to keep their features in the CPU cache.
_ROWS_AT_ONCE = 8192


@dataclass(frozen=True)
class TreeArrays:
    """A subset of a model's trees. Nodes are addressed by row index, and both children of a leaf point to itself."""

    tree_numbers: np.ndarray
    roots: np.ndarray
    depths: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    values: np.ndarray

    @classmethod
    def from_table(cls, nodes: pa.Table) -> "TreeArrays":
        """Build from a table of complete trees with the schema of :func:`select_node_values`, in any row order."""
        sorted_columns = nodes.sort_by(
            [("tree_no", "ascending"), ("node_no", "ascending")]
        ).columns
        tree_no, node_no, feature_no, threshold, left_no, right_no, *values = (
            col.to_numpy() for col in sorted_columns
        )

        tree_offset = tree_no.astype(np.int64) << 32
        is_split = left_no >= 0
        children = np.searchsorted(
            tree_offset + node_no,
            tree_offset[:, None] + np.stack([left_no, right_no], axis=1),
        )
        children[~is_split] = np.flatnonzero(~is_split)[:, None]

        roots = np.flatnonzero(node_no == 0)
        depths = np.zeros(len(roots), dtype=int)
        level = roots
        while len(splits := level[is_split[level]]):
            depths[np.searchsorted(tree_no[roots], np.unique(tree_no[splits]))] += 1
            level = children[splits].ravel()
        return cls(
            tree_no[roots],
            roots,
            depths,
            feature_no.clip(min=0),
            threshold,
            children,
            np.stack(values, axis=1),
        )

    def segments(self, boundaries: Sequence[int]) -> np.ndarray:
        """Return each tree's segment index: the count of ascending ``boundaries`` at or below its tree number."""
        return np.searchsorted(boundaries, self.tree_numbers, side="right")

    def add_leaves(self, x: np.ndarray, segments: np.ndarray, sums: np.ndarray) -> None:
        """Add the leaf values for each row of ``x`` in place to ``sums``, of shape (segments, rows, values)."""
        children = self.children.ravel()
        for start in range(0, len(x), _ROWS_AT_ONCE):
            row_slice = slice(start, start + _ROWS_AT_ONCE)
            flat_x = x[row_slice].ravel()
            row_offsets = np.arange(0, len(flat_x), x.shape[1])
            for root, depth, segment in zip(
                self.roots, self.depths, segments, strict=True
            ):
                node = np.full(len(row_offsets), root)
                for _ in range(depth):
                    goes_right = flat_x.take(
                        row_offsets + self.feature.take(node)
                    ) > self.threshold.take(node)
                    node = children.take(2 * node + goes_right)
                sums[segment, row_slice] += self.values.take(node, axis=0)


# Called inside a task to iterate over a model's trees, ordered by tree number.
TreeSource = Callable[[], Iterable[TreeArrays]]


def select_node_values(nodes: DataFrame, values: Iterable[Column]) -> DataFrame:
    """Select the ``LAYOUT`` columns of a node table, followed by the ``values`` expressions cast to double."""
    return nodes.select(
        *LAYOUT,
        *[value.cast("double").alias(f"_value{i}") for i, value in enumerate(values)],
    )


def write_shards(model: Ensemble, values: Iterable[Column]) -> TreeSource:
    """Write the trees in ``tree_sizes`` from executors to shared storage, about ``NODES_PER_SHARD`` nodes per file."""
    spark = model.nodes.sparkSession
    first_tree = min(model.tree_sizes)
    last_tree = max(model.tree_sizes)
    n_shards = min(model.n_nodes // NODES_PER_SHARD + 1, model.n_trees)
    shard_id = expr(
        f"int((bigint(tree_no) - {first_tree}) * {n_shards} div {last_tree - first_tree + 1})"
    )
    nodes = select_node_values(
        model.nodes.filter(F.col("tree_no").between(first_tree, last_tree)), values
    )
    shard_dir = scratch_path(spark, "tree-shards")
    nodes.repartitionById(n_shards, shard_id).write.option(
        "maxRecordsPerFile", 0
    ).parquet(shard_dir)
    files = [
        f"{shard_dir}/{name}"
        for name in list_folder(spark, shard_dir)
        if name.endswith(".parquet")
    ]
    return partial(_read_shards, files)


def _read_shards(files: Sequence[str]) -> Iterator[TreeArrays]:
    for path in files:
        with open_in_task(path) as file:
            nodes = pq.ParquetFile(file).read(use_threads=False)
        if len(nodes):
            yield TreeArrays.from_table(nodes)


def iter_feature_blocks(
    batches: Iterable[pa.Array],
    width: int,
    n_outputs: int = 0,
    max_rows: int | None = None,
) -> Iterator[np.ndarray]:
    """Rebatch Arrow lists of ``width`` doubles into NumPy matrices, converting nulls to NaN.

    Each matrix holds about ``VALUES_PER_BLOCK`` values, counting the ``n_outputs`` to be computed per row.
    It never exceeds ``max_rows`` rows, regardless of the input batch size.
    """
    buffer: list[np.ndarray] = []
    n_rows = 0
    for batch in batches:
        while len(batch):
            chunk = batch[: max_rows - n_rows] if max_rows else batch
            buffer.append(
                chunk.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            )
            batch = batch[len(chunk) :]
            n_rows = n_rows + len(buffer[-1])
            if n_rows == max_rows or n_rows * (width + n_outputs) >= VALUES_PER_BLOCK:
                yield np.concatenate(buffer)
                buffer, n_rows = [], 0
    if n_rows:
        yield np.concatenate(buffer)


def per_row(
    compute: Callable[[np.ndarray], np.ndarray],
    features: Column,
    width: int,
    n_outputs: int = 0,
    max_rows: int | None = None,
) -> Column:
    """Return an array of doubles per row, using ``compute`` to map each block of ``features`` to a result matrix.

    For wide results, pass the number of values per row as ``n_outputs`` to reduce the block size accordingly.
    Use ``max_rows`` to cap the block size when ``compute`` does not benefit from large blocks.
    """

    @arrow_udf("array<double>")
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for results in map(
            compute, iter_feature_blocks(batches, width, n_outputs, max_rows)
        ):
            offsets = np.arange(len(results) + 1, dtype=np.int32) * results.shape[1]
            yield pa.ListArray.from_arrays(offsets, results.ravel())

    # Mark the UDF as nondeterministic so Catalyst does not re-evaluate it in downstream filters.
    return process_batches.asNondeterministic()(features)
