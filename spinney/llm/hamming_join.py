"""Hamming distance similarity join for 64-bit fingerprints, using self-joins of binary tries.

Nodes are traversed in pairs, and a pair is pruned as soon as the distance between its prefixes exceeds
the threshold. Fingerprints within distance ``d`` differ in at most ``d`` blocks, so there is one trie per
combination of matching blocks, with those blocks as its prefix. Within that prefix, nodes pair only with
themselves. Spark expands the node pairs until both nodes fit in a task, and NumPy finishes the traversal.

More blocks give more tries with longer prefixes (Manku, Jain and Das Sarma, 2007). At distance 3, four tries
handle up to three billion fingerprints and ten up to 800 billion before non-skewed nodes must be split.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    col,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    posexplode,
    shiftrightunsigned,
    xxhash64,
)

from spinney.llm.documents import MAX_BROADCAST_KEYS, materialize
from spinney.llm.tasks import run_start_mask
from spinney.operators.frames import get_target_partitions, union_all
from spinney.shipping import ship_package
from spinney.storage import broadcast_if_small

MAX_NODE_MEMBERS = 100_000
GROUPS_PER_TASK = 16
BITS_PER_STEP = 4
MAX_FRONTIER = 1 << 17
MAX_TRIES = 128


class TrieLayout(NamedTuple):
    """Block permutations that map fingerprints to trie keys. Leftover low-order bits stay in place."""

    n_blocks: int
    max_distance: int

    @classmethod
    def fitting(
        cls, n_fingerprints: int, max_distance: int, max_node_members: int
    ) -> "TrieLayout":
        """Choose the fewest tries whose prefixes split uniform fingerprints into nodes of half the size limit."""
        layout = cls(max_distance + 1, max_distance)
        while 2 * n_fingerprints > max_node_members << layout.top_bits:
            if comb(layout.n_blocks + 1, max_distance) > MAX_TRIES:
                break
            layout = cls(layout.n_blocks + 1, max_distance)
        return layout

    @property
    def width(self) -> int:
        return 64 // self.n_blocks

    @property
    def top_bits(self) -> int:
        return (self.n_blocks - self.max_distance) * self.width

    @property
    def bottom_mask(self) -> int:
        return (1 << 64 % self.n_blocks) - 1

    def orders(self) -> list[list[int]]:
        """Return each trie's block permutation, most significant block first."""
        blocks = range(self.n_blocks)
        prefixes = combinations(blocks, self.n_blocks - self.max_distance)
        return [
            [*prefix, *(block for block in blocks if block not in prefix)]
            for prefix in prefixes
        ]

    def keys(self) -> Column:
        """Permute the ``fingerprint`` column into an array with one key per trie."""

        def move_block_sql(position: int, block: int) -> str:
            bits = f"shiftrightunsigned(shiftleft(fingerprint, {block * self.width}), {64 - self.width})"
            return f"shiftleft({bits}, {64 - (position + 1) * self.width})"

        low_bits = f"(fingerprint & {self.bottom_mask}L)"
        keys = [
            " | ".join(
                [*(move_block_sql(*move) for move in enumerate(order)), low_bits]
            )
            for order in self.orders()
        ]
        return expr(f"array({', '.join(keys)})")

    def fingerprints(self, trie: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Recover fingerprints from unsigned keys. This is the inverse of :meth:`keys`."""
        restored = keys & self.bottom_mask
        for position, blocks in enumerate(np.array(self.orders(), np.uint64).T):
            bits = keys << position * self.width >> 64 - self.width
            restored |= bits << 64 - (blocks[trie] + 1) * self.width
        return restored.view(np.int64)


class _TrieNodes(NamedTuple):
    """Nodes of path-compressed tries over sorted keys. Roots are stored first."""

    member: np.ndarray
    open_bits: np.ndarray
    left: np.ndarray
    trie: np.ndarray


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, max_node_members: int = MAX_NODE_MEMBERS
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must hold distinct longs. Each task reduces its pairs to a spanning forest, so a dense
    cluster's edge count is linear in its size. ``max_node_members`` affects only the execution plan.
    """
    if not 0 <= max_distance < 32 or max_node_members < 1:
        raise ValueError(
            "max_distance must be from 0 to 31, and max_node_members positive"
        )
    spark = fingerprints.sparkSession
    n_fingerprints = fingerprints.count()
    ship_package(spark)
    layout = TrieLayout.fitting(n_fingerprints, max_distance, max_node_members)
    members = fingerprints.select(posexplode(layout.keys()).alias("trie", "key"))

    def find_edges(group: pa.Table) -> pa.Table:
        return _find_group_edges(group, layout)

    candidates, n_extra_rows = _find_candidate_node_pairs(
        members, layout.top_bits, max_distance, max_node_members
    )
    n_rows = n_fingerprints * len(layout.orders()) + n_extra_rows
    n_groups = max(4 * get_target_partitions(spark), n_rows // MAX_NODE_MEMBERS)
    bucketed = candidates.withColumn(
        "group", pmod(xxhash64("trie", "depth", "a", "b"), lit(n_groups))
    )
    if (n_tasks := n_groups // GROUPS_PER_TASK) > get_target_partitions(spark):
        bucketed = bucketed.repartition(n_tasks, "group")
    return bucketed.groupBy("group").applyInArrow(find_edges, "a long, b long")


def _key_prefix(depth: int) -> Column:
    """Return the leading ``depth`` bits of the key."""
    return shiftrightunsigned("key", 64 - depth)


def _find_candidate_node_pairs(
    members: DataFrame, depth: int, max_distance: int, max_members: int
) -> tuple[DataFrame, int]:
    """Return the members of each candidate pair of small nodes ``a`` and ``b``, including self-pairs.

    Members of a split node are replicated across pairs, so the number of extra rows is also returned.
    """
    with_root = members.withColumn("a", _key_prefix(depth))
    oversized_roots = materialize(
        with_root.groupBy("trie", "a")
        .count()
        .filter(col("count") > max_members)
        .drop("count")
    )
    if oversized_roots.isEmpty():
        return with_root.withColumns({"b": col("a"), "depth": lit(depth)}), 0

    roots_to_split = broadcast_if_small(oversized_roots, MAX_BROADCAST_KEYS)
    candidate_dfs = [
        with_root.join(roots_to_split, ["trie", "a"], "left_anti").withColumns(
            {"b": col("a"), "depth": lit(depth)}
        )
    ]
    skewed_members = materialize(
        with_root.join(roots_to_split, ["trie", "a"], "left_semi").drop("a")
    )
    pairs = oversized_roots.withColumn("b", col("a"))
    n_extra_rows = -skewed_members.count()
    pair_size = expr("size_a + IF(child_a = child_b, 0, size_b)")
    while not pairs.isEmpty():
        parent = _key_prefix(depth)
        depth = min(depth + BITS_PER_STEP, 64)
        nodes = materialize(
            skewed_members.groupBy(
                "trie", parent.alias("parent"), _key_prefix(depth).alias("node")
            ).count()
        )
        child_pairs = materialize(
            pairs.join(nodes.toDF("trie", "a", "child_a", "size_a"), ["trie", "a"])
            .join(nodes.toDF("trie", "b", "child_b", "size_b"), ["trie", "b"])
            .filter(
                bit_count(col("child_a").bitwiseXOR(col("child_b"))) <= max_distance
            )
            .filter("a != b OR child_a <= child_b")
            .select(
                "trie",
                "child_a",
                "child_b",
                greatest("size_a", "size_b") <= max_members,
                pair_size,
            )
            .toDF("trie", "a", "b", "small", "size")
        )
        pair_nodes = child_pairs.filter("small").withColumn(
            "node", explode(array_distinct(array("a", "b")))
        )
        pair_members = skewed_members.withColumn("node", _key_prefix(depth)).join(
            pair_nodes, ["trie", "node"]
        )
        candidate_dfs.append(
            pair_members.select("trie", "key", "a", "b", lit(depth).alias("depth"))
        )
        n_extra_rows += child_pairs.filter("small").agg(F.sum("size")).first()[0] or 0
        pairs = child_pairs.filter("NOT small").drop("small", "size")
    return union_all(candidate_dfs), n_extra_rows


def _find_group_edges(group: pa.Table, layout: TrieLayout) -> pa.Table:
    """Traverse a group's node pairs in vectorised batches and link each fingerprint to its component's root."""
    key, trie, depth, a, b = (
        group[name].to_numpy() for name in ("key", "trie", "depth", "a", "b")
    )
    order = np.lexsort((key.view(np.uint64), b, a, depth, trie))
    keys = key.view(np.uint64)[order]
    starts = np.flatnonzero(
        run_start_mask(trie[order], depth[order], a[order], b[order])
    )
    nodes = _build_tries(keys, starts)

    # Compare members once, at their lowest common ancestor. For a pair of distinct nodes, that is the root.
    is_self_pair = (a == b)[order][starts]
    is_search_root = (nodes.open_bits != 0) & (
        is_self_pair[nodes.trie] | (np.arange(len(nodes.trie)) < len(starts))
    )
    fingerprints, vertex_ids = np.unique(
        layout.fingerprints(trie[order], keys), return_inverse=True
    )
    roots = np.arange(len(fingerprints))
    for leaves_a, leaves_b in _iter_leaf_pairs(
        nodes, keys[nodes.member], nodes.left[is_search_root], layout.max_distance
    ):
        roots = _merge_components(
            roots,
            vertex_ids[nodes.member[leaves_a]],
            vertex_ids[nodes.member[leaves_b]],
        )
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.table(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )


def _build_tries(keys: np.ndarray, starts: np.ndarray) -> _TrieNodes:
    """Build one trie per range of ``keys``, breadth first. Each right child is stored after its left sibling."""
    low = starts
    high = np.append(starts[1:], len(keys)) - 1
    trie = np.arange(len(starts))
    levels, n_nodes = [], 0
    while len(low):
        suffix_mask = keys[low] ^ keys[high]
        for shift in (1, 2, 4, 8, 16, 32):
            suffix_mask |= suffix_mask >> shift
        is_internal = suffix_mask != 0
        n_nodes += len(low)
        levels.append(
            (low, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1), trie)
        )

        low = low[is_internal]
        high = high[is_internal]
        branch_bit = suffix_mask[is_internal] ^ (suffix_mask[is_internal] >> 1)
        last_zero, first_one = low, high
        while (first_one - last_zero > 1).any():
            middle = (last_zero + first_one) // 2
            is_one = keys[middle] & branch_bit != 0
            last_zero = np.where(is_one, last_zero, middle)
            first_one = np.where(is_one, middle, first_one)
        low = np.stack([low, first_one], 1).ravel()
        high = np.stack([last_zero, high], 1).ravel()
        trie = np.repeat(trie[is_internal], 2)
    return _TrieNodes(*map(np.concatenate, zip(*levels, strict=True)))


def _iter_leaf_pairs(
    nodes: _TrieNodes, keys: np.ndarray, left_children: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield leaf pairs within ``max_distance`` under each left child and its sibling, depth first to bound memory."""
    stack = [(left_children, left_children + 1)]
    while stack:
        a, b = stack.pop()
        if len(a) > MAX_FRONTIER:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2), strict=True)
            continue
        suffix_mask = nodes.open_bits[a] | nodes.open_bits[b]
        within_distance = (
            np.bitwise_count((keys[a] ^ keys[b]) & ~suffix_mask) <= max_distance
        )
        if (is_match := within_distance & (suffix_mask == 0)).any():
            yield a[is_match], b[is_match]
        if (should_expand := within_distance & (suffix_mask != 0)).any():
            a, b = a[should_expand], b[should_expand]
            a_is_shallower = nodes.open_bits[a] >= nodes.open_bits[b]
            child = nodes.left[np.where(a_is_shallower, a, b)]
            other = np.where(a_is_shallower, b, a)
            stack.append((np.concatenate([child, child + 1]), np.tile(other, 2)))


def _merge_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Apply union-find to the edges (``a``, ``b``) and return each vertex's root, the smallest in its component."""
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
