"""Executor-side binning and histogram building on per-model row batches, for training many forests at once."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

THRESHOLDS_SCHEMA = "model_name string, thresholds array<array<double>>"
BINNED_BATCH_SCHEMA = "model_name string, labels binary, bins binary, draws binary"
ROOT_COUNTS_SCHEMA = "model_name string, tree_no long, n_rows long, n_positive long, size long, size_positive long"
COUNTS_SCHEMA = "model_name string, tree_no long, node_no long, feature_no long, bin long, n_rows long, n_positive long"

_XXH_PRIMES = (
    0x9E3779B185EBCA87,
    0xC2B2AE3D27D4EB4F,
    0x165667B19E3779F9,
    0x27D4EB2F165667C5,
)


def as_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def choose_thresholds(sample: pa.Table, max_bins: int) -> pa.Table:
    """Choose midpoint thresholds that divide each feature in ``values`` into at most ``max_bins`` bins."""
    thresholds = []
    for feature in as_matrix(sample["values"]).T:
        values, counts = np.unique(feature, return_counts=True)
        split_idx = np.arange(len(values) - 1)
        if len(values) > max_bins:
            quantile_idx = np.searchsorted(
                np.cumsum(counts), np.arange(1, max_bins) * len(feature) / max_bins
            )
            split_idx = np.unique(quantile_idx.clip(max=split_idx[-1]))
        thresholds.append(values[split_idx] / 2 + values[split_idx + 1] / 2)
    thresholds_array = pa.array([thresholds], pa.list_(pa.list_(pa.float64())))
    return pa.table(
        {"model_name": sample["model_name"][:1], "thresholds": thresholds_array}
    )


def compute_bootstrap_counts(
    seeds: np.ndarray, n_trees: int, hash_cutoffs: Sequence[int]
) -> np.ndarray:
    """Return bootstrap sample counts with shape (rows, trees).

    Each count is the number of ``hash_cutoffs`` below the XXH64 hash of the tree index, using the row's seed.
    """
    prime1, prime2, prime3, prime5 = map(np.uint64, _XXH_PRIMES)
    hashes = (seeds.view(np.uint64) + prime5 + np.uint64(4))[:, None] ^ (
        np.arange(n_trees, dtype=np.uint64) * prime1
    )
    hashes = ((hashes << np.uint64(23)) | (hashes >> np.uint64(41))) * prime2 + prime3
    for shift, factor in ((33, prime2), (29, prime3), (32, 1)):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(np.array(hash_cutoffs, np.int64), hashes.view(np.int64))


def bin_batch(
    rows: pa.Table, model: pa.Table, n_trees: int, hash_cutoffs: Sequence[int]
) -> pa.Table:
    """Bin a batch of rows and pack it into one row, using one byte per label, feature bin and bootstrap count."""
    features = zip(
        model["thresholds"][0].as_py(), as_matrix(rows["values"]).T, strict=True
    )
    bins = np.stack(
        [np.searchsorted(thresholds, values) for thresholds, values in features], axis=1
    )
    bootstrap_counts = compute_bootstrap_counts(
        rows["draw_seed"].to_numpy(), n_trees, hash_cutoffs
    )
    arrays = {
        "labels": rows["label"].to_numpy(),
        "bins": bins,
        "draws": bootstrap_counts,
    }
    packed = {
        name: [values.astype(np.uint8).tobytes()] for name, values in arrays.items()
    }
    return pa.table({"model_name": rows["model_name"][:1]} | packed)


def count_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count total and positive rows per packed batch and tree, in both the bootstrap sample and the full batch."""
    for batch in batches:
        for packed_batch in batch.to_struct_array():
            labels, _, bootstrap_counts = _unpack_batch(packed_batch)
            n_trees = bootstrap_counts.shape[1]
            yield pa.record_batch(
                {
                    "model_name": pa.repeat(packed_batch["model_name"], n_trees),
                    "tree_no": np.arange(n_trees),
                    "n_rows": bootstrap_counts.sum(axis=0, dtype=np.int64),
                    "n_positive": bootstrap_counts[labels == 1].sum(
                        axis=0, dtype=np.int64
                    ),
                    "size": np.full(n_trees, len(labels)),
                    "size_positive": np.full(n_trees, np.count_nonzero(labels)),
                }
            )


def _unpack_batch(batch: pa.StructScalar) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    labels, bins, counts = (
        np.frombuffer(batch[name].as_buffer(), np.uint8)
        for name in ("labels", "bins", "draws")
    )
    return labels, bins.reshape(len(labels), -1), counts.reshape(len(labels), -1)


@dataclass(frozen=True)
class LevelHistogramBuilder:
    """Build histograms of ``n_tried`` candidate features for each node at ``depth``, given the ``splits`` above it."""

    depth: int
    n_tried: int
    n_bins: int
    seed: int

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed_batch in batch.to_struct_array():
                hist = self._count_lot(packed_batch)
                yield pa.record_batch(
                    {
                        "model_name": pa.repeat(
                            packed_batch["model_name"], len(hist["bin"])
                        )
                    }
                    | hist
                )

    def _count_lot(self, batch: pa.StructScalar) -> dict[str, np.ndarray]:
        labels, bins, bootstrap_counts = _unpack_batch(batch)
        n_features, bins = bins.shape[1], bins.ravel()
        rows, node_idx = np.nonzero(bootstrap_counts)
        weights = bootstrap_counts[rows, node_idx].astype(float)

        # Each sampled row tracks its index into the current level's ``nodes``, so searches run per node, not per row.
        nodes = np.arange(bootstrap_counts.shape[1]) << 32
        if self.depth:
            tree_no, node_no, feature_no, last_bin = (
                field.to_numpy() for field in batch["splits"].values.flatten()
            )
            split_keys = (tree_no << 32) + node_no
            for _ in range(self.depth):
                split = np.searchsorted(split_keys, nodes).clip(max=len(split_keys) - 1)
                is_split = split_keys[split] == nodes
                if not is_split.all():
                    active_idx = np.flatnonzero(is_split.take(node_idx))
                    rows = rows.take(active_idx)
                    node_idx = node_idx.take(active_idx)
                    weights = weights.take(active_idx)
                is_right = bins.take(
                    rows * n_features + feature_no[split].take(node_idx)
                ) > last_bin[split].take(node_idx)
                node_idx = (2 * np.cumsum(is_split) - 2).take(node_idx) + is_right
                nodes = ((nodes + node_no[split])[is_split, None] + [1, 2]).ravel()
        has_rows = np.bincount(node_idx, minlength=len(nodes)) > 0
        nodes = nodes[has_rows]
        node_idx = (np.cumsum(has_rows) - 1).take(node_idx)

        candidate_features = self._tried_features(nodes, n_features)
        row_offsets = rows * n_features
        hist_offsets = (2 * node_idx + labels.take(rows)) * self.n_bins
        label_counts = np.zeros((len(nodes), self.n_tried, self.n_bins, 2), np.int64)
        for candidate_idx in range(self.n_tried):
            hist_idx = hist_offsets + bins.take(
                row_offsets + candidate_features[:, candidate_idx].take(node_idx)
            )
            bin_counts = np.bincount(hist_idx, weights, 2 * len(nodes) * self.n_bins)
            label_counts[:, candidate_idx] = bin_counts.reshape(
                len(nodes), 2, self.n_bins
            ).swapaxes(1, 2)
        label_counts = label_counts.reshape(-1, 2)
        nonempty = np.flatnonzero(label_counts.any(axis=1))
        bin_node_idx, candidate_idx, bin_no = np.unravel_index(
            nonempty, (len(nodes) or 1, self.n_tried, self.n_bins)
        )
        return {
            "tree_no": nodes[bin_node_idx] >> 32,
            "node_no": nodes[bin_node_idx] & 0xFFFFFFFF,
            "feature_no": candidate_features[bin_node_idx, candidate_idx],
            "bin": bin_no,
            "n_rows": label_counts[nonempty].sum(axis=1),
            "n_positive": label_counts[nonempty, 1],
        }

    def _tried_features(self, nodes: np.ndarray, n_features: int) -> np.ndarray:
        """Sample each node's candidate features by hashing, so all tasks agree without coordination."""
        node_seeds = _splitmix64(
            nodes.astype(np.uint64)
            + _splitmix64(np.array([self.seed % 2**64], np.uint64))
        )
        return _splitmix64(
            node_seeds[:, None] + np.arange(n_features, dtype=np.uint64)
        ).argsort()[:, : self.n_tried]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of the SplitMix64 generator, using its published constants."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        values = (values ^ (values >> np.uint64(shift))) * np.uint64(factor)
    return values
