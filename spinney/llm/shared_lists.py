"""Exact maximum inner product search for a cluster of anchors that share one sorted candidate list.

Based on Abuzaid et al., "To Index or Not to Index: Optimizing Exact Maximum Inner Product Search"
(ICDE 2019). Every cluster member is within some angle ``r`` of the centroid, so a candidate ``v`` at
angle ``a`` from the centroid scores at most ``|u| |v| cos(max(a - r, 0))`` against a member ``u``.
These upper bounds sort in the same order for all members. Each member's scan terminates early once
the bound falls below its current score threshold, since no later candidate can qualify.
"""

from typing import NamedTuple

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max

_FIRST_STRIDE, _LONGEST_STRIDE = 64, 2048
_MEMBERS_PER_BATCH = 256

# Well above the rounding error of an angle, which peaks at about 1e-7 near 0.
_BOUND_MARGIN = 1e-5


class Points(NamedTuple):
    """Rows with integer-valued ``vectors`` and their Euclidean ``norms``."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray

    def take(self, rows: np.ndarray | slice) -> "Points":
        return Points(*(values[rows] for values in self))


class SearchResult(NamedTuple):
    """Top-k ``scores`` and their ``ids`` per member and score band. Unfilled slots have score ``LOWEST``."""

    scores: np.ndarray
    ids: np.ndarray
    n_scored: int


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length, leaving zero vectors unchanged."""
    vectors = vectors.astype(np.float64)
    norms = np.linalg.norm(vectors, axis=-1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def find_nearest_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(vectors.astype(np.float32), len(vectors) // 1024 + 1)
    return np.concatenate([(chunk @ centroids.T).argmax(axis=1) for chunk in chunks])


def fit_centroids(
    vectors: np.ndarray, n_clusters: int, iterations: int = 8
) -> np.ndarray:
    """Fit centroids using spherical k-means with farthest-first initialisation."""
    unit_vectors = l2_normalise(vectors).astype(np.float32)
    max_similarity = np.where(unit_vectors.any(axis=1), -1.0, 1.0)
    seed_indices = []
    for _ in range(n_clusters):
        seed_indices.append(max_similarity.argmin())
        max_similarity = np.maximum(
            max_similarity, unit_vectors @ unit_vectors[seed_indices[-1]]
        )
    centroids = unit_vectors[seed_indices]
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, find_nearest_centroids(unit_vectors, centroids), unit_vectors)
        centroids = l2_normalise(sums).astype(np.float32)
    return centroids


def compute_upper_bounds(members: Points, candidates: Points) -> np.ndarray:
    """Return an upper bound on each candidate's score against any member, per unit of member norm."""
    unit_vectors = l2_normalise(members.vectors[members.norms > 0])
    centroid = l2_normalise(unit_vectors.sum(axis=0))
    radius = np.arccos(np.clip((unit_vectors @ centroid).min(initial=1), -1, 1))
    angles = np.arccos(
        np.clip(
            np.einsum("ij,j->i", candidates.vectors, centroid)
            / candidates.norms.clip(min=1),
            -1,
            1,
        )
    )
    return candidates.norms * (np.cos(np.maximum(angles - radius, 0)) + _BOUND_MARGIN)


def search_cluster(
    members: Points,
    candidates: Points,
    low: np.ndarray,
    high: np.ndarray,
    k: int,
    same_label: bool,
) -> SearchResult:
    """Find the top ``k`` candidates per member and score band ``[low, high]``, excluding self-matches.

    Results are sorted by descending score, then ascending id. Candidates must have the member's label
    if ``same_label`` is true, and a different label otherwise.
    """
    bounds = compute_upper_bounds(members, candidates)
    order = np.argsort(-bounds)
    scores = np.full((*low.shape, k), LOWEST)
    ids = np.full((*low.shape, k), HIGHEST)
    n_scored = 0
    for start in range(0, len(low), _MEMBERS_PER_BATCH):
        active = np.arange(start, min(start + _MEMBERS_PER_BATCH, len(low)))
        offset, stride = 0, _FIRST_STRIDE
        while offset < len(order):
            band_thresholds = np.maximum(low[active], scores[active, :, -1])
            thresholds = np.where(
                low[active] <= high[active], band_thresholds, HIGHEST
            ).min(axis=1)
            can_improve = members.norms[active] * bounds[order[offset]] >= thresholds
            active = active[can_improve]
            thresholds = thresholds[can_improve]
            if not len(active):
                break
            batch = candidates.take(order[offset : offset + stride])
            products = members.vectors[active] @ batch.vectors.T
            row, col = np.divmod(
                np.flatnonzero(products >= thresholds.astype(products.dtype)[:, None]),
                len(batch.ids),
            )
            member_idx = active[row]
            new_scores = products[row, col].astype(np.int64)
            new_ids = batch.ids[col]
            valid = (
                (members.labels[member_idx] == batch.labels[col]) == same_label
            ) & (members.ids[member_idx] != new_ids)
            _update_top_k(
                scores,
                ids,
                low,
                high,
                member_idx[valid],
                new_scores[valid],
                new_ids[valid],
            )
            offset = offset + stride
            stride = min(2 * stride, _LONGEST_STRIDE)
            n_scored = n_scored + products.size
    return SearchResult(scores, ids, n_scored)


def _update_top_k(
    scores: np.ndarray,
    ids: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
    member_idx: np.ndarray,
    new_scores: np.ndarray,
    new_ids: np.ndarray,
) -> None:
    """Merge newly scored candidates, in place, into the top-k list of every band they fall into."""
    score = new_scores[:, None]
    kth_score = scores[member_idx, :, -1]
    outranks_kth = (score > kth_score) | (
        (score == kth_score) & (new_ids[:, None] < ids[member_idx, :, -1])
    )
    entry, band = np.nonzero(
        outranks_kth & (low[member_idx] <= score) & (score <= high[member_idx])
    )
    n_bands, k = scores.shape[1:]
    scores = scores.reshape(-1, k)
    ids = ids.reshape(-1, k)
    list_idx = member_idx[entry] * n_bands + band
    changed = np.unique(list_idx)
    list_idx = np.concatenate([list_idx, np.repeat(changed, k)])
    new_scores = np.append(new_scores[entry], scores[changed])
    new_ids = np.append(new_ids[entry], ids[changed])
    order = np.lexsort((new_ids, ~new_scores, list_idx))
    top_k = order[np.searchsorted(list_idx[order], changed)[:, None] + np.arange(k)]
    scores[changed], ids[changed] = new_scores[top_k], new_ids[top_k]
