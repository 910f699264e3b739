"""The in-memory part of the vector index: balanced centroids and a graph for searching them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from paysieve.llm.arrays import (
    expand_group_indices,
    sizes_to_offsets,
    run_starts,
    count_distinct_values,
)

_CHUNK_VALUES = 2**20
_REBALANCING_STEPS = 3


@dataclass(frozen=True)
class CentroidGraph:
    """A graph of centroids with nearest-neighbor and long-range `edges`."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def fit(
        cls, sample: np.ndarray, n_clusters: int, degree: int = 12
    ) -> CentroidGraph:
        """Split `sample` into `n_clusters` equal-sized clusters and link their centroids.

        Clusters are numbered in bisection tree order. Skip edges at offsets 1, 2, 4, ... therefore
        cross the space in few hops, and they make every centroid reachable from every other.
        """
        rng = np.random.default_rng(0)
        centroids = np.stack(_balanced_bisecting_kmeans(sample, n_clusters, rng))
        for _ in range(_REBALANCING_STEPS):
            centroids = _rebalance_centroids(sample, centroids, rng)
        skip_edges = (
            np.arange(n_clusters)[:, None] + 2 ** np.arange(n_clusters.bit_length())
        ) % n_clusters
        return cls(
            centroids,
            np.hstack(
                [_find_nearest_centroids(centroids, centroids, degree + 1), skip_edges]
            ),
        )

    def search(
        self, points: np.ndarray, beam: int, ratio: float = 1.0
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Find each point's `beam` nearest centroids, and all within `ratio` times the best distance.

        Runs a vectorized beam search for all points, starting from centroid 0. Each step expands
        every newly accepted candidate. Returns the point index, centroid index, distance and
        zero-based rank of each result, ordered by point and rank.
        """
        n_clusters = len(self.centroids)
        visited = frontier = np.arange(len(points)) * n_clusters
        candidates = np.zeros(0, np.int64)
        distances = np.zeros(0)
        ranks = candidates
        while len(frontier):
            is_new = np.arange(len(candidates) + len(frontier)) >= len(candidates)
            candidates = np.concatenate([candidates, frontier])
            distances = np.concatenate(
                [distances, self.distances(points, *np.divmod(frontier, n_clusters))]
            )
            order = np.lexsort((distances, candidates // n_clusters))
            starts = run_starts(candidates[order] // n_clusters)
            point_idx, ranks = expand_group_indices(np.diff(starts, append=len(order)))
            keep_mask = (ranks < beam) | (
                distances[order] / ratio <= distances[order[starts]][point_idx]
            )
            order, ranks = order[keep_mask], ranks[keep_mask]
            candidates = candidates[order]
            distances = distances[order]
            point_idx, centroid_idx = np.divmod(candidates[is_new[order]], n_clusters)
            neighbors, _ = count_distinct_values(
                (point_idx[:, None] * n_clusters + self.edges[centroid_idx]).ravel()
            )
            frontier = neighbors[~np.isin(neighbors, visited, assume_unique=True)]
            visited = np.concatenate([visited, frontier])
        return candidates // n_clusters, candidates % n_clusters, distances, ranks

    def distances(
        self, points: np.ndarray, point_idx: np.ndarray, centroid_idx: np.ndarray
    ) -> np.ndarray:
        """Return the Euclidean distance for each (`point_idx`, `centroid_idx`) pair."""
        squared_distances = np.empty(len(point_idx))
        chunk_size = max(1, _CHUNK_VALUES // 16 // points.shape[1])
        for start in range(0, len(point_idx), chunk_size):
            chunk = slice(start, start + chunk_size)
            diffs = points[point_idx[chunk]] - self.centroids[centroid_idx[chunk]]
            squared_distances[chunk] = np.einsum("ij,ij->i", diffs, diffs)
        return np.sqrt(squared_distances)


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    """Find each point's `k` nearest centroids by brute force, in no particular order."""
    squared_norms, k = (centroids**2).sum(1), min(k, len(centroids))
    chunks = np.array_split(points, -(-len(points) * len(centroids) // _CHUNK_VALUES))
    orders = (
        np.argpartition(squared_norms - 2 * chunk @ centroids.T, k - 1)
        for chunk in chunks
    )
    return np.vstack([order[:, :k].copy() for order in orders])


def _rebalance_centroids(
    points: np.ndarray, centroids: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Reallocate centroids in proportion to cluster size: split large clusters, drop small ones."""
    labels = _find_nearest_centroids(points, centroids, 1)[:, 0]
    sizes = np.bincount(labels, minlength=len(centroids))
    quotas, remainders = np.divmod(sizes * len(centroids), len(points))
    quotas[np.argsort(-remainders, kind="stable")[: len(centroids) - quotas.sum()]] += 1
    clusters = np.split(
        points[np.argsort(labels, kind="stable")], sizes_to_offsets(sizes)[1:-1]
    )
    means = [
        _balanced_bisecting_kmeans(cluster, quota, rng)
        for cluster, quota in zip(clusters, quotas)
        if quota
    ]
    return np.vstack(means)


def _balanced_bisecting_kmeans(
    points: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> list:
    """Recursively bisect `points` with fixed-size 2-means, so dense regions get more centroids."""
    if n_clusters == 1:
        return [points.mean(0)]
    n_left = n_clusters // 2
    split_idx = len(points) * n_left // n_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(6):
        order = np.argpartition(points @ direction, split_idx)
        left = points[order[:split_idx]]
        right = points[order[split_idx:]]
        direction = right.mean(0) - left.mean(0)
    return _balanced_bisecting_kmeans(left, n_left, rng) + _balanced_bisecting_kmeans(
        right, n_clusters - n_left, rng
    )
