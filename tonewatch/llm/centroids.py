"""The in-memory part of a posting-list index: balanced centroids and their proximity graph."""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

SPLIT_ROUNDS = 8
REFINING_ROUNDS = 4
GRAPH_DEGREE = 24
BEAM_WIDTH = 32
DISTANCES_PER_BATCH = 2**21


def find_nearest_rows(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between rows, subject to rounding error."""
    distances = left @ (-2 * right).T
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def nearest_rows(
    points: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's `k` nearest candidates as (indices, squared distances), nearest first."""
    k = min(k, len(candidates))
    batch_size = max(1, DISTANCES_PER_BATCH // len(candidates))
    indices = np.empty((len(points), k), np.int32)
    distances = np.empty((len(points), k))
    for start in range(0, len(points), batch_size):
        batch_distances = find_nearest_rows(
            points[start : start + batch_size], candidates
        )
        top_k = np.argpartition(batch_distances, k - 1, axis=1)[:, :k]
        top_k = np.take_along_axis(
            top_k, np.take_along_axis(batch_distances, top_k, 1).argsort(axis=1), 1
        )
        indices[start : start + batch_size] = top_k
        distances[start : start + batch_size] = np.take_along_axis(
            batch_distances, top_k, 1
        )
    return indices, distances


def fit_balanced_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Fit centroids for `num_clusters` clusters of roughly equal size.

    Recursively bisects the sample with size-constrained 2-means, then runs a few k-means
    iterations that penalize oversized clusters so their boundary points are reassigned.
    """
    centroids = np.array(
        _bisect_clusters(sample, max(1, min(num_clusters, len(sample))))
    )
    penalties = np.zeros(len(centroids))
    for _ in range(REFINING_ROUNDS):
        nearest, distances = nearest_rows(sample, centroids, 4)
        labels = nearest[
            np.arange(len(sample)), (distances + penalties[nearest]).argmin(axis=1)
        ]
        sizes = np.bincount(labels, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, labels, sample)
        centroids[sizes > 0] = sums[sizes > 0] / sizes[sizes > 0, None]
        # Scale each penalty to its cluster's local distances, which vary widely in the data's tails.
        margins = np.bincount(labels, np.ptp(distances[:, :2], axis=1), len(centroids))
        penalties += (
            margins / np.maximum(sizes, 1) * np.minimum(sizes / sizes.mean() - 1, 1) / 2
        )
    return centroids


def _bisect_clusters(points: np.ndarray, num_clusters: int) -> list[np.ndarray]:
    centroid = points.mean(axis=0)
    if num_clusters == 1:
        return [centroid]
    split_idx = len(points) * (num_clusters // 2) // num_clusters
    direction = points[np.argmax(find_nearest_rows(points, centroid[None]))] - centroid
    for _ in range(SPLIT_ROUNDS):
        left, right = np.split(
            points[np.argpartition(points @ direction, split_idx)], [split_idx]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisect_clusters(left, num_clusters // 2) + _bisect_clusters(
        right, num_clusters - num_clusters // 2
    )


class CentroidGraph(NamedTuple):
    """A k-NN graph over centroids, with a few long-range edges per node to keep it connected."""

    centroids: np.ndarray
    edges: np.ndarray

    @classmethod
    def over(cls, centroids: np.ndarray) -> CentroidGraph:
        """Build the graph for the given centroids."""
        knn_edges, _ = nearest_rows(centroids, centroids, GRAPH_DEGREE + 1)
        strides = 4 ** np.arange(1 + int(math.log(len(centroids), 4)))
        long_range_edges = (np.arange(len(centroids))[:, None] + strides) % len(
            centroids
        )
        return cls(centroids, np.hstack([knn_edges, long_range_edges]).astype(np.int32))

    def lists_to_probe(
        self, query: np.ndarray, ratio: float, min_lists: int
    ) -> np.ndarray:
        """Find centroids within `ratio` times the nearest distance, returning at least `min_lists`.

        Runs a best-first search that continues while any unexpanded centroid is within that
        radius or ranks within the beam.
        """
        visited = np.zeros(len(self.centroids), bool)
        candidates = np.empty(0, np.int32)
        distances = np.empty(0)
        pending = np.empty(0, bool)
        new_nodes = np.arange(0, len(visited), math.isqrt(len(visited)), dtype=np.int32)
        while True:
            visited[new_nodes] = True
            candidates = np.append(candidates, new_nodes)
            pending = np.append(pending, np.ones(len(new_nodes), bool))
            distances = np.append(
                distances, np.linalg.norm(self.centroids[new_nodes] - query, axis=1)
            )
            order = distances.argsort(kind="stable")
            candidates = candidates[order]
            distances = distances[order]
            pending = pending[order]
            radius = math.inf if math.isinf(ratio) else ratio * distances[0]
            num_probes = max(min_lists, np.searchsorted(distances, radius, "right"))
            to_expand = np.flatnonzero(pending[: max(num_probes, BEAM_WIDTH)])[
                :BEAM_WIDTH
            ]
            if len(to_expand) == 0:
                return candidates[:num_probes]
            pending[to_expand] = False
            new_nodes = self.edges[candidates[to_expand]].ravel()
            new_nodes = np.unique(new_nodes[~visited[new_nodes]])
