"""Orchard's exact nearest-centroid search, vectorized over a batch of integer vectors.

By the triangle inequality, if a vector is at distance d from a centroid, any centroid more than 2d from that one can be
pruned. Each centroid therefore keeps a list of the others sorted by distance, and a search only scans a prefix of these
lists (Orchard, "A Fast Nearest-Neighbor Search Algorithm", 1991).
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np

# Limit on the size of the visited mask (points x centroids) for one batch of searches.
VISITED_CELLS = 1 << 22


class ClusterAssignment(NamedTuple):
    """Each vector's nearest ``cluster``, its squared ``distance``, and the number of distances ``computed``."""

    cluster: np.ndarray
    distance: np.ndarray
    computed: np.ndarray


def to_overflow_safe(points: np.ndarray) -> np.ndarray:
    """Convert the points to Python integers if their squared distances could overflow int64."""
    max_safe_value = math.isqrt(np.iinfo(np.int64).max // (16 * points.shape[1]))
    is_safe = (
        -max_safe_value <= points.min(initial=0)
        and points.max(initial=0) <= max_safe_value
    )
    return points if is_safe else points.astype(object)


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = points - others
    return np.einsum("ij,ij->i", differences, differences)


class NeighbourLists(NamedTuple):
    """For each of the ``centroids``, all centroid indices (``neighbours``) sorted by squared ``distances`` from it."""

    centroids: np.ndarray
    neighbours: np.ndarray
    distances: np.ndarray

    @classmethod
    def of(cls, centroids: np.ndarray) -> NeighbourLists:
        centroids = to_overflow_safe(centroids)
        distance_matrix = np.stack(
            [squared_distances(centroids, centroid) for centroid in centroids]
        )
        neighbours = np.argsort(distance_matrix, axis=1, kind="stable").astype(np.int32)
        return cls(
            centroids,
            neighbours,
            np.take_along_axis(distance_matrix, neighbours, axis=1),
        )

    def nearest(self, points: np.ndarray) -> ClusterAssignment:
        """Find the nearest centroid for each row of ``points``, breaking ties by the lowest centroid index."""
        batch_count = max(
            1, math.ceil(len(points) * len(self.centroids) / VISITED_CELLS)
        )
        batch_results = map(
            self._search, np.array_split(to_overflow_safe(points), batch_count)
        )
        return ClusterAssignment(*map(np.concatenate, zip(*batch_results, strict=True)))

    def _search(self, points: np.ndarray) -> ClusterAssignment:
        """Advance all searches through their neighbour lists in lockstep until each exceeds its distance bound."""
        centroid_count = len(self.centroids)
        active = np.arange(len(points))
        sums = self.centroids.sum(axis=1)
        # Vectors with similar component sums tend to be close, which gives a cheap initial guess.
        best = np.argsort(sums)[
            np.minimum(
                np.searchsorted(np.sort(sums), points.sum(axis=1)), centroid_count - 1
            )
        ]
        best_dist = squared_distances(points, self.centroids[best])
        position = np.zeros(len(points), np.intp)
        visited = np.zeros((len(points), centroid_count), bool)
        visited[active, best] = True
        while len(active := active[position[active] < centroid_count]):
            # The bound is inclusive because a centroid at exactly twice the distance can still tie.
            active = active[
                self.distances[best[active], position[active]] <= 4 * best_dist[active]
            ]
            candidates = self.neighbours[best[active], position[active]]
            position[active] += 1
            is_unvisited = ~visited[active, candidates]
            rows = active[is_unvisited]
            candidates = candidates[is_unvisited]
            visited[rows, candidates] = True
            new_dist = squared_distances(points[rows], self.centroids[candidates])
            is_closer = (new_dist < best_dist[rows]) | (new_dist == best_dist[rows]) & (
                candidates < best[rows]
            )
            improved = rows[is_closer]
            best[improved], best_dist[improved], position[improved] = (
                candidates[is_closer],
                new_dist[is_closer],
                0,
            )
        return ClusterAssignment(best, best_dist, visited.sum(axis=1))
