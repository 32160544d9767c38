"""The in-memory part of the vector index: balanced centroids and a nearest-neighbour graph for searching them.

Maximum inner product search is reduced to nearest-neighbour search on a sphere with one extra dimension (Bachrach et
al., "Speeding Up the Xbox Recommender System Using a Euclidean Transformation for Inner-Product Spaces", 2014). All
distances are squared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

GRAPH_DEGREE = 24
ENTRY_POINTS = 16
# Fraction of the beam expanded in each search step.
BEAM_FRACTION = 1 / 8
SPLIT_ITERATIONS = 6
# Maximum number of cells in an intermediate matrix for one batch.
MAX_BATCH_CELLS = 1 << 21


def batch_slices(num_rows: int, cells_per_row: int) -> Iterator[slice]:
    batch_size = max(1, MAX_BATCH_CELLS // max(cells_per_row, 1))
    return (
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    )


def augment_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.c_[scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))].astype(
        np.float32
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.maximum(
        np.abs(queries).max(axis=1, keepdims=True), np.finfo(float).tiny
    )
    normalized = scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)
    return np.c_[normalized, np.zeros(len(queries))].astype(np.float32)


def _pairwise_squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        + (targets**2).sum(axis=1)
        - 2 * points @ targets.T,
        0,
    )


def _find_k_nearest(
    points: np.ndarray, targets: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each point's ``k`` nearest targets, nearest first."""
    k = min(k, len(targets))
    indices = np.zeros((len(points), k), np.int64)
    distances = np.zeros((len(points), k), np.float32)
    for rows in batch_slices(len(points), len(targets)):
        pairwise = _pairwise_squared_distances(points[rows], targets)
        nearest = np.argpartition(pairwise, k - 1, axis=1)[:, :k]
        indices[rows] = np.take_along_axis(
            nearest, np.take_along_axis(pairwise, nearest, 1).argsort(axis=1), 1
        )
        distances[rows] = np.take_along_axis(pairwise, indices[rows], 1)
    return indices, distances


def _fit_balanced_centroids(
    points: np.ndarray, num_clusters: int
) -> Iterator[np.ndarray]:
    """Yield the centroids of ``num_clusters`` equal-sized clusters, using recursive balanced 2-means splits.

    The output order preserves locality: centroids that are close in the sequence are close in space.
    """
    if num_clusters == 1:
        yield points.mean(axis=0)
        return
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[-1] - points[0]
    for _ in range(SPLIT_ITERATIONS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    yield from _fit_balanced_centroids(left, num_clusters // 2)
    yield from _fit_balanced_centroids(right, num_clusters - num_clusters // 2)


@dataclass(frozen=True)
class CentroidGraph:
    """k-NN graph with one centroid per posting list. Each also links to its successor to keep the graph connected."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_lists: int) -> CentroidGraph:
        centroids = np.array(list(_fit_balanced_centroids(sample, num_lists)))
        # In high dimensions, cluster means lie near the origin and are closer to each other than to any vector. Project
        # them back onto the unit sphere so that their distances show which posting lists a vector lies between.
        centroids /= np.maximum(
            np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(np.float32).tiny
        )
        # Keep only centroids that are nearest to at least one sample vector, so that no posting list is empty.
        centroids = centroids[np.unique(_find_k_nearest(sample, centroids, 1)[0])]
        node_ids = np.arange(len(centroids))[:, None]
        neighbours = _find_k_nearest(centroids, centroids, GRAPH_DEGREE + 1)[0]
        successors = (node_ids + 1) % len(centroids)
        has_successor_link = (neighbours == successors).any(axis=1, keepdims=True)
        return cls(
            centroids,
            np.c_[neighbours, np.where(has_successor_link, node_ids, successors)],
        )

    def assign(
        self, points: np.ndarray, max_replicas: int, closure_factor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest posting lists and a mask of those it is assigned to.

        A point near a boundary is replicated to lists within ``closure_factor`` times its nearest list's distance. A
        list is pruned if it is closer to an already assigned list than to the point, since queries tend to probe both.
        """
        list_ids, distances = _find_k_nearest(points, self.centroids, 4 * max_replicas)
        is_assigned = distances <= closure_factor * distances[:, :1]
        for rows in batch_slices(len(points), list_ids.shape[1] * points.shape[1]):
            centroids = self.centroids[list_ids[rows]]
            sq_norms = (centroids**2).sum(axis=2)
            centroid_distances = (
                sq_norms[:, :, None]
                + sq_norms[:, None, :]
                - 2 * centroids @ centroids.transpose(0, 2, 1)
            )
            for rank in range(1, list_ids.shape[1]):
                is_redundant = is_assigned[rows, :rank] & (
                    centroid_distances[:, rank, :rank] < distances[rows, rank, None]
                )
                is_assigned[rows, rank] &= ~is_redundant.any(axis=1)
        return list_ids, is_assigned & (is_assigned.cumsum(axis=1) <= max_replicas)

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's approximate ``beam_width`` nearest lists and their distances relative to the nearest."""
        beam_width = min(beam_width, len(self.centroids))
        list_ids = np.zeros((len(queries), beam_width), np.int64)
        distances = np.zeros((len(queries), beam_width), np.float32)
        max_candidates = min(
            len(self.centroids),
            math.ceil(beam_width * BEAM_FRACTION) * self.links.shape[1],
        )
        for rows in batch_slices(
            len(queries), max(len(self.centroids), max_candidates * queries.shape[1])
        ):
            list_ids[rows], distances[rows] = self._walk(queries[rows], beam_width)
        return list_ids, (distances + 1e-6) / (distances[:, :1] + 1e-6)

    def _walk(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first beam search, vectorized over queries, until every node in each beam has been expanded."""
        list_ids = np.zeros((len(queries), beam_width), np.int64)
        distances = np.full((len(queries), beam_width), np.inf, np.float32)
        unexpanded = np.zeros(list_ids.shape, bool)
        visited = np.zeros((len(queries), len(self.centroids)), bool)
        active = np.arange(len(queries))
        nodes_per_step = math.ceil(beam_width * BEAM_FRACTION)
        candidates = np.tile(
            np.arange(0, len(self.centroids), -(-len(self.centroids) // ENTRY_POINTS)),
            (len(queries), 1),
        )
        while len(active):
            candidates.sort(axis=1)
            is_new = ~visited[active[:, None], candidates] & (
                np.diff(candidates, axis=1, prepend=-1) > 0
            )
            query_ids = active[np.nonzero(is_new)[0]]
            node_ids = candidates[is_new]
            visited[query_ids, node_ids] = True
            diffs = self.centroids[node_ids] - queries[query_ids]
            new_distances = np.full(candidates.shape, np.inf, np.float32)
            new_distances[is_new] = np.einsum("ld,ld->l", diffs, diffs)
            top_indices = np.argsort(np.c_[distances[active], new_distances], axis=1)[
                :, :beam_width
            ]
            for state, new_values in (
                (list_ids, candidates),
                (distances, new_distances),
                (unexpanded, is_new),
            ):
                state[active] = np.take_along_axis(
                    np.c_[state[active], new_values], top_indices, 1
                )
            active = active[unexpanded[active].any(axis=1)]
            to_expand = np.argsort(~unexpanded[active], axis=1, kind="stable")[
                :, :nodes_per_step
            ]
            unexpanded[active[:, None], to_expand] = False
            candidates = self.links[list_ids[active[:, None], to_expand]].reshape(
                -1, nodes_per_step * self.links.shape[1]
            )
        return list_ids, distances
