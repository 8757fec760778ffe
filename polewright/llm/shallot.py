"""Nearest-centroid assignment for integer vectors, using Shallot (Borgelt, "Even Faster Exact k-Means", 2020).

Each vector tracks its two nearest centroids, an upper bound on its distance to the first and a lower bound on its
distance to all others. Bounds are floats rounded outwards, and they prune only centroids that are strictly
farther. The remaining candidates are compared by exact squared distance, so ties are always detected.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Safety factors that loosen a bound by far more than its floating-point rounding error.
_UP, _DOWN = 1 + 1e-12, 1 - 1e-12


class Bounds(NamedTuple):
    """Per-vector cluster assignments and distance bounds, carried between iterations."""

    cluster: np.ndarray
    second: np.ndarray
    upper: np.ndarray
    lower: np.ndarray

    @classmethod
    def unknown(cls, count: int) -> Bounds:
        return cls(
            np.zeros(count, np.int32),
            np.ones(count, np.int32),
            np.full(count, np.inf),
            np.zeros(count),
        )


@dataclass(frozen=True)
class Centroids:
    """Centroid ``points``, the distance each last ``moved``, and their ``neighbours`` sorted by distance (``gaps``)."""

    points: np.ndarray
    moved: np.ndarray
    neighbours: np.ndarray
    gaps: np.ndarray

    @classmethod
    def at(cls, points: np.ndarray, before: np.ndarray) -> Centroids:
        pairwise_distances = (
            np.sqrt([squared_distances(points, point) for point in points]) * _DOWN
        )
        np.fill_diagonal(pairwise_distances, np.inf)
        neighbours = np.argsort(pairwise_distances, axis=1, kind="stable")[
            :, :-1
        ].astype(np.int32)
        shifts = np.sqrt(squared_distances(points, before)) * _UP
        return cls(
            points,
            shifts,
            neighbours,
            np.take_along_axis(pairwise_distances, neighbours, axis=1),
        )

    def distances(self, vectors: np.ndarray, clusters: np.ndarray) -> np.ndarray:
        """Return the squared distance from each vector to its corresponding centroid in ``clusters``."""
        return squared_distances(vectors, self.points[clusters])

    def assign(self, vectors: np.ndarray, before: Bounds) -> Bounds:
        """Assign each vector to its nearest centroid, given its previous bounds. Ties go to the lower index."""
        if vectors.shape[1] != self.points.shape[1]:
            raise ValueError(
                "The vectors and the centroids differ in their number of components"
            )
        if len(self.points) == 1:
            return before
        second_most_moved, most_moved = np.argsort(self.moved)[-2:]
        max_other_shift = self.moved[
            np.where(before.cluster == most_moved, second_most_moved, most_moved)
        ]
        upper = (before.upper + self.moved[before.cluster]) * _UP
        lower = before.lower * _DOWN - max_other_shift
        bounds = Bounds(before.cluster.copy(), before.second.copy(), upper, lower)

        prune_threshold = np.maximum(lower, self.gaps[before.cluster, 0] / 2)
        rows = np.flatnonzero(upper >= prune_threshold)
        current_dists = self.distances(vectors[rows], before.cluster[rows])
        upper[rows] = np.sqrt(current_dists) * _UP
        needs_search = upper[rows] >= prune_threshold[rows]
        rows = rows[needs_search]
        new_bounds = self._search(
            vectors[rows],
            before.cluster[rows],
            current_dists[needs_search],
            before.second[rows],
        )
        for column, values in zip(bounds, new_bounds):
            column[rows] = values
        return bounds

    def _search(
        self,
        vectors: np.ndarray,
        cluster: np.ndarray,
        distance: np.ndarray,
        second: np.ndarray,
    ) -> Bounds:
        """Find the two nearest centroids by scanning the sorted neighbours of the closer of the previous two.

        A candidate must lie in a ball around that starting centroid, whose radius is the vector's distance to the
        start plus its distance to the current second nearest. The ball shrinks whenever a nearer centroid is found.
        """
        nearest = _NearestTwoCentroids(cluster, distance)
        rows = np.arange(len(vectors))
        nearest.offer(rows, second, self.distances(vectors, second))
        (start, initial_second), start_distance = nearest.clusters.copy(), np.sqrt(
            nearest.distances[0]
        )
        for rank in range(self.neighbours.shape[1]):
            radius = (start_distance[rows] + np.sqrt(nearest.distances[1, rows])) * _UP
            rows = rows[self.gaps[start[rows], rank] <= radius]
            if not len(rows):
                break
            rows_to_check = rows[
                self.neighbours[start[rows], rank] != initial_second[rows]
            ]
            candidates = self.neighbours[start[rows_to_check], rank]
            nearest.offer(
                rows_to_check,
                candidates,
                self.distances(vectors[rows_to_check], candidates),
            )
        return Bounds(
            *nearest.clusters,
            np.sqrt(nearest.distances[0]) * _UP,
            np.sqrt(nearest.distances[1]) * _DOWN,
        )


class _NearestTwoCentroids:
    """The two nearest centroids seen so far for each vector, with their squared distances."""

    def __init__(self, clusters: np.ndarray, distances: np.ndarray) -> None:
        self.clusters = np.stack([clusters, clusters])
        self.distances = np.stack(
            [distances, np.full_like(distances, np.iinfo(np.int64).max)]
        )

    def offer(
        self, rows: np.ndarray, clusters: np.ndarray, distances: np.ndarray
    ) -> None:
        min_distances = self.distances[0, rows]
        is_nearest = (distances < min_distances) | (
            (distances == min_distances) & (clusters < self.clusters[0, rows])
        )
        is_second = ~is_nearest & (distances < self.distances[1, rows])
        for current, candidate in (
            (self.clusters, clusters),
            (self.distances, distances),
        ):
            current[1, rows[is_nearest]] = current[0, rows[is_nearest]]
            current[0, rows[is_nearest]], current[1, rows[is_second]] = (
                candidate[is_nearest],
                candidate[is_second],
            )


def squared_distances(vectors: np.ndarray, others: np.ndarray) -> np.ndarray:
    differences = vectors - others
    return np.einsum("ij,ij->i", differences, differences)
