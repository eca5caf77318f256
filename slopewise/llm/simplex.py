"""The n-simplex projection (Connor, Vadicamo and Rabitti, 2017) of integer vectors.

The pairwise distances of n pivots define a base simplex in n - 1 dimensions. A vector's distances
to the pivots determine a point above that base, its *apex*. The distance between two apexes is a
lower bound on the distance between their vectors when they lie on the same side of the base, and an
upper bound on opposite sides. Both bounds need only n coordinates, whatever the vector dimension.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Minimum pivot altitude as a fraction of the first edge length. Lower pivots would only add noise.
_MIN_ALTITUDE = 1e-2
# Widen bounds by this fraction of the squared lengths involved, well above any rounding error.
_BOUND_TOLERANCE = 1e-5


def squared_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each row. Exact for integer input."""
    return np.einsum("ij,ij->i", vectors, vectors)


class Assignment(NamedTuple):
    """Each vector's nearest centroid, squared distance to it, and number of exact comparisons."""

    cluster: np.ndarray
    distance: np.ndarray
    compared: np.ndarray


@dataclass(frozen=True)
class Simplex:
    """Affinely independent ``pivots`` and the base vertices (``corners``) of all but the first."""

    pivots: np.ndarray
    corners: np.ndarray

    @classmethod
    def spanning(cls, candidates: np.ndarray, max_pivots: int) -> "Simplex":
        """Build a simplex from up to ``max_pivots`` candidates, chosen greedily by altitude."""
        simplex = cls(candidates[:1], np.empty((0, 0)))
        while len(simplex.pivots) < max_pivots:
            apexes = simplex.apexes(candidates)
            best_idx = apexes[:, -1].argmax()
            if apexes[best_idx, -1] <= _MIN_ALTITUDE * simplex.corners[:1].sum():
                break
            corners = np.vstack(
                [np.pad(simplex.corners, [(0, 0), (0, 1)]), apexes[best_idx]]
            )
            simplex = cls(np.vstack([simplex.pivots, candidates[best_idx]]), corners)
        return simplex

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """Project vectors to one coordinate per pivot; the last is the altitude above the base."""
        squared_distances = np.array(
            [squared_norms(vectors - pivot) for pivot in self.pivots]
        )
        dot_products = (
            squared_distances[0]
            - squared_distances[1:]
            + squared_norms(self.corners)[:, None]
        ) / 2
        base_coords = np.linalg.solve(self.corners, dot_products).T
        altitudes = np.sqrt(
            np.maximum(squared_distances[0] - squared_norms(base_coords), 0)
        )
        return np.column_stack([base_coords, altitudes])

    def bounds(
        self, apexes: np.ndarray, other_apexes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on the pairwise squared distances between two sets."""
        norm_sums = squared_norms(apexes)[:, None] + squared_norms(other_apexes)
        midpoint = norm_sums - 2 * apexes[:, :-1] @ other_apexes[:, :-1].T
        margin = 2 * np.outer(apexes[:, -1], other_apexes[:, -1])
        margin += _BOUND_TOLERANCE * (norm_sums + np.square(self.corners[:1]).sum())
        return midpoint - margin, midpoint + margin

    def assign(
        self, vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray
    ) -> Assignment:
        """Assign each vector to its exact nearest centroid, breaking ties by lowest index.

        The distance to the centroid with the smallest upper bound is computed first. Any other
        centroid is pruned if its lower bound exceeds the best distance so far.
        """
        lower, upper = self.bounds(apexes, self.apexes(centroids))
        all_rows = np.arange(len(vectors))
        cluster = upper.argmin(axis=1)
        distance = squared_norms(vectors - centroids[cluster])
        lower[all_rows, cluster] = np.inf
        n_comparisons = np.ones(len(vectors), np.int32)
        for cluster_id, centroid in enumerate(centroids):
            rows = np.flatnonzero(lower[:, cluster_id] <= distance)
            exact = squared_norms(vectors[rows] - centroid)
            best = distance[rows]
            is_better = (exact < best) | (exact == best) & (cluster_id < cluster[rows])
            cluster[rows[is_better]], distance[rows[is_better]] = (
                cluster_id,
                exact[is_better],
            )
            n_comparisons[rows] += 1
        return Assignment(cluster.astype(np.int32), distance, n_comparisons)
