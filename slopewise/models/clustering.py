"""Evaluate cluster centres against weighted points. Any number of centre sets share each pass."""

import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from slopewise.functions.vectors import MAX_UNROLLED_WIDTH
from slopewise.models.registry import Model
from slopewise.operators.batches import sum_batches, to_matrix

_DISTANCES_PER_CHUNK = 1 << 21
_METRICS = ("points", "clusters_used", "cost", "silhouette")


@dataclass(frozen=True)
class ClusterSums:
    """Sums of weight, squared distance and displacement over the points assigned to each centre."""

    centres: np.ndarray
    table: np.ndarray

    @classmethod
    def of(
        cls, vectors: np.ndarray, weights: np.ndarray, centres: np.ndarray
    ) -> "ClusterSums":
        """Compute the sums for one batch of points."""
        labels = nearest_centres(vectors, centres)
        offset = (vectors - centres[labels]).T
        terms = [np.ones(len(vectors)), np.square(offset).sum(axis=0), *offset]
        sums = [np.bincount(labels, term * weights, len(centres)) for term in terms]
        return cls(centres, np.column_stack(sums))

    @property
    def weight(self) -> np.ndarray:
        """The number of points in each cluster."""
        return self.table[:, 0]

    @property
    def cost(self) -> float:
        """The sum of squared distances from all points to their centres."""
        return float(self.table[:, 1].sum())

    @property
    def displacement(self) -> np.ndarray:
        """The per-cluster sum of point offsets from the centre."""
        return self.table[:, 2:]

    @property
    def means(self) -> np.ndarray:
        """The mean of each cluster, or its centre if the cluster is empty."""
        return self.centres + self.displacement / self._divisor[:, None]

    @property
    def scatter(self) -> np.ndarray:
        """The per-cluster sum of squared distances to the mean."""
        mean_correction = np.square(self.displacement).sum(axis=1) / self._divisor
        return np.maximum(self.table[:, 1] - mean_correction, 0.0)

    @property
    def _divisor(self) -> np.ndarray:
        return np.where(self.weight > 0, self.weight, 1.0)


@dataclass(frozen=True)
class Clustering:
    """Cluster centres and their metrics over all points. Large centre sets use ``centre_table``."""

    centres: list[list[float]]
    points: int
    clusters_used: int
    cost: float
    silhouette: float | None
    centre_table: DataFrame | None = None

    @property
    def count(self) -> int:
        """The number of centres."""
        return (
            len(self.centres)
            if self.centre_table is None
            else self.centre_table.count()
        )

    def as_model(self, algorithm: str, **hyperparams) -> Model:
        """Convert to a registry ``Model`` with the centres, hyperparameters and metrics."""
        metrics = json.dumps({name: getattr(self, name) for name in _METRICS})
        params = json.dumps({"n_clusters": self.count, **hyperparams})
        model = Model("clustering", algorithm, self.centres, (), params, metrics)
        return replace(model, centre_table=self.centre_table)

    @classmethod
    def from_model(cls, model: Model) -> "Clustering":
        """Restore a clustering from a model created by :meth:`as_model`."""
        return cls(
            model.vectors, **json.loads(model.metrics), centre_table=model.centre_table
        )


def squared_distances(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the squared distance matrix, with one row per centre and one column per vector."""
    if centres.shape[1] > MAX_UNROLLED_WIDTH:
        offsets = (vectors - centre for centre in centres)
        return np.array([np.einsum("ij,ij->i", offset, offset) for offset in offsets])
    total = np.zeros((len(centres), len(vectors)))
    for coords, centre_coords in zip(
        np.ascontiguousarray(vectors.T), centres.T, strict=True
    ):
        total += np.square(coords - centre_coords[:, None])
    return total


def nearest_centres(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""
    chunks = _iter_chunks(vectors, centres)
    return np.concatenate(
        [squared_distances(chunk, centres).argmin(axis=0) for chunk in chunks]
    )


def _iter_chunks(vectors: np.ndarray, centres: np.ndarray) -> Iterator[np.ndarray]:
    """Split vectors into chunks that bound the distance matrix size for any number of centres."""
    size = max(_DISTANCES_PER_CHUNK // len(centres), 1)
    return (
        vectors[start : start + size] for start in range(0, max(len(vectors), 1), size)
    )


def sort_centres(centres: np.ndarray) -> np.ndarray:
    """Sort centres lexicographically so that cluster IDs are reproducible."""
    return centres[np.lexsort(centres.T[::-1])]


def cluster_sums(
    rows: DataFrame, centre_sets: Sequence[np.ndarray]
) -> list[ClusterSums]:
    """Compute the sums for every centre set in one pass over ``features, weight`` rows."""
    if not centre_sets:
        return []

    def aggregate_batch(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        weights = batch["weight"].to_numpy()
        return np.vstack(
            [ClusterSums.of(vectors, weights, c).table for c in centre_sets]
        )

    ends = np.cumsum([len(centres) for centres in centre_sets])
    total = sum_batches(rows, aggregate_batch, (ends[-1], centre_sets[0].shape[1] + 2))
    return list(map(ClusterSums, centre_sets, np.split(total, ends[:-1])))


def evaluate(rows: DataFrame, centre_sets: Sequence[np.ndarray]) -> list[Clustering]:
    """Compute the cost and silhouette score of every centre set in two passes in total."""
    return score(rows, cluster_sums(rows, centre_sets))


def score(rows: DataFrame, fits: Sequence[ClusterSums]) -> list[Clustering]:
    """Add exact silhouette scores to precomputed cluster sums, using one more pass over ``rows``.

    The silhouette uses squared distances. A point's mean squared distance to a cluster follows
    from the cluster's mean and scatter, so no pairwise distances are needed.
    """
    if not fits:
        return []

    def sum_silhouettes(batch: pa.RecordBatch) -> np.ndarray:
        vectors = to_matrix(batch["features"])
        weights = batch["weight"].to_numpy()
        return np.array([_silhouettes(vectors, fit) @ weights for fit in fits])

    results = []
    for fit, total in zip(
        fits, sum_batches(rows, sum_silhouettes, (len(fits),)), strict=True
    ):
        n_points = round(fit.weight.sum())
        n_used = int(np.count_nonzero(fit.weight))
        # Round so that centre sets with identical assignments tie despite floating-point error.
        silhouette = round(float(total / n_points), 12) if n_used > 1 else None
        results.append(
            Clustering(fit.centres.tolist(), n_points, n_used, fit.cost, silhouette)
        )
    return results


def best(candidates: Sequence[Clustering]) -> Clustering:
    """Return the candidate with the highest silhouette score, preferring the first on ties."""
    return max(
        candidates, key=lambda c: -np.inf if c.silhouette is None else c.silhouette
    )


def _silhouettes(vectors: np.ndarray, fit: ClusterSums) -> np.ndarray:
    if np.count_nonzero(fit.weight) < 2:
        return np.zeros(len(vectors))
    return np.concatenate(
        [_chunk_silhouettes(chunk, fit) for chunk in _iter_chunks(vectors, fit.centres)]
    )


def _chunk_silhouettes(vectors: np.ndarray, fit: ClusterSums) -> np.ndarray:
    labels = squared_distances(vectors, fit.centres).argmin(axis=0)
    variance = np.where(fit.weight > 0, fit.scatter / np.maximum(fit.weight, 1), np.inf)
    mean_sq_dists = squared_distances(vectors, fit.means) + variance[:, None]
    assigned_idx = (labels, np.arange(len(vectors)))
    size = fit.weight[labels]
    intra = mean_sq_dists[assigned_idx] * size / np.maximum(size - 1, 1)
    mean_sq_dists[assigned_idx] = np.inf
    inter = mean_sq_dists.min(axis=0)
    denominator = np.maximum(intra, inter)
    is_valid = (size > 1) & (denominator > 0)
    return np.divide(
        inter - intra, denominator, out=np.zeros(len(vectors)), where=is_valid
    )
