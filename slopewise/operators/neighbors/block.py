"""Exact top-k search for one batch of queries against the items in a single task.

A scanner generates candidates using a k-d tree for large sets of low-dimensional vectors, posting
lists for sparse vectors, or matrix multiplication otherwise. Candidates are then ranked by exact
distance, giving the same result as a brute-force search.
"""

from collections.abc import Iterator
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.operators.batches import to_matrix, to_contiguous_array
from slopewise.operators.neighbors.geometry import MAX_BOXED_WIDTH, Metric, KDTree
from slopewise.operators.neighbors.postings import PostingLists

_MIN_ROWS_FOR_TREE = 4_000
_MIN_ROWS_FOR_POSTINGS = 256
_MAX_DENSITY_FOR_POSTINGS = 1 / 3
_LEAF_ROWS = 48
_SCRATCH_VALUES = 1 << 21


class Hits(NamedTuple):
    """Search results as parallel arrays of query row, rank, item position and distance."""

    row: np.ndarray
    rank: np.ndarray
    position: np.ndarray
    distance: np.ndarray


Pairs = tuple[np.ndarray, np.ndarray]

_NO_ROWS = np.empty(0, dtype=np.int64)


class Block:
    """An in-memory block of searchable items, sorted by key so that the lower position breaks ties.

    Vectors that are already sorted by key are not copied.
    """

    def __init__(self, items: pa.Table, metric: Metric):
        order = argsort_by_key(items)
        self.keys = to_contiguous_array(items["item"]).take(order)
        self.vectors = to_matrix(items["vector"])
        if not np.array_equal(order, np.arange(len(order))):
            self.vectors = self.vectors[order.to_numpy()]
        self.metric = metric
        self._earlier_copies = _count_preceding_duplicates(self.vectors)
        self._scanners: dict[int, _TreeScanner | _SparseScanner | _ProductScanner] = {}

    @property
    def scored(self) -> int:
        """The number of query-item pairs scored so far."""
        return sum(scanner.scored for scanner in self._scanners.values())

    def search(
        self, queries: pa.Table, keep_ties: bool
    ) -> tuple[np.ndarray, pa.StructArray]:
        """Find neighbours for ``vector, k, skip`` rows, where ``skip`` lists items to exclude.

        Returns the query row index and ``rank, item, distance`` of each hit. If the queries have a
        ``within`` column, hits beyond that distance may be omitted.
        """
        points = to_matrix(queries["vector"])
        excluded_pairs = self._skipped(to_contiguous_array(queries["skip"]))
        max_distance = (
            queries["within"].to_numpy() if "within" in queries.column_names else np.inf
        )
        hits = self.nearest(
            points, queries["k"].to_numpy(), excluded_pairs, keep_ties, max_distance
        )
        columns = [
            hits.rank.astype(np.int32),
            self.keys.take(hits.position),
            hits.distance,
        ]
        return hits.row, pa.StructArray.from_arrays(
            columns, ["rank", "item", "distance"]
        )

    def nearest(
        self,
        points: np.ndarray,
        k: np.ndarray,
        excluded_pairs: np.ndarray = _NO_ROWS,
        keep_ties: bool = False,
        max_distance: np.ndarray | float = np.inf,
    ) -> Hits:
        """Return the ``k[i]`` nearest items for each ``points[i]``.

        ``excluded_pairs`` must be sorted ascending and encoded as ``row * num_items + position``.
        """
        num_items = len(self.vectors)
        depth = np.minimum(
            k + np.bincount(excluded_pairs // num_items, minlength=len(points)),
            num_items,
        )
        results = [Hits(_NO_ROWS, _NO_ROWS, _NO_ROWS, np.empty(0))]
        max_distance = np.broadcast_to(max_distance, len(points))
        radius = self.metric.reach(self.metric.separation(max_distance) * (1 + 1e-12))
        for rows, positions in self._shortlists(points, depth, radius, keep_ties):
            if len(excluded_pairs):
                pairs = rows * num_items + positions
                allowed = (
                    excluded_pairs.take(
                        np.searchsorted(excluded_pairs, pairs), mode="clip"
                    )
                    != pairs
                )
                rows = rows[allowed]
                positions = positions[allowed]
            hits = rank_hits(
                rows, positions, self._measure(points, rows, positions), keep_ties
            )
            keep_mask = (hits.rank <= k[hits.row]) & (
                hits.distance <= max_distance[hits.row]
            )
            results.append(Hits(*(column[keep_mask] for column in hits)))
        return Hits(*map(np.concatenate, zip(*results, strict=True)))

    def _skipped(self, skip: pa.ListArray) -> np.ndarray:
        if not len(skip.flatten()):
            return _NO_ROWS
        rows = np.repeat(np.arange(len(skip)), skip.value_lengths().to_numpy())
        positions = pc.index_in(skip.flatten(), self.keys).fill_null(-1).to_numpy()
        return np.unique((rows * len(self.keys) + positions)[positions >= 0])

    def _shortlists(
        self, points: np.ndarray, depth: np.ndarray, radius: np.ndarray, keep_ties: bool
    ) -> Iterator[Pairs]:
        """Yield candidates, bucketing queries by depth so that deep searches do not slow the rest.

        Only the first ``depth`` duplicates of a vector can be returned, so the rest are skipped.
        """
        max_copies = int(self._earlier_copies.max()) + 1
        depth_buckets = 4 ** ((np.frexp(depth)[1].astype(np.int64) + 1) // 2)
        for bucket_depth in np.unique(depth_buckets).tolist():
            copy_limit = (
                max_copies if keep_ties else min(max_copies, max(bucket_depth, 16))
            )
            bucket_rows = np.flatnonzero(depth_buckets == bucket_depth)
            for batch_rows in (
                bucket_rows[batch]
                for batch in _batch_slices(len(bucket_rows), 2 * points.shape[1])
            ):
                scan_args = points[batch_rows], depth[batch_rows], radius[batch_rows]
                for rows, positions in self._scanner(copy_limit).scan(*scan_args):
                    yield batch_rows[rows], positions

    def _scanner(
        self, copy_limit: int
    ) -> "_TreeScanner | _SparseScanner | _ProductScanner":
        """Return a cached scanner over the first ``copy_limit`` occurrences of each vector.

        The scanner yields (query row, item position) pairs, with all pairs of a query in one batch.
        They include the query's ``depth`` nearest items and any ties, provided they lie within its
        squared ``radius``.
        """
        if copy_limit not in self._scanners:
            positions = np.flatnonzero(self._earlier_copies < copy_limit)
            if self.vectors.shape[1] <= MAX_BOXED_WIDTH:
                scanner_cls = (
                    _TreeScanner
                    if len(positions) >= _MIN_ROWS_FOR_TREE
                    else _ProductScanner
                )
            else:
                density = np.count_nonzero(self.vectors) / self.vectors.size
                scanner_cls = (
                    _SparseScanner
                    if 0 < density <= _MAX_DENSITY_FOR_POSTINGS
                    else _ProductScanner
                )
            vectors = (
                self.vectors
                if len(positions) == len(self.vectors)
                else self.vectors[positions]
            )
            self._scanners[copy_limit] = scanner_cls(vectors, positions, self.metric)
        return self._scanners[copy_limit]

    def _measure(
        self, points: np.ndarray, rows: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        distance = np.empty(len(rows))
        for batch in _batch_slices(len(rows), 16 * points.shape[1]):
            left = points[rows[batch]]
            right = self.vectors[positions[batch]]
            distance[batch] = self.metric.distances(left, right)
        return distance


class _TreeScanner:
    """Bounds each query's radius using nearby k-d tree leaves, then scans all leaves within it."""

    def __init__(self, vectors: np.ndarray, positions: np.ndarray, metric: Metric):
        self._tree = KDTree(vectors, _LEAF_ROWS)
        self._metric = metric
        self.scored = 0
        # Pad each leaf with points at infinity, and add a fully padded sentinel leaf for index -1.
        num_leaves = len(self._tree.leaves) + 1
        self._positions = np.full((num_leaves, _LEAF_ROWS), -1)
        self._columns = np.full((num_leaves, vectors.shape[1], _LEAF_ROWS), np.inf)
        for leaf, rows in enumerate(self._tree.leaves):
            self._positions[leaf, : len(rows)] = positions[rows]
            self._columns[leaf, :, : len(rows)] = vectors[rows].T

    def scan(
        self, points: np.ndarray, depth: np.ndarray, radius: np.ndarray
    ) -> Iterator[Pairs]:
        radius = np.minimum(
            radius, self._reach(self._radius(points, depth, 4 + depth.max() // 8))
        )

        def shrink_radius(
            rows: np.ndarray, item_counts: np.ndarray, sq_distances: np.ndarray
        ) -> None:
            """Shrink the radius of ``rows``, given ``item_counts`` items within ``sq_distances``."""
            has_enough = item_counts >= depth[rows]
            np.minimum.at(
                radius, rows[has_enough], self._reach(sq_distances[has_enough])
            )

        for rows, leaves in self._tree.within(points, radius, shrink_radius):
            sq_distances = self._squared_distances(points[rows], leaves)
            self.scored += sq_distances.size
            item_counts = np.minimum(depth[rows], _LEAF_ROWS)
            shrink_radius(rows, item_counts, _kth_smallest(sq_distances, item_counts))
            pair, slot = np.divmod(
                np.flatnonzero(sq_distances <= radius[rows, None]), _LEAF_ROWS
            )
            yield rows[pair], self._positions[leaves[pair], slot]

    def _reach(self, sq_distances: np.ndarray) -> np.ndarray:
        return self._metric.reach(sq_distances * (1 + 1e-12))

    def _radius(
        self, points: np.ndarray, depth: np.ndarray, num_leaves: int
    ) -> np.ndarray:
        radius = np.empty(len(points))
        for batch in _batch_slices(len(points), 8 * num_leaves * self._columns[0].size):
            near_leaves = self._tree.near_leaves(points[batch], num_leaves)
            sq_distances = self._squared_distances(
                points[batch, None], near_leaves
            ).reshape(len(near_leaves), -1)
            radius[batch] = _kth_smallest(sq_distances, depth[batch])
        unbounded = np.flatnonzero(np.isinf(radius))
        if len(unbounded):
            radius[unbounded] = self._radius(
                points[unbounded], depth[unbounded], 4 * num_leaves
            )
        return radius

    def _squared_distances(self, points: np.ndarray, leaves: np.ndarray) -> np.ndarray:
        offsets = self._columns.take(leaves, axis=0)
        offsets -= points[..., None]
        return np.einsum("...ij,...ij->...j", offsets, offsets)


class _SparseScanner:
    """Uses posting lists if enough queries amortise their cost, falling back to a matrix product."""

    def __init__(self, vectors: np.ndarray, positions: np.ndarray, metric: Metric):
        self._vectors = vectors
        self._positions = positions
        self._metric = metric
        self.scored = 0

    @cached_property
    def _lists(self) -> PostingLists:
        return PostingLists(self._vectors, self._metric)

    @cached_property
    def _product(self) -> "_ProductScanner":
        return _ProductScanner(self._vectors, self._positions, self._metric)

    def scan(
        self, points: np.ndarray, depth: np.ndarray, radius: np.ndarray
    ) -> Iterator[Pairs]:
        answered = np.zeros(len(points), dtype=bool)
        if min(len(points), len(self._vectors)) >= _MIN_ROWS_FOR_POSTINGS:
            scored_before = self._lists.scored
            for rows, items in self._lists.scan(points, depth, radius, answered):
                yield rows, self._positions[items]
            self.scored += self._lists.scored - scored_before
        if len(remaining := np.flatnonzero(~answered)):
            self.scored += len(remaining) * len(self._vectors)
            for rows, positions in self._product.scan(
                points[remaining], depth[remaining], radius[remaining]
            ):
                yield remaining[rows], positions


class _ProductScanner:
    """Scores all pairs in single precision, with a margin for floating-point error.

    The score is ``|x|^2 - 2 q.x``: the squared distance minus the query's squared norm ``|q|^2``.
    """

    def __init__(self, vectors: np.ndarray, positions: np.ndarray, metric: Metric):
        self._positions = positions
        self._metric = metric
        self.scored = 0
        self._origin = np.median(vectors[:: 1 + len(vectors) // 64], axis=0)
        self._unit = float(np.ptp(vectors, axis=0).max()) or 1.0
        self._relative_error = (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)
        self._terms = self._normalised(vectors)
        self._terms[:, -1] = np.einsum(
            "ij,ij->i", self._terms[:, :-1], self._terms[:, :-1]
        )
        self._terms[:, :-1] *= -2

    def scan(
        self, points: np.ndarray, depth: np.ndarray, radius: np.ndarray
    ) -> Iterator[Pairs]:
        for batch in _batch_slices(len(points), len(self._terms)):
            queries = self._normalised(points[batch])
            sq_norms = np.square(queries[:, :-1], dtype=np.float64).sum(axis=1)
            scores = queries @ self._terms.T
            self.scored += scores.size
            # Top-k selection costs more than the product, so skip it if the radius leaves few candidates.
            in_radius = scores <= self._highest_score(sq_norms, radius[batch])
            if np.count_nonzero(in_radius) > 2 * depth[batch].sum():
                kth_bound = self._with_margin(
                    sq_norms,
                    np.maximum(_kth_smallest(scores, depth[batch]) + sq_norms, 0),
                )
                search_radius = np.minimum(
                    radius[batch], self._metric.reach(kth_bound * self._unit**2)
                )
                in_radius = scores <= self._highest_score(sq_norms, search_radius)
            rows, columns = np.divmod(np.flatnonzero(in_radius), len(self._terms))
            yield batch.start + rows, self._positions[columns]

    def _with_margin(
        self, sq_norms: np.ndarray, sq_distances: np.ndarray
    ) -> np.ndarray:
        return (
            sq_distances
            + self._relative_error * (8 * sq_norms + 2 * sq_distances)
            + 1e-30
        )

    def _highest_score(self, sq_norms: np.ndarray, radius: np.ndarray) -> np.ndarray:
        limit = self._with_margin(sq_norms, radius / self._unit**2) - sq_norms
        return np.minimum(limit, np.finfo(np.float32).max).astype(np.float32)[:, None]

    def _normalised(self, vectors: np.ndarray) -> np.ndarray:
        augmented = np.ones((len(vectors), vectors.shape[1] + 1), dtype=np.float32)
        for batch in _batch_slices(len(vectors), 8 * vectors.shape[1]):
            augmented[batch, :-1] = (vectors[batch] - self._origin) / self._unit
        return augmented


def _kth_smallest(values: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Return the ``rank[i]``-th smallest value of each row ``i``."""
    smallest = np.sort(
        np.partition(values, rank.max() - 1, axis=1)[:, : rank.max()], axis=1
    )
    return smallest[np.arange(len(smallest)), rank - 1]


def _batch_slices(num_rows: int, values_per_row: int) -> list[slice]:
    batch_size = max(1, _SCRATCH_VALUES // max(values_per_row, 1))
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]


def _run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return, for each row, the start index of its run of equal values across all ``columns``."""
    starts = np.arange(len(columns[0]))
    starts[1:][
        np.logical_and.reduce([column[1:] == column[:-1] for column in columns])
    ] = 0
    return np.maximum.accumulate(starts)


def argsort_by_key(items: pa.Table) -> pa.Array:
    """Return the indices that sort the rows by ascending ``item``, which may be a struct."""
    key_parts = items.select(["item"]).flatten()
    return pc.sort_indices(
        key_parts, [(name, "ascending") for name in key_parts.column_names]
    )


def rank_hits(
    rows: np.ndarray, positions: np.ndarray, distance: np.ndarray, ties: bool
) -> Hits:
    """Rank each query's hits by distance and position, or by distance alone if ``ties`` is set."""
    order = np.lexsort((positions, distance, rows))
    rows = rows[order]
    positions = positions[order]
    distance = distance[order]
    global_rank = _run_starts(rows, distance) if ties else np.arange(len(rows))
    return Hits(rows, global_rank - _run_starts(rows) + 1, positions, distance)


def _count_preceding_duplicates(vectors: np.ndarray) -> np.ndarray:
    row_type = pa.binary(vectors.itemsize * vectors.shape[1])
    rows = pa.Array.from_buffers(row_type, len(vectors), [None, pa.py_buffer(vectors)])
    order = pc.sort_indices(rows).to_numpy()
    previous = np.roll(order, 1)
    is_new = np.empty(len(vectors), dtype=bool)
    for batch in _batch_slices(len(vectors), 8 * vectors.shape[1]):
        is_new[batch] = (vectors[order[batch]] != vectors[previous[batch]]).any(axis=1)
    duplicate_counts = np.empty(len(vectors), dtype=np.int64)
    duplicate_counts[order] = np.arange(len(vectors)) - _run_starts(np.cumsum(is_new))
    return duplicate_counts
