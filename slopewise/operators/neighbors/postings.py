"""Candidate generation for sparse vectors, using posting lists with score upper bounds.

Each axis has one posting list for positive values and one for negative values, sorted by descending
magnitude. The next unread weight bounds that list's contribution to the score of any unseen item.
A query scans its lists only until those bounds sum to less than its score threshold, and the
remaining items are never scored (Fagin, Lotem and Naor, 2001; Turtle and Flood, 1995). The better
its current hits, the earlier the scan terminates.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from slopewise.operators.neighbors.geometry import Metric

_STOPS = 40
_PRICES = 64
_MIN_HEAD_SIZE = 8
_TERMS_PER_STEP = 1 << 18
# Cost of looking up one term for one pair, relative to one term of a matrix product.
_TERM_COST = 100


class _Terms(NamedTuple):
    """Non-zero elements of queries with the same term count, one row per query."""

    rows: np.ndarray
    axes: np.ndarray
    weights: np.ndarray

    @property
    def lists(self) -> np.ndarray:
        return 2 * self.axes + (self.weights < 0)

    @property
    def squares(self) -> np.ndarray:
        return np.square(self.weights).sum(axis=1)


class PostingLists:
    """Inverted index over a block of vectors, not all zero. ``scored`` counts evaluated pairs."""

    def __init__(self, vectors: np.ndarray, metric: Metric):
        self.scored, self._metric = 0, metric
        self._columns = np.ascontiguousarray(vectors.T)
        self._squares = np.einsum("ij,ij->i", vectors, vectors)
        axes, items = np.nonzero(self._columns)
        values = self._columns[axes, items]
        list_ids = 2 * axes + (values < 0)
        order = np.lexsort((-np.abs(values), list_ids))
        self._items = items[order]
        weights = np.abs(values)[order]
        self._sizes = np.bincount(list_ids, minlength=2 * vectors.shape[1])
        self._starts = np.cumsum(self._sizes) - self._sizes

        # For each list and penalty level, find the scan depth minimizing depth + penalty * bound.
        cutoffs = (
            np.unique(np.geomspace(1, len(vectors) + 2, _STOPS).astype(np.int64)) - 1
        )
        depths = np.minimum(cutoffs, self._sizes[:, None])
        next_weights = weights.take(self._starts[:, None] + depths, mode="clip")
        bounds = np.where(depths < self._sizes[:, None], next_weights, 0.0)
        penalties = 2 ** (np.arange(_PRICES) / 2) / weights.max()
        best = np.column_stack(
            [(depths + penalty * bounds).argmin(axis=1) for penalty in penalties]
        )
        self._depths, self._bounds = (
            np.take_along_axis(x, best, 1) for x in (depths, bounds)
        )

    def scan(
        self,
        points: np.ndarray,
        limits: np.ndarray,
        sq_radius: np.ndarray,
        resolved: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield pairs that include each query's ``limits`` nearest items within ``sq_radius``.

        Marks queries as ``resolved`` in place, except where the bounds prune too few items.
        """
        term_counts = np.count_nonzero(points, axis=1)
        for num_terms in np.unique(term_counts[term_counts > 0]).tolist():
            rows = np.flatnonzero(term_counts == num_terms)
            axes = np.nonzero(points[rows])[1].reshape(len(rows), num_terms)
            terms = _Terms(rows, axes, points[rows[:, None], axes])
            max_postings = self._columns.size / (_TERM_COST * num_terms)

            # For queries with no hits yet, seed the radius from the first postings of each list.
            seed_depths = np.minimum(
                self._sizes[terms.lists], limits[rows, None].clip(min=_MIN_HEAD_SIZE)
            )
            seed_depths[
                np.isfinite(sq_radius[rows]) | (seed_depths.sum(axis=1) > max_postings)
            ] = 0
            for _ in self._read(terms, seed_depths, limits, sq_radius):
                pass

            depths, feasible = self._plan(terms, sq_radius[rows])
            resolved[rows] = feasible & (depths.sum(axis=1) <= max_postings)
            yield from self._read(
                terms, depths * resolved[rows, None], limits, sq_radius
            )

    def _plan(
        self, terms: _Terms, sq_radius: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return scan depths at the lowest feasible penalty level, and whether one exists."""
        min_score = (terms.squares + self._squares.min() - sq_radius) / 2 - self._error(
            terms
        )
        list_ids = terms.lists
        weights = np.abs(terms.weights)
        offsets = np.rint(2 * np.log2(weights.max(axis=1)[:, None] / weights)).astype(
            np.int64
        )

        def get_indices(level: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            return list_ids, (level[:, None] - offsets).clip(0, _PRICES - 1)

        def is_feasible(level: np.ndarray) -> np.ndarray:
            return (
                np.einsum("ij,ij->i", self._bounds[get_indices(level)], weights)
                < min_score
            )

        level, step = np.full(len(min_score), _PRICES - 1), _PRICES
        while step := step // 2:
            level -= step * is_feasible(level - step)
        return self._depths[get_indices(level)], is_feasible(level)

    def _read(
        self,
        terms: _Terms,
        depths: np.ndarray,
        limits: np.ndarray,
        sq_radius: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Score the first ``depths`` items of each list and tighten ``sq_radius`` in place."""
        num_items = len(self._squares)
        sq_norms = terms.squares
        error = self._error(terms)
        starts = self._starts[terms.lists]
        col_offsets = terms.axes * num_items
        totals = depths.sum(axis=1)
        splits = (
            np.flatnonzero(
                np.diff(np.cumsum(totals) * depths.shape[1] // _TERMS_PER_STEP)
            )
            + 1
        )
        for batch in np.split(np.arange(len(totals)), splits):
            lengths = depths[batch].ravel()
            query_rows = np.repeat(batch, totals[batch])
            offsets = np.repeat(
                starts[batch].ravel() - np.cumsum(lengths) + lengths, lengths
            )
            items = self._items[offsets + np.arange(len(query_rows))]
            values = self._columns.take(
                col_offsets.take(query_rows, axis=0) + items[:, None]
            )
            scores = np.einsum(
                "ij,ij->i", values, terms.weights.take(query_rows, axis=0)
            )
            self.scored += len(items)

            min_sq_dist = (
                sq_norms[query_rows]
                + self._squares[items]
                - 2 * scores
                - error[query_rows]
            )
            matches = np.flatnonzero(min_sq_dist <= sq_radius[terms.rows[query_rows]])
            matches = matches[
                np.unique(
                    query_rows[matches] * num_items + items[matches], return_index=True
                )[1]
            ]
            matches = matches[np.lexsort((min_sq_dist[matches], query_rows[matches]))]
            rows = terms.rows[query_rows[matches]]
            is_kth = (
                np.arange(1, len(rows) + 1) - np.searchsorted(rows, rows)
                == limits[rows]
            )
            new_sq_radius = self._metric.reach(
                min_sq_dist[matches[is_kth]] + 2 * error[query_rows[matches[is_kth]]]
            )
            sq_radius[rows[is_kth]] = np.minimum(sq_radius[rows[is_kth]], new_sq_radius)
            in_range = min_sq_dist[matches] <= sq_radius[rows]
            yield rows[in_range], items[matches[in_range]]

    def _error(self, terms: _Terms) -> np.ndarray:
        return 1e-12 * (terms.squares + self._squares.max())
