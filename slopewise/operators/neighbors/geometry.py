"""Distance metrics and a k-d tree for pruning nearest-neighbour searches."""

from collections import deque
from collections.abc import Callable, Iterator

import numpy as np

# Distances are reported and ranked at six decimals, so summation order cannot reorder ties.
_ROUNDING_SCALE = 1e6
RESOLUTION = 1 / _ROUNDING_SCALE

# Above this dimensionality, bounding boxes overlap too much for pruning to be effective.
MAX_BOXED_WIDTH = 12

# The last node of a tree is a sentinel, at infinite distance from every point.
_NO_NODE = -1
_PAIRS_PER_STEP = 8_192
_MANY_NODES = 12
_MANY_POINTS = 500

TightenBounds = Callable[[np.ndarray, np.ndarray, np.ndarray], None]


def _round_to_resolution(values: np.ndarray) -> np.ndarray:
    return (
        np.copysign(np.floor(np.abs(values) * _ROUNDING_SCALE + 0.5), values)
        / _ROUNDING_SCALE
        + 0.0
    )


class Euclidean:
    """Euclidean (L2) distance."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rounded distance between corresponding rows."""
        return self.reported(np.square(left - right).sum(axis=1))

    def reported(self, sq_dist: np.ndarray) -> np.ndarray:
        """Convert a squared L2 distance to a rounded distance."""
        return _round_to_resolution(np.sqrt(sq_dist))

    def reach(self, sq_dist: np.ndarray) -> np.ndarray:
        """Return the largest squared L2 distance that can tie with ``sq_dist`` after rounding."""
        return np.square(np.sqrt(sq_dist) + RESOLUTION)

    def separation(self, distance: np.ndarray) -> np.ndarray:
        """Convert a distance in this metric to a squared L2 distance."""
        return np.square(distance)


class Cosine:
    """Negative cosine similarity of unit vectors, which gives the same ranking as L2 distance."""

    def distances(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rounded distance between corresponding rows."""
        return _round_to_resolution(-(left * right).sum(axis=1))

    def reach(self, sq_dist: np.ndarray) -> np.ndarray:
        """Return the largest squared L2 distance that can tie with ``sq_dist`` after rounding."""
        return sq_dist + 2 * RESOLUTION

    def separation(self, distance: np.ndarray) -> np.ndarray:
        """Convert a distance in this metric to a squared L2 distance."""
        return 2 + 2 * distance


Metric = Euclidean | Cosine
EUCLIDEAN = Euclidean()
COSINE = Cosine()


class KDTree:
    """A k-d tree with at most ``leaf_size`` points per leaf and a bounding box for every node.

    Nodes are split at the median of the axis with the largest spread. Duplicate points cannot be
    split by value, so they are halved by count; :meth:`leaf_of` maps them all to their first leaf.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.leaves: list[np.ndarray] = []
        nodes, sizes = [], []
        queue = deque([(np.arange(len(points)), np.ascontiguousarray(points.T))])
        while queue:
            rows, columns = queue.popleft()
            sizes.append(len(rows))
            low = columns.min(axis=1)
            high = columns.max(axis=1)
            if len(rows) <= leaf_size:
                nodes.append(
                    (low, high, 0, np.inf, (len(nodes), _NO_NODE), len(self.leaves))
                )
                self.leaves.append(rows)
                continue
            axis = _choose_split_axis(columns, high - low)
            child = len(nodes) + len(queue) + 1
            threshold, above = _split_at_median(columns[axis])
            nodes.append((low, high, axis, threshold, (child, child + 1), -1))
            queue += [
                (rows[mask], columns.compress(mask, axis=1)) for mask in (~above, above)
            ]
        self._sizes = np.array(sizes)
        infinity = np.full(points.shape[1], np.inf)
        nodes.append((infinity, -infinity, 0, np.inf, (_NO_NODE, _NO_NODE), -1))
        (
            self._low,
            self._high,
            self._axis,
            self._threshold,
            self._children,
            self._leaf,
        ) = map(np.array, zip(*nodes, strict=True))

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the leaf index for each point."""
        rows = np.arange(len(points))
        nodes = np.zeros(len(points), dtype=np.int64)
        while not self._all_leaves(nodes):
            above = points[rows, self._axis[nodes]] > self._threshold[nodes]
            nodes = self._children[nodes, above.astype(np.int64)]
        return self._leaf[nodes]

    def enclose(self, leaves: np.ndarray, low: np.ndarray, high: np.ndarray) -> None:
        """Set the bounding boxes of ``leaves`` and update ancestors; other leaves become empty."""
        nodes = np.flatnonzero(self._leaf >= 0)[leaves]
        self._low[:], self._high[:] = np.inf, -np.inf
        self._low[nodes], self._high[nodes] = low, high
        for node, children in reversed(list(enumerate(self._children))):
            self._low[node] = self._low[children].min(axis=0)
            self._high[node] = self._high[children].max(axis=0)

    def near_leaves(self, points: np.ndarray, beam_width: int) -> np.ndarray:
        """Find up to ``beam_width`` nearby leaves per point by beam search, padding with -1."""
        nodes = np.zeros((len(points), 1), dtype=np.int64)
        while not self._all_leaves(nodes):
            nodes = self._children.take(nodes, axis=0).reshape(len(points), -1)
            if nodes.shape[1] > beam_width:
                closest = np.argsort(self._squared_gaps(points[:, None], nodes), axis=1)
                nodes = np.take_along_axis(nodes, closest[:, :beam_width], axis=1)
        return self._leaf[nodes]

    def within(
        self,
        points: np.ndarray,
        sq_radius: np.ndarray,
        tighten: TightenBounds | None = None,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of (point, leaf) index pairs for the leaves within each point's radius.

        All pairs for a point are in the same batch. While a point has many nodes in range,
        ``tighten`` is called with the point indices, node sizes and squared distances to the
        nodes' farthest corners, and may reduce ``sq_radius`` in place.
        """
        stack = [(np.arange(len(points)), np.zeros(len(points), dtype=np.int64))]
        while stack:
            rows, nodes = stack.pop()
            if len(rows) > _PAIRS_PER_STEP and rows[0] < rows[-1]:
                split = np.searchsorted(rows, (rows[0] + rows[-1]) // 2, side="right")
                stack += [(rows[:split], nodes[:split]), (rows[split:], nodes[split:])]
            elif self._all_leaves(nodes):
                yield rows, self._leaf[nodes]
            else:
                rows = rows.repeat(2)
                nodes = self._children.take(nodes, axis=0).ravel()
                min_sq_dist = self._squared_gaps(points.take(rows, axis=0), nodes)
                in_range = (min_sq_dist <= sq_radius[rows]) & (min_sq_dist < np.inf)
                rows, nodes = rows[in_range], nodes[in_range]
                stack.append((rows, nodes))
                to_tighten = np.flatnonzero(np.bincount(rows)[rows] > _MANY_NODES)
                if tighten and len(to_tighten):
                    rows, nodes = rows[to_tighten], nodes[to_tighten]
                    tighten(
                        rows,
                        self._sizes[nodes],
                        self._squared_spans(points[rows], nodes),
                    )

    def _all_leaves(self, nodes: np.ndarray) -> bool:
        return bool((self._children[nodes, 1] == _NO_NODE).all())

    def _squared_gaps(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        low = self._low.take(nodes, axis=0)
        high = self._high.take(nodes, axis=0)
        delta = np.maximum(np.minimum(points, high, out=high), low, out=low)
        delta -= points
        return np.einsum("...i,...i->...", delta, delta)

    def _squared_spans(self, points: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        delta = np.maximum(points - self._low[nodes], self._high[nodes] - points)
        return np.einsum("...i,...i->...", delta, delta)


def _choose_split_axis(columns: np.ndarray, ranges: np.ndarray) -> int:
    """Choose by range, or by variance in large nodes, where long tails would produce thin boxes."""
    if columns.shape[1] < _MANY_POINTS:
        return int(ranges.argmax())
    return int(np.where(ranges > 0, columns.var(axis=1), -1).argmax())


def _split_at_median(values: np.ndarray) -> tuple[float, np.ndarray]:
    """Return the threshold that splits ``values`` most evenly and a mask of the upper side."""
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    above, below = values > median, values < median
    if np.count_nonzero(above) > np.count_nonzero(below):
        return median, above
    if below.any():
        return np.nextafter(median, -np.inf), ~below
    return np.inf, np.arange(len(values)) >= len(values) // 2
