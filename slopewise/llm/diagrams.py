"""Count-weighted decision diagrams of failure bitmasks, reordered by swapping adjacent levels.

Each level tests one filter, and a node's two children hold the masks that pass and fail it. Every
node stores the summed counts of the masks below it. Identical subdiagrams are shared and empty ones
are omitted. Swapping two adjacent levels rewrites only those two levels (Rudell, 1993).
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from operator import add

Counts = tuple[int, ...]


@dataclass(eq=False, slots=True)
class _Node:
    counts: Counts
    passed: "_Node | None" = None
    failed: "_Node | None" = None


class DecisionDiagram:
    """Decision diagram over one or more bitmasks, where bit ``i`` is set if filter ``i`` fails.

    ``order`` lists the filters from the top level down.
    """

    def __init__(self, n_filters: int, counts: Mapping[int, Counts]):
        self.order = list(range(n_filters))
        self._empty = _Node((0,) * len(next(iter(counts.values()))))
        self._empty.passed = self._empty.failed = self._empty
        self._levels: list[dict[tuple[_Node, _Node], _Node]] = [{} for _ in self.order]

        terminals = {weight: _Node(weight) for weight in counts.values()}
        nodes = {mask: terminals[weight] for mask, weight in counts.items()}
        for level in reversed(self.order):
            bit, empty = 1 << level, self._empty
            nodes = {
                prefix: self._node(
                    level, nodes.get(prefix, empty), nodes.get(prefix | bit, empty)
                )
                for prefix in {mask & ~bit for mask in nodes}
            }
        self._root = nodes[0]

    def __len__(self) -> int:
        """Return the number of decision nodes."""
        return sum(map(len, self._levels))

    def swap(self, level: int) -> None:
        """Swap ``level`` with the next, updating nodes in place so parent references stay valid."""
        upper_nodes = self._levels[level].values()
        next_level = level + 1
        self._levels[next_level] = {}
        for node in upper_nodes:
            passed, failed = node.passed, node.failed
            node.passed = self._node(next_level, passed.passed, failed.passed)
            node.failed = self._node(next_level, passed.failed, failed.failed)
        self._levels[level] = {(node.passed, node.failed): node for node in upper_nodes}
        self.order[level], self.order[next_level] = (
            self.order[next_level],
            self.order[level],
        )

    def all_pass_path(self) -> Iterator[tuple[Counts, Counts]]:
        """Yield each level's pass and fail counts among masks that passed all earlier levels."""
        node = self._root
        for _ in self.order:
            yield node.passed.counts, node.failed.counts
            node = node.passed

    def _node(self, level: int, passed: _Node, failed: _Node) -> _Node:
        if passed is failed is self._empty:
            return self._empty
        unique_table = self._levels[level]
        if (passed, failed) not in unique_table:
            counts = tuple(map(add, passed.counts, failed.counts))
            unique_table[passed, failed] = _Node(counts, passed, failed)
        return unique_table[passed, failed]


def iter_adjacent_swaps(n_levels: int) -> Iterator[int]:
    """Yield the adjacent swaps that visit every permutation of ``n_levels`` levels exactly once.

    Uses the Steinhaus-Johnson-Trotter algorithm: the last level sweeps back and forth, and between
    sweeps the remaining levels advance to their next permutation.
    """
    if n_levels < 2:
        return
    sweeps = range(n_levels - 2, -1, -1), range(n_levels - 1)
    yield from sweeps[0]
    for sweep_index, level in enumerate(iter_adjacent_swaps(n_levels - 1), 1):
        yield level + sweep_index % 2
        yield from sweeps[sweep_index % 2]
