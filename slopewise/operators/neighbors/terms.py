"""Compact, lossless encoding for sparse vectors of short templated texts.

The *head* is the few dimensions that are non-zero in nearly all vectors. Every other non-zero
element is a *term*, and two vectors share a term if they have the same sign in its dimension.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from slopewise.operators.batches import to_lists, to_contiguous_array
from slopewise.operators.neighbors.geometry import EUCLIDEAN, RESOLUTION

# Well above the floating-point error of summing a few dozen products.
_RELATIVE_ERROR = 1e-13
_DENSE_VALUES = 1 << 18


class Layout(NamedTuple):
    """Record layout for the ``head`` dimensions and up to ``slots`` terms, typically ``usual``."""

    width: int
    head: list[int]
    usual: int
    slots: int

    @property
    def record(self) -> np.dtype:
        """The record dtype. Terms are sorted by descending magnitude, and unused slots are 0."""
        head_shape = (len(self.head),)
        term_shape = (self.slots,)
        axis_dtype = np.min_scalar_type(self.width)
        return np.dtype(
            [
                ("head", "f8", head_shape),
                ("values", "f8", term_shape),
                ("axes", axis_dtype, term_shape),
            ]
        )

    def encode(self, vectors: np.ndarray) -> pa.Array:
        """Encode each vector as a binary record, or null if it has more terms than slots."""
        term_mask = vectors != 0
        term_mask[:, self.head] = False
        overflow = np.count_nonzero(term_mask, axis=1) > self.slots
        term_mask[overflow] = False
        rows, axes = np.divmod(np.flatnonzero(term_mask), self.width)
        axes = axes[np.lexsort((-np.abs(vectors[rows, axes]), rows))]
        slots = np.arange(len(rows)) - np.searchsorted(rows, rows)
        records = np.zeros(len(vectors), self.record)
        records["head"] = vectors[:, self.head]
        records["axes"][rows, slots], records["values"][rows, slots] = (
            axes,
            vectors[rows, axes],
        )
        return pa.array(
            records.view(f"V{records.itemsize}").tolist(), pa.binary(), mask=overflow
        )

    def decode(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a column produced by :meth:`encode` into records. It must not contain nulls."""
        return np.frombuffer(
            b"".join(to_contiguous_array(column).to_numpy(False)), self.record
        )

    def dense(self, records: np.ndarray) -> np.ndarray:
        """Reconstruct the original dense vectors from ``records``."""
        vectors = np.zeros((len(records), self.width))
        rows, slots = np.nonzero(records["values"])
        vectors[rows, records["axes"][rows, slots]] = records["values"][rows, slots]
        vectors[:, self.head] = records["head"]
        return vectors

    def signatures(self, records: np.ndarray, size: int) -> pa.ListArray:
        """Hash every combination of ``size`` terms in each record."""
        codes = np.random.default_rng(0).integers(-(1 << 63), 1 << 63, (2, self.width))
        term_hashes = codes[(records["values"] < 0).astype(np.int8), records["axes"]]
        counts = np.count_nonzero(records["values"], axis=1)
        rows = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.int64)]
        for count in np.unique(counts[counts >= size]).tolist():
            indices = np.flatnonzero(counts == count)
            subsets = list(combinations(range(count), size))
            subset_masks = np.eye(self.slots, dtype=np.int64)[subsets].sum(axis=1)
            rows.append(indices.repeat(len(subsets)))
            hashes.append((term_hashes[indices] @ subset_masks.T).ravel())
        return to_lists(
            np.concatenate(rows), pa.array(np.concatenate(hashes)), len(records)
        )

    def distances(
        self,
        left: np.ndarray,
        right: np.ndarray,
        pairs: tuple[np.ndarray, np.ndarray],
        sq_dists: np.ndarray,
        error: np.ndarray,
    ) -> np.ndarray:
        """Convert the squared distances of record ``pairs`` to reported distances.

        Where ``error`` could change the rounded result, recompute it from the dense vectors.
        """
        distance = EUCLIDEAN.reported(np.maximum(sq_dists - error, 0))
        ambiguous = np.flatnonzero(distance != EUCLIDEAN.reported(sq_dists + error))
        for chunk in np.array_split(
            ambiguous, 1 + len(ambiguous) * self.width // _DENSE_VALUES
        ):
            pair_records = left[pairs[0][chunk]], right[pairs[1][chunk]]
            distance[chunk] = EUCLIDEAN.distances(*map(self.dense, pair_records))
        return distance


def weight_patterns(records: np.ndarray) -> np.ndarray:
    """Return each record's head values and term magnitudes, ignoring the terms' dimensions."""
    return np.hstack([records["head"], np.abs(records["values"])])


def squares(records: np.ndarray) -> np.ndarray:
    """Return the squared L2 norm of each record's vector."""
    return sum(
        np.einsum("ij,ij->i", records[field], records[field])
        for field in ("head", "values")
    )


def unshared_lower_bound(records: np.ndarray, num_shared: int) -> np.ndarray:
    """Return the minimum that unshared terms add to a squared distance, given ``num_shared``."""
    return np.square(records["values"][:, num_shared:]).sum(axis=1)


def rounding_error(sq_norm_sums: np.ndarray) -> np.ndarray:
    """Return the error bound of a squared distance, given the sum of the two squared norms."""
    return _RELATIVE_ERROR * sq_norm_sums


def floors(
    records: np.ndarray, item_patterns: np.ndarray, num_bounds: int
) -> np.ndarray:
    """Return distance lower bounds, with column ``s`` for items that share at most ``s`` terms.

    Assumes the best case for each weight pattern: its largest terms align with the record's.
    """
    patterns, inverse = np.unique(weight_patterns(records), axis=0, return_inverse=True)
    head_size = records["head"].shape[1]
    item_sq_norms = np.square(item_patterns).sum(axis=1)
    min_sq_dists = np.empty((len(patterns), num_bounds))
    num_chunks = 1 + len(patterns) * len(item_patterns) // _DENSE_VALUES
    for chunk in np.array_split(np.arange(len(patterns)), num_chunks):
        sq_norm_sums = np.square(patterns[chunk]).sum(axis=1)[:, None] + item_sq_norms
        sq_dists = (
            sq_norm_sums
            - rounding_error(sq_norm_sums)
            - 2 * patterns[chunk, :head_size] @ item_patterns[:, :head_size].T
        )
        for num_shared in range(num_bounds):
            min_sq_dists[chunk, num_shared] = sq_dists.min(axis=1, initial=np.inf)
            sq_dists -= (
                2
                * patterns[chunk, head_size + num_shared, None]
                * item_patterns[:, head_size + num_shared]
            )
    return np.sqrt(np.maximum(min_sq_dists, 0))[inverse.ravel()] - RESOLUTION
