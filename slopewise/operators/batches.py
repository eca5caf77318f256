"""Working on Arrow batches with NumPy inside tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

_MAX_COLLECTED_PARTIALS = 32
_TEXT_BATCH_BYTES = 1 << 20
# Even an empty text has a result, such as a vector.
_BYTES_PER_TEXT = 1 << 10


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long vectors as a matrix of doubles, one row each."""
    if isinstance(vectors, pa.ChunkedArray) and vectors.num_chunks == 1:
        # Arrow would copy even a single chunk to combine it.
        vectors = vectors.chunk(0)
    values = to_contiguous_array(vectors).flatten().to_numpy(zero_copy_only=False)
    width = len(values) // max(len(vectors), 1)
    return values.astype(np.float64, copy=False).reshape(len(vectors), width)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as a column of vectors."""
    rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def to_lists(rows: np.ndarray, values: pa.Array, length: int) -> pa.ListArray:
    """A column of ``length`` lists in which ``values[i]`` belongs to list ``rows[i]``."""
    offsets = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=length))])
    order = np.argsort(rows, kind="stable")
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values.take(order))


def groups(column: pa.Array | pa.ChunkedArray) -> Iterator[tuple[object, np.ndarray]]:
    """Each distinct value of a column without nulls, and the rows that hold it."""
    encoded = to_contiguous_array(column).dictionary_encode()
    codes = encoded.indices.to_numpy()
    rows = np.split(np.argsort(codes, kind="stable"), np.cumsum(np.bincount(codes)))
    return zip(encoded.dictionary.to_pylist(), rows[:-1], strict=True)


def iter_text_batches(batches: Iterator[pa.Array]) -> Iterator[list[str]]:
    """The texts in order, about a megabyte at a time. None is cut, and null counts as empty."""
    for batch in batches:
        sizes = pc.binary_length(batch).fill_null(0).to_numpy() + np.int64(
            _BYTES_PER_TEXT
        )
        starts = np.unique(np.cumsum(sizes) // _TEXT_BATCH_BYTES, return_index=True)[
            1
        ].tolist()
        for start, end in pairwise([*starts, len(batch)]):
            yield [text or "" for text in batch[start:end].to_pylist()]


def sum_batches(
    rows: DataFrame,
    partial: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
) -> np.ndarray:
    """The sum of an array of fixed ``shape`` that is computed from every batch of ``rows``.

    Each task adds up its own batches. Many tasks' sums are added once more on the cluster, so
    only a few arrays are ever collected.
    """

    def per_task(frame: DataFrame, of_batch: Callable) -> DataFrame:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = sum(
                (of_batch(batch).reshape(shape) for batch in batches), np.zeros(shape)
            )
            yield pa.record_batch({"total": from_matrix(total.reshape(1, -1))})

        return frame.mapInArrow(add, "total array<double>")

    def add_totals(totals: pa.RecordBatch | pa.Table) -> np.ndarray:
        return to_matrix(totals["total"]).sum(axis=0)

    totals = per_task(rows, partial)
    if rows.rdd.getNumPartitions() > _MAX_COLLECTED_PARTIALS:
        totals = per_task(totals.repartition(_MAX_COLLECTED_PARTIALS), add_totals)
    collected = totals.toArrow()
    return (
        add_totals(collected).reshape(shape) if collected.num_rows else np.zeros(shape)
    )
