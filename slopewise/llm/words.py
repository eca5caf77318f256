"""Vectorised tokenisation and hashing of words and n-grams over a batch of texts."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from slopewise.operators.batches import to_contiguous_array

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_CACHED_VALUES = 1 << 15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(members: bytes) -> bytes:
    """Build a ``bytes.translate`` table that maps ``members`` to 1 and all other bytes to 0."""
    return bytes(byte in members for byte in range(256))


# Byte classes for tokenisation. Both include every non-ASCII character.
NON_BLANK = byte_class(bytes(range(256)).translate(None, string.whitespace.encode()))
ALPHANUMERIC = byte_class(
    (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
)

# Bytes that can start a UTF-8 character.
CHARACTER_STARTS = byte_class(bytes([*range(0x80), *range(0xC0, 0x100)]))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    mixed = values ^ values >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``second`` must already contain hashes."""
    hashes = first.astype(np.uint64)
    for start in range(0, len(hashes), _CACHED_VALUES):
        chunk = slice(start, start + _CACHED_VALUES)
        hashes[chunk] = mix64(hashes[chunk] * _GOLDEN_GAMMA + second[chunk])
    return hashes


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    return np.repeat(starts - lengths_to_offsets(lengths)[:-1], lengths) + np.arange(
        lengths.sum()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted unique values and inverse indices, using half the memory of ``np.unique``."""
    order = np.argsort(values)
    is_start = run_starts(values[order])
    inverse = np.empty(len(values), np.int32)
    inverse[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return values[order[is_start]], inverse


def coverage_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any half-open interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


class Texts:
    """A text column stored as one UTF-8 byte buffer. Nulls are treated as empty strings."""

    def __init__(self, column: pa.Array | pa.ChunkedArray, lower: bool = False):
        column = to_contiguous_array(column).cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = content[bounds[0] : bounds[-1]].to_pybytes() if content else b""
        self.data = data.lower() if lower else data
        self.bounds = bounds - bounds[0]

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def marks(self, class_table: bytes) -> np.ndarray:
        """Return a mask of the bytes that belong to the given ``byte_class``."""
        return np.frombuffer(self.data.translate(class_table), bool)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that belong to the given ``byte_class``."""
        return np.diff(
            np.searchsorted(np.flatnonzero(self.marks(class_table)), self.bounds)
        )

    def character_offsets(self, rows: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Convert byte positions in ``data`` to character offsets within the texts at ``rows``."""
        continuations = np.flatnonzero(~self.marks(CHARACTER_STARTS))
        starts = self.bounds[rows]
        skipped = np.searchsorted(continuations, positions) - np.searchsorted(
            continuations, starts
        )
        return positions - starts - skipped


class Words(Texts):
    """Texts tokenised into maximal runs of ``word_class`` bytes; ``lower`` lowercases ASCII only.

    Words are indexed across the batch. Word ``i`` is ``data[starts[i]:ends[i]]`` and belongs to
    text ``rows[i]``. Text ``r`` has ``counts[r]`` words, starting at index ``first[r]``.
    """

    def __init__(
        self,
        column: pa.Array | pa.ChunkedArray,
        word_class: bytes = NON_BLANK,
        lower: bool = False,
    ):
        super().__init__(column, lower)
        in_word = self.marks(word_class)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.bounds] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.counts = np.diff(self.first)
        self.rows = np.repeat(np.arange(len(self)), self.counts)

    def per_text(self, selected: np.ndarray) -> np.ndarray:
        """Count the ``selected`` words in each text. Accepts a mask or word indices."""
        return np.bincount(self.rows[selected], minlength=len(self))

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word or its stem, stable across batches and processes."""
        lengths = (self.ends - self.starts).clip(max=stem_bytes)
        blocks = np.ndarray(
            len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,)
        )
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)])
        long_ids = np.flatnonzero(lengths > 8)
        n_tail = (lengths[long_ids] - 1) // 8
        word_ids = np.repeat(long_ids, n_tail)
        offsets = 8 * concat_ranges(np.ones_like(long_ids), n_tail)
        tail_blocks = blocks[self.starts[word_ids] + offsets]
        tail_blocks &= _LOW_BYTE_MASKS[(lengths[word_ids] - offsets).clip(max=8)]
        np.add.at(hashes, word_ids, combine_hashes(offsets, mix64(tail_blocks)))
        return combine_hashes(lengths, hashes)

    def windows(self, hashes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every n-gram of ``width`` words within a text."""
        count = max(len(hashes) - width + 1, 0)
        combined = hashes[:count].copy()
        for offset in range(1, width):
            combined *= _GOLDEN_GAMMA
            combined += hashes[offset : offset + count]
        starts = np.flatnonzero(self.rows[:count] == self.rows[width - 1 :])
        return starts, mix64(combined[starts])

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Like ``windows``, but a non-empty text under ``width`` words yields one shingle."""
        hashes = self.hashes()
        starts, values = self.windows(hashes, width)
        short_rows = np.flatnonzero((self.counts > 0) & (self.counts < width))
        acc = np.zeros(len(short_rows), np.uint64)
        for offset in range(width - 1):
            mask = self.counts[short_rows] > offset
            acc[mask] = (
                acc[mask] * _GOLDEN_GAMMA
                + hashes[self.first[short_rows[mask]] + offset]
            )
        idx = np.searchsorted(starts, self.first[short_rows])
        return np.insert(starts, idx, self.first[short_rows]), np.insert(
            values, idx, mix64(acc)
        )

    def spell(self, start_indices: np.ndarray, widths: np.ndarray) -> pa.Array:
        """Return each span of consecutive words as bytes, joined by single spaces."""
        offsets = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        segments = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        spans = pa.LargeListArray.from_arrays(
            lengths_to_offsets(widths),
            segments.take(2 * concat_ranges(start_indices, widths)),
        )
        return pc.binary_join(spans, pa.scalar(b" ", pa.large_binary()))
