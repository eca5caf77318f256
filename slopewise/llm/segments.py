"""Find the maximal-scoring segments of a sequence and estimate their statistical significance."""

from typing import NamedTuple

import numpy as np


def maximal_segments(scores: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the starts, ends and scores of all maximal segments (Ruzzo and Tompa, 1999).

    ``scores`` concatenates several sequences that start at ``offsets``; segments never span two
    sequences. A segment is maximal if it scores higher than all its proper subsegments and is not
    contained in a longer segment with that property. Runs in linear time.
    """
    is_positive = scores > 0
    continues_run = np.zeros(len(scores) + 1, bool)
    continues_run[1:-1] = is_positive[1:] & is_positive[:-1]
    continues_run[offsets] = False
    starts = np.flatnonzero(is_positive & ~continues_run[:-1])
    ends = np.flatnonzero(is_positive & ~continues_run[1:]) + 1
    first_run_mask = np.diff(np.searchsorted(offsets, starts, "right"), prepend=-1) > 0
    prefix_sums = np.concatenate([[0.0], np.cumsum(scores, dtype=np.float64)])

    # Each entry holds a segment's start and end, the prefix sums at both, and the index of the
    # nearest preceding segment that starts at a lower prefix sum.
    segments: list[tuple[int, int, float, float, int]] = []
    runs = (
        column.tolist()
        for column in (
            starts,
            ends,
            prefix_sums[starts],
            prefix_sums[ends],
            first_run_mask,
        )
    )
    for start, end, low, high, is_first_run in zip(*runs, strict=True):
        prev_idx = -1 if is_first_run else len(segments) - 1
        while prev_idx >= 0:
            prev_start, _, prev_low, prev_high, back_pointer = segments[prev_idx]
            if prev_low < low and prev_high >= high:
                break
            if prev_low < low:
                start, low = prev_start, prev_low
                del segments[prev_idx:]
            prev_idx = back_pointer
        segments.append((start, end, low, high, prev_idx))
    table = np.array(segments).reshape(-1, 5)
    return (
        table[:, 0].astype(np.int64),
        table[:, 1].astype(np.int64),
        table[:, 3] - table[:, 2],
    )


class Gumbel(NamedTuple):
    """Null distribution of the maximum segment score (Karlin and Altschul, 1990).

    In ``n`` background tokens, the expected number of segments scoring at least ``s`` is
    ``rate * n * exp(-decay * s)``, so the maximum follows an extreme-value distribution.
    """

    rate: float = 1.0
    decay: float = 1.0

    @classmethod
    def fit(cls, lengths: np.ndarray, best: np.ndarray) -> "Gumbel":
        """Fit by maximum likelihood to the ``best`` score of each background sequence (0 if none).

        One pseudo-observation keeps the fit defined when there are few or no sequences.
        """
        lengths, best = np.append(lengths, 100.0), np.append(best, 1.0)
        n_scored = np.count_nonzero(best)
        decays = np.geomspace(0.05, 20, 200)
        rates = np.array(
            [n_scored / (lengths @ np.exp(-decay * best)) for decay in decays]
        )
        mle_idx = np.argmax(n_scored * np.log(rates * decays) - decays * best.sum())
        return cls(float(rates[mle_idx]), float(decays[mle_idx]))

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return ``-log(E)``, where the E-value is the number of such segments expected by chance."""
        return self.decay * scores - np.log(self.rate * lengths)
