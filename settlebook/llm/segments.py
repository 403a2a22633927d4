"""Find all maximal-scoring segments of a sequence and estimate their statistical significance."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from settlebook.llm.ragged import Ragged, lengths_to_offsets


class _Candidate(NamedTuple):
    start: int
    end: int
    total_before: int
    total_after: int
    # Index of the nearest preceding candidate with a lower `total_before`, or -1 if there is none.
    lower: int


def _ruzzo_tompa_scan(scores: np.ndarray) -> list[_Candidate]:
    """Run the Ruzzo-Tompa (1999) algorithm. The `lower` back-pointers keep it linear-time."""
    cumsum = lengths_to_offsets(scores)
    positive = np.flatnonzero(scores > 0)
    candidates: list[_Candidate] = []
    steps = zip(
        positive.tolist(), cumsum[positive].tolist(), cumsum[positive + 1].tolist()
    )
    for position, total_before, total_after in steps:
        start, lower = position, len(candidates) - 1
        while lower >= 0 and candidates[lower].total_before >= total_before:
            lower = candidates[lower].lower
        while lower >= 0 and candidates[lower].total_after < total_after:
            merged = candidates[lower]
            del candidates[lower:]
            start = merged.start
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(
            _Candidate(start, position + 1, total_before, total_after, lower)
        )
    return candidates


def find_maximal_segments(scores: Ragged) -> Ragged:
    """Return the maximal segments (start, end, score) of each row of integer scores, in order.

    The highest-scoring segment is maximal, as are, recursively, those to its left and right.
    Offsets index into the flattened values of all rows, and `end` is exclusive.
    """
    counts = np.zeros(len(scores), np.int64)
    segments = []
    for row in np.flatnonzero(scores.reduce(np.maximum) > 0):
        row_start, row_end = scores.bounds[row : row + 2]
        row_segments = _ruzzo_tompa_scan(scores.values[row_start:row_end])
        counts[row] = len(row_segments)
        for start, end, total_before, total_after, _ in row_segments:
            segments.append(
                (row_start + start, row_start + end, total_after - total_before)
            )
    return Ragged(
        np.array(segments, np.int64).reshape(-1, 3), lengths_to_offsets(counts)
    )


@dataclass(frozen=True)
class ExtremeValues:
    """Gumbel null distribution of the maximum segment score (Karlin and Altschul, 1990).

    In background sequences, segments scoring above `floor` occur at `rate` per symbol, and their
    excess over `floor` is exponentially distributed with rate `decay`.
    """

    floor: float
    rate: float
    decay: float

    @classmethod
    def fit(cls, scores: np.ndarray, n_symbols: int, floor: float) -> "ExtremeValues":
        """Fit the distribution to segment scores from background sequences.

        Smooths with one pseudo-observation of excess 1, the expected value for log-odds scores.
        """
        excess = scores[scores >= floor] - floor
        return cls(
            floor,
            (len(excess) + 1) / (n_symbols + 1),
            (len(excess) + 1) / (excess.sum() + 1),
        )

    def surprise(self, scores: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the surprisal (negative log p-value) of each segment score.

        The p-value is the probability that a background sequence of the given length contains a
        segment scoring at least as high.
        """
        log_expected = np.log(self.rate * lengths) - self.decay * (scores - self.floor)
        p_value = -np.expm1(-np.exp(np.clip(log_expected, -30, 30)))
        return np.where(log_expected < -30, -log_expected, -np.log(p_value))
