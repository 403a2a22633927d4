"""Ragged arrays: variable-length rows in one flat array, for vectorised NumPy batch operations."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """A ragged array. Row `i` is `values[bounds[i]:bounds[i + 1]]`; rows cover all of `values`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build rows of consecutive integers with the given starts and lengths."""
        offsets = lengths_to_offsets(lengths)
        values = np.repeat(starts - offsets[:-1], lengths)
        values += np.arange(offsets[-1])
        return cls(values, offsets)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        """Return a view of each row."""
        offsets = self.bounds.tolist()
        return [self.values[start:end] for start, end in zip(offsets, offsets[1:])]

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same row offsets and new values."""
        return Ragged(values, self.bounds)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        indices = Ragged.of_ranges(self.bounds[row_indices], self.lengths[row_indices])
        return indices.with_values(self.values[indices.values])

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def expand(self, table: "Ragged") -> "Ragged":
        """Treat each value as a row index into `table` and replace it with that row's values."""
        selected = table.take(self.values)
        return Ragged(selected.values, selected.bounds[self.bounds])

    def beside(self, other: "Ragged") -> "Ragged":
        """Concatenate each row with the corresponding row of `other`."""
        values = np.insert(
            self.values, np.repeat(self.bounds[1:], other.lengths), other.values
        )
        return Ragged(values, self.bounds + other.bounds)

    def reduce(self, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce each row with `ufunc` (sum by default). Empty rows yield zero."""
        non_empty = self.lengths > 0
        reduced = ufunc.reduceat(self.values, self.bounds[:-1][non_empty])
        result = np.zeros((len(self), *reduced.shape[1:]), reduced.dtype)
        result[non_empty] = reduced
        return result

    def sorted(self) -> "Ragged":
        """Return a copy with each row sorted in ascending order."""
        result = self.with_values(self.values.copy())
        for row in result.rows():
            row.sort()
        return result

    def run_starts(self) -> np.ndarray:
        """Return a mask of values that start a row or differ from the previous value."""
        is_start = np.ones(len(self.values) + 1, bool)
        is_start[1:-1] = self.values[1:] != self.values[:-1]
        is_start[self.bounds] = True
        return is_start[:-1]

    def distinct(self) -> "Ragged":
        """Return a copy with each row sorted and deduplicated."""
        sorted_rows = self.sorted()
        return sorted_rows.where(sorted_rows.run_starts())

    def to_lists(self, values: pa.Array | None = None) -> pa.ListArray:
        """Convert to an Arrow list array, optionally replacing the values."""
        offsets = pa.array(self.bounds, pa.int32())
        return pa.ListArray.from_arrays(
            offsets, self.values if values is None else values
        )
