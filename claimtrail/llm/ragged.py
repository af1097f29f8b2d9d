"""Ragged arrays stored as flat values and offsets, for vectorized NumPy operations on variable-length rows."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive elements that are equal in all ``keys``."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def range_coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by the half-open ranges, which may overlap."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )


@dataclass(frozen=True)
class Ragged:
    """A ragged array whose row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array, treating nulls as empty."""
        binary = strings.cast(pa.large_binary()).fill_null(b"")
        if not len(binary):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offset_buffer, data = binary.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary) + 1, binary.offset * 8
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from a numeric Arrow list array, treating nulls as empty."""
        values = lists.flatten().to_numpy(zero_copy_only=False)
        return cls(
            values, lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        )

    @classmethod
    def gathered(
        cls, parts: Sequence[tuple[np.ndarray, np.ndarray]], n_rows: int
    ) -> "Ragged":
        """Build ``n_rows`` rows from (row indices, values) pairs, preserving value order within each row."""
        row_ids, values = map(np.concatenate, zip(*parts))
        return cls(
            values[np.argsort(row_ids, kind="stable")],
            lengths_to_offsets(np.bincount(row_ids, minlength=n_rows)),
        )

    @classmethod
    def stacked(cls, parts: Sequence["Ragged"]) -> "Ragged":
        """Stack the rows of all ``parts`` into one ragged array."""
        lengths = np.concatenate([part.lengths for part in parts])
        return cls(
            np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, dtype: type = np.int64) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def histograms(self, bins: int) -> np.ndarray:
        """Count the occurrences per row of each value in ``range(bins)``."""
        flat_indices = np.repeat(np.arange(len(self)) * bins, self.lengths)
        flat_indices += self.values
        return np.bincount(flat_indices, minlength=len(self) * bins).reshape(-1, bins)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        return Ragged.of_lists(
            pa.LargeListArray.from_arrays(self.offsets, self.values).take(indices)
        )

    def joined(self, offsets: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive ``offsets`` into a single row."""
        return Ragged(self.values, self.offsets[offsets])

    def ended_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def started_with(self, value: int) -> "Ragged":
        """Return a copy with ``value`` prepended to each row."""
        return Ragged(
            np.insert(self.values, self.offsets[:-1], value),
            lengths_to_offsets(self.lengths + 1),
        )

    def to_lists(self) -> pa.Array:
        """Convert the rows to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_strings(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to an Arrow string array."""
        return self.to_binary().view(pa.string())
