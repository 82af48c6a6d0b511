"""Vectorized NumPy utilities for processing batches of documents."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes) -> "Ragged":
        """Split `values` into consecutive rows of the given sizes."""
        return cls(values, prefix_sums(sizes))

    @classmethod
    def of_bytes(cls, buffers: list[bytes], dtype) -> "Ragged":
        """Build a ragged array with one row per buffer of packed `dtype` values."""
        sizes = (
            np.fromiter(map(len, buffers), np.int64, len(buffers))
            // np.dtype(dtype).itemsize
        )
        return cls.of_sizes(np.frombuffer(b"".join(buffers), dtype), sizes)

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array, treating null lists as empty."""
        sizes = lists.value_lengths().fill_null(0).to_numpy()
        return cls.of_sizes(lists.flatten().to_numpy(zero_copy_only=False), sizes)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select rows by index. Indices may repeat."""
        starts = self.offsets[indices]
        sizes = self.offsets[1:][indices] - starts
        offsets = prefix_sums(sizes)
        positions = np.repeat(starts - offsets[:-1], sizes)
        positions += np.arange(len(positions))
        return Ragged(self.values[positions], offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], prefix_sums(mask)[self.offsets])

    def expand(self, lookup: "Ragged") -> "Ragged":
        """Replace each value with the `lookup` row it indexes, flattening within each row."""
        gathered = lookup.take(self.values)
        return Ragged(gathered.values, gathered.offsets[self.offsets])

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros((len(self), *non_empty_sums.shape[1:]), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array containing the packed values of each row."""
        offsets = pa.array(self.offsets * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])


def prefix_sums(sizes) -> np.ndarray:
    """Return the cumulative sums of `sizes` with a leading 0."""
    totals = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, dtype=np.int64, out=totals[1:])
    return totals


def run_start_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    return is_start


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into contiguous slices, each exceeding `limit` by at most its last item's size."""
    starts = np.flatnonzero(run_start_mask(prefix_sums(sizes)[:-1] // limit)).tolist()
    return list(map(slice, starts, [*starts[1:], len(sizes)]))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 step, a bijective hash of 64-bit integers."""
    mixed = values.astype(np.uint64)
    mixed += np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def find(sorted_values: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in `sorted_values`, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(queries.shape, -1)
    indices = np.searchsorted(sorted_values, queries).clip(max=len(sorted_values) - 1)
    return np.where(sorted_values[indices] == queries, indices, -1)
