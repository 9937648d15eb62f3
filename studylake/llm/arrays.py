"""NumPy and Arrow helpers for vectorized processing of variable-length rows."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

# SplitMix64 constants: the increment and the two multipliers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert row sizes to start offsets in a flat array, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the half-open integer ranges `[start, start + size)`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sliding_argmin(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the index of the minimum hash in each sliding window, taking the leftmost on ties.

    Only the high 32 bits of each hash are compared, leaving the low 32 bits to hold the index.
    """
    index_mask = np.uint64(2**32 - 1)
    keys = (hashes & ~index_mask) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        keys = np.minimum(keys[:-step], keys[step:])
        span += step
    return (keys & index_mask).view(np.int64)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Build a ragged array from a numeric Arrow list array with no nulls."""
        if isinstance(array, pa.ChunkedArray):
            array = array.combine_chunks()
        return cls(
            array.flatten().to_numpy(),
            sizes_to_offsets(array.value_lengths().to_numpy()),
        )

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, reinterpreting the bits of unsigned values as signed."""
        signed = self.values.view(self.values.dtype.str.replace("u", "i"))
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), signed)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def sizes(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def batches(self, values_per_batch: int) -> Iterator["Ragged"]:
        """Yield views of consecutive whole rows, exceeding `values_per_batch` by under one row."""
        starts = np.flatnonzero(
            is_run_start(self.offsets[:-1] // values_per_batch)
        ).tolist()
        for start, end in zip(starts, [*starts[1:], len(self)]):
            offsets = self.offsets[start : end + 1]
            yield Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values with a boolean mask, preserving every row."""
        positions = np.flatnonzero(mask)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def distinct(self) -> "Ragged":
        """Return a copy with each row's values sorted and deduplicated."""
        values = self.values.copy()
        for start, end in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist()):
            values[start:end].sort()
        is_first = is_run_start(values)
        is_first[self.offsets[:-1][self.sizes > 0]] = True
        return Ragged(values, self.offsets).keep(is_first)

    def sum(self, weights: np.ndarray) -> np.ndarray:
        """Return the per-row sums of `weights`, which has one entry per value."""
        non_empty = self.sizes > 0
        non_empty_sums = np.add.reduceat(weights, self.offsets[:-1][non_empty], axis=0)
        sums = np.zeros((len(self), *weights.shape[1:]), non_empty_sums.dtype)
        sums[non_empty] = non_empty_sums
        return sums


def struct_lists(offsets: np.ndarray, **fields: np.ndarray | pa.Array) -> pa.Array:
    """Build an Arrow `list<struct>` array from row offsets and flat field arrays."""
    structs = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), structs)
