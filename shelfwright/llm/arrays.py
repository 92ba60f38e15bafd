"""NumPy helpers for ragged arrays, stored as a flat values array plus list offsets."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash each integer to 64 bits with SplitMix64."""
    mixed = values.astype(np.uint64) + GOLDEN_RATIO_64
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def row_hashes(matrix: np.ndarray) -> np.ndarray:
    """Hash each row of an integer matrix to 64 bits. The high bits are the best distributed."""
    return matrix.astype(np.uint64, copy=False) @ (
        mix64(np.arange(matrix.shape[1])) | 1
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def list_sums(values: np.ndarray, offsets: np.ndarray, dtype=None) -> np.ndarray:
    """Return the sum of each list, or zero for an empty list."""
    sums = np.zeros(len(offsets) - 1, dtype or values.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def find_sorted(keys: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each target in `keys` (sorted ascending), or -1 if it is not found."""
    if not len(keys):
        return np.full(len(targets), -1)
    indices = np.minimum(np.searchsorted(keys, targets), len(keys) - 1)
    return np.where(keys[indices] == targets, indices, -1)


def to_list_array(values, parent_indices: np.ndarray, n_lists: int) -> pa.ListArray:
    """Group `values` into an Arrow list array. `parent_indices` must be sorted ascending."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)
