"""NumPy and Arrow helpers shared by code that runs on executors.

A ragged array is stored as a flat array plus ``offsets``: item ``i`` spans
``offsets[i]:offsets[i + 1]``.
"""

import numpy as np
import pyarrow as pa

# SplitMix64 finaliser multipliers and increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values without collisions."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= _MIX_1
    hashes ^= hashes >> 27
    hashes *= _MIX_2
    hashes ^= hashes >> 31
    return hashes


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return each item's start offset in the flat array, followed by the total length."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the parent item index of each element in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def find(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values).clip(max=len(sorted_array) - 1)
    return np.where(sorted_array[indices] == values, indices, -1)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ``(left, right)`` index pairs in sorted order."""
    packed_pairs = np.sort(left.astype(np.int64, copy=False) << 32 | right)
    packed_pairs = packed_pairs[find_run_starts(packed_pairs)]
    return packed_pairs >> 32, packed_pairs & 0xFFFFFFFF
