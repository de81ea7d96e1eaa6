"""Compressed integer sequences that support vectorized queries without decompression.

Elias-Fano encoding bit-packs the low bits of sorted values and stores their high bits as
unary-coded gaps. It uses about ``3 + log2(largest / count)`` bits per value, including the select
index.
"""

from collections.abc import Mapping

import numpy as np

from tierlake.llm.arrays import sizes_to_offsets

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
# For each byte, the positions of its set bits followed by those of its unset bits.
_SET_BIT_POSITIONS = np.argsort(1 - _BITS_OF_BYTE, kind="stable")


def pack_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Pack the low ``width`` bits of each value contiguously into 64-bit words."""
    bit_offsets = np.arange(len(values)) * width
    values = values.astype(np.uint64) & (1 << width) - 1
    shifts = (bit_offsets & 63).astype(np.uint64)
    words = np.zeros(len(values) * width // 64 + 2, np.uint64)
    np.add.at(words, bit_offsets >> 6, values << shifts)
    np.add.at(words, (bit_offsets >> 6) + 1, values >> 1 >> 63 - shifts)
    return words


def unpack_bits(words: np.ndarray, width: int, indices: np.ndarray) -> np.ndarray:
    """Return the values at ``indices`` from an array produced by :func:`pack_bits`."""
    bit_offsets = indices * width
    word_indices = bit_offsets >> 6
    shifts = (bit_offsets & 63).view(np.uint64)
    combined = (
        words[word_indices] >> shifts | words[word_indices + 1] << 1 << 63 - shifts
    )
    return (combined & (1 << width) - 1).view(np.int64)


def encode(name: str, values: np.ndarray) -> dict[str, np.ndarray]:
    """Encode sorted, non-negative 64-bit integers as named arrays. ``values`` must not be empty."""
    low_bits = max((int(values[-1]) // len(values)).bit_length() - 1, 0)
    set_positions = (values >> low_bits) + np.arange(len(values))
    unary = np.zeros((set_positions[-1] // 64 + 2) * 64, bool)
    unary[set_positions] = True
    high = np.packbits(unary, bitorder="little").view("<u8")
    return {
        f"{name}.shape": np.array([len(values), low_bits, values[-1] >> low_bits]),
        f"{name}.low": pack_bits(values, low_bits),
        f"{name}.high": high,
        f"{name}.ones": sizes_to_offsets(np.bitwise_count(high)).astype(np.uint32),
        f"{name}.zeros": sizes_to_offsets(np.bitwise_count(~high)).astype(np.uint32),
    }


class EliasFano:
    """A view of the sequence that :func:`encode` has stored in ``arrays`` under ``name``."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str) -> None:
        self._count, self._low_bits, self._last_bucket = arrays[
            f"{name}.shape"
        ].tolist()
        self._low = arrays[f"{name}.low"]
        self._high = arrays[f"{name}.high"]
        self._before = {0: arrays[f"{name}.zeros"], 1: arrays[f"{name}.ones"]}

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        high = self._select(1, indices) - indices
        return high << self._low_bits | unpack_bits(self._low, self._low_bits, indices)

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        buckets = (targets >> self._low_bits).clip(max=self._last_bucket + 1)
        target_low = targets & (1 << self._low_bits) - 1
        bucket_ends = self._select(0, buckets) - buckets
        previous_buckets = (buckets - 1).clip(min=0)
        left = np.where(
            buckets > 0, self._select(0, previous_buckets) - previous_buckets, 0
        )
        right = bucket_ends.copy()
        active = np.flatnonzero(left < bucket_ends)
        while len(active):
            middle = (left[active] + right[active]) >> 1
            is_less = (
                unpack_bits(self._low, self._low_bits, middle) < target_low[active]
            )
            left[active[is_less]] = middle[is_less] + 1
            right[active[~is_less]] = middle[~is_less]
            active = active[left[active] < right[active]]
        return left, (left < bucket_ends) & (
            unpack_bits(self._low, self._low_bits, left) == target_low
        )

    def _select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th ``bit`` in the unary bit vector for each zero-based rank k."""
        prefix_counts = self._before[bit]
        word_indices = (
            np.searchsorted(prefix_counts, ranks.astype(np.uint32), "right") - 1
        )
        words = self._high[word_indices] if bit else ~self._high[word_indices]
        remaining_ranks = (ranks - prefix_counts[word_indices]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(
                words >> bit_offsets & (1 << half_width) - 1
            )
            in_upper_half = remaining_ranks >= lower_popcount
            remaining_ranks -= lower_popcount * in_upper_half
            bit_offsets += np.uint8(half_width) * in_upper_half
        offsets_in_byte = _SET_BIT_POSITIONS[
            (words >> bit_offsets).astype(np.uint8), remaining_ranks
        ]
        return word_indices * 64 + bit_offsets + offsets_in_byte
