"""Vectorized tokenization and hashing of a text column, without a Python object per word.

Only A to Z are lower-cased and all separators are ASCII, so texts are processed as UTF-8 bytes.
Words and n-grams are represented by 64-bit hashes.
"""

import string
from dataclasses import dataclass
from enum import Enum
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tierlake.llm.arrays import (
    GOLDEN_RATIO_64,
    sizes_to_offsets,
    concat_ranges,
    hash_uint64,
)

_SPACE = ord(" ")
_CHUNK = 8


class Separators(Enum):
    """Character sets that delimit words."""

    WHITESPACE = string.whitespace
    NOT_ALPHANUMERIC = "".join(c for c in map(chr, range(128)) if not c.isalnum())

    @cached_property
    def table(self) -> bytes:
        """A byte translation table that lower-cases A to Z and maps separators to spaces."""
        return bytes.maketrans(
            (string.ascii_uppercase + self.value).encode(),
            (string.ascii_lowercase + " " * len(self.value)).encode(),
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts. Words are byte ranges in ``data``, grouped by the offsets in ``bounds``."""

    data: bytes
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self, prefix_bytes: int | None = None) -> np.ndarray:
        """Hash each word, or only its first ``prefix_bytes`` bytes if given."""
        lengths = (
            self.lengths
            if prefix_bytes is None
            else self.lengths.clip(max=prefix_bytes)
        )
        hash_sums = (
            hash_uint64(self._chunks(self.starts, lengths))
            + lengths.view(np.uint64) * GOLDEN_RATIO_64
        )
        long_words = np.flatnonzero(lengths > _CHUNK)
        if len(long_words):
            extra_chunks = (lengths[long_words] - 1) // _CHUNK
            word_indices = np.repeat(long_words, extra_chunks)
            offsets = concat_ranges(np.ones_like(extra_chunks), extra_chunks) * _CHUNK
            chunks = self._chunks(
                self.starts[word_indices] + offsets, lengths[word_indices] - offsets
            )
            chunk_hashes = hash_uint64(
                chunks + offsets.view(np.uint64) * GOLDEN_RATIO_64
            )
            hash_sums[long_words] += np.add.reduceat(
                chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
            )
        return hash_uint64(hash_sums)

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_windows = np.ndarray(
            len(self.data) - _CHUNK + 1, "<u8", self.data, strides=(1,)
        )
        excess_bits = (_CHUNK - lengths).clip(min=0) * 8
        return sliding_windows[starts] << excess_bits.view(np.uint64)


def concat_text_bytes(texts: pa.Array, terminator: bytes) -> tuple[bytes, np.ndarray]:
    """Concatenate texts, each followed by ``terminator``, and return the bytes and text offsets.

    Nulls are treated as empty strings.
    """
    filled = texts.cast(pa.binary()).fill_null(b"")
    terminated = pc.binary_join_element_wise(filled, b"", terminator)
    offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
    return (
        terminated.buffers()[2][: offsets[-1]].to_pybytes() if len(texts) else b""
    ), offsets


def split_words(texts: pa.Array, separators: Separators) -> Words:
    """Split each text into lower-cased words. Null texts produce no words."""
    text_bytes, text_offsets = concat_text_bytes(texts, b" ")
    data = text_bytes.translate(separators.table) + b" " * _CHUNK
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(data, np.uint8) != _SPACE, prepend=False)
    )
    starts = boundaries[0::2].copy()
    return Words(
        data, starts, boundaries[1::2] - starts, np.searchsorted(starts, text_offsets)
    )


def compute_ngram_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Compute a rolling hash of the ``width``-word n-gram starting at each word.

    N-grams are truncated at the end of their text.
    """
    ngram_hashes = word_hashes.copy()
    word_counts = np.diff(offsets)
    for shift in range(1, width):
        shifted_hashes = np.roll(word_hashes, -shift)
        pad_counts = word_counts.clip(max=shift)
        shifted_hashes[concat_ranges(offsets[1:] - pad_counts, pad_counts)] = 0
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes += shifted_hashes
    return ngram_hashes
