"""Tokenisation and exact n-gram counts over a corpus.

Each text is tokenised into a start marker, its words and an end marker. Words are split on ASCII
whitespace, with A to Z lower-cased. An n-gram is represented as a trie path: a ``root``, the 63-bit
key of its first token, followed by a 32-bit label for each remaining token. A label only needs to
be unique among the successors of its context.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tierlake.llm.arrays import sizes_to_offsets, concat_ranges, find_run_starts
from tierlake.llm.documents import Batches, map_text_blocks
from tierlake.llm.parcels import PACKED_SCHEMA, map_buckets, pack, unpack
from tierlake.llm.words import Separators, split_words

START, END = 1, 2
NO_LABEL = -1

_LEAST_BLOCK_BYTES = 4 * 1024 * 1024
_MOST_BLOCK_BYTES = 16 * 1024 * 1024
_BLOCK_BYTES_PER_BUCKET = 16 * 1024
_MAX_RECORDS_PER_CHUNK = 1_000_000


def get_block_bytes(buckets: int) -> int:
    """Return the text block size in bytes for partitioning tokens into this many buckets.

    Each packed batch has a fixed overhead, so blocks grow with the bucket count up to a memory cap.
    """
    return min(
        max(buckets * _BLOCK_BYTES_PER_BUCKET, _LEAST_BLOCK_BYTES), _MOST_BLOCK_BYTES
    )


def chunk_packed_batches(
    packed: pa.Table | pa.RecordBatch,
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Group consecutive packed batches into chunks of about ``_MAX_RECORDS_PER_CHUNK`` records."""
    starts = find_run_starts(
        packed["records"].to_numpy().cumsum() // _MAX_RECORDS_PER_CHUNK
    ).tolist()
    return (packed[start:end] for start, end in zip(starts, [*starts[1:], len(packed)]))


def extract_paths(texts: pa.Array, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the path starting at each token, as columns, and the token offsets of the texts.

    A null text has no words. The last paths of a text extend past its end.
    """
    words = split_words(texts, Separators.WHITESPACE)
    offsets = sizes_to_offsets(words.counts + 2)
    roots = np.full(offsets[-1], END)
    roots[offsets[:-1]] = START
    roots[concat_ranges(offsets[:-1] + 1, words.counts)] = words.hashes() >> 1
    return [
        roots,
        *(np.roll(roots.astype(np.uint32), -step) for step in range(1, length)),
    ], offsets


def get_path_columns(length: int) -> dict[str, type]:
    """Return the column names and dtypes for paths of the given length."""
    return {"root": np.int64} | {
        f"label{depth}": np.uint32 for depth in range(1, length)
    }


def count_tokens(texts: DataFrame, buckets: int) -> DataFrame:
    """Return each token's ``root`` and ``count``, pre-aggregating per block before the shuffle."""

    def merge_counts(bucket_table: pa.Table) -> pa.Table:
        (roots,), counts = unpack_paths(bucket_table, 1)
        return pa.table({"root": roots, "count": counts})

    pack_counts = partial(_pack_token_counts, buckets=buckets)
    packed = map_text_blocks(
        texts, pack_counts, PACKED_SCHEMA, get_block_bytes(buckets)
    )
    return map_buckets(packed, merge_counts, "root long, count long")


def count_paths(texts: pa.Array, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct paths and their counts, excluding paths starting at an end marker.

    Paths are padded with :data:`NO_LABEL` past the end of their text. Each occurrence of an n-gram
    of two or more tokens is the prefix of exactly one path, so its count is the sum over all paths
    with that prefix.
    """
    (roots, *labels), offsets = extract_paths(texts, length)
    remaining_tokens = np.repeat(offsets[1:] - 1, np.diff(offsets)) - np.arange(
        len(roots)
    )
    path = [
        column[remaining_tokens > 0]
        for column in (roots, *_ended(labels, remaining_tokens))
    ]
    return _sum_path_counts(path, np.ones(len(path[0]), np.int64))


def pack_paths(
    buckets: np.ndarray, path: Sequence[np.ndarray], counts: np.ndarray
) -> pa.RecordBatch:
    """Pack paths and their counts by bucket. Sorted paths compress best."""
    roots, *labels = path
    depths = sum(
        (column != NO_LABEL for column in labels), np.zeros(len(roots), np.uint8)
    )
    return pack(
        buckets, [roots, *(col.astype(np.uint32) for col in labels), depths, counts]
    )


def unpack_paths(packed: pa.Table, length: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Unpack the output of :func:`pack_paths` into sorted distinct paths and their total counts.

    Batches are aggregated chunk by chunk, so paths repeated across many blocks don't accumulate
    in memory.
    """
    dtypes = [*get_path_columns(length).values(), np.uint8, np.int64]
    *path, counts = np.empty((length + 1, 0), np.int64)
    for chunk in chunk_packed_batches(packed):
        roots, *labels, depths, chunk_counts = unpack(chunk, dtypes)
        path = list(map(np.append, path, [roots, *_ended(labels, depths)]))
        path, counts = _sum_path_counts(path, np.append(counts, chunk_counts))
    return path, counts


def _pack_token_counts(blocks: Batches, buckets: int) -> Batches:
    for block in blocks:
        (tokens,), _ = extract_paths(block["text"], 1)
        roots, counts = np.unique(tokens, return_counts=True)
        yield pack_paths(roots % buckets, [roots], counts)


def _ended(labels: Sequence[np.ndarray], depths: np.ndarray) -> list[np.ndarray]:
    """Replace labels beyond each path's depth with :data:`NO_LABEL`."""
    return [
        np.where(depths > i, col.astype(np.int64), NO_LABEL)
        for i, col in enumerate(labels)
    ]


def _sum_path_counts(
    path: list[np.ndarray], counts: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct paths and the sum of the counts for each."""
    order = np.argsort(path[0])
    keys = path[0][order]
    for labels in path[1:]:
        # Pack the prefix rank and the next label into one integer key for fast sorting.
        ranks = (np.diff(keys, prepend=keys[:1]) != 0).cumsum()
        keys = ranks << 33 | labels[order] - NO_LABEL
        key_order = np.argsort(keys)
        order, keys = order[key_order], keys[key_order]
    starts = find_run_starts(keys)
    unique_indices = order[starts]
    return [column[unique_indices] for column in path], np.add.reduceat(
        counts[order], starts
    )
