"""Build each document's set of word shingles, sorted by ascending document frequency.

Shingles are hash-partitioned into buckets and counted, and only those that occur in more than one
document are regrouped by document. To avoid skewed buckets, the most frequent shingles are counted
up front and partitioned by document id instead.
"""

import hashlib
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, inline

from tierlake.llm.arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
    hash_uint64,
    to_list_array,
)
from tierlake.llm.documents import Batches, map_text_blocks
from tierlake.llm.parcels import PACKED_SCHEMA, map_buckets, pack, unpack
from tierlake.llm.prefix_filter import compute_prefix_lengths
from tierlake.llm.steps import Store
from tierlake.llm.words import Separators, compute_ngram_hashes, split_words

BUCKET_SHINGLES = 1_000_000
MAX_COMMON_SHINGLES = 200_000

_BLOCK_BYTES = 4 * 1024 * 1024
# Record layout: (document id, shingle set size, shingle).
_RECORD_DTYPES = (np.int64, np.int32, np.int64)
_FREQUENCY_BITS = 7


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the size of each text's shingle set and the concatenated shingle hashes.

    A text with at least one but fewer than ``width`` words yields a single shingle.
    """
    words = split_words(texts, Separators.WHITESPACE)
    counts = np.maximum(words.counts - width + 1, words.counts > 0)
    ngrams = compute_ngram_hashes(words.hashes(), words.bounds, width)[
        concat_ranges(words.bounds[:-1], counts)
    ]
    for text_ngrams in np.split(ngrams, sizes_to_offsets(counts)[1:-1]):
        text_ngrams.sort()
    rows = sizes_to_parent_indices(counts)
    unique_indices = find_run_starts(rows, ngrams)
    return np.bincount(rows[unique_indices], minlength=len(texts)), ngrams[
        unique_indices
    ].view(np.int64)


def build_frequency_ordered_sets(
    texts: DataFrame, width: int, percent: int, store: Store, shingles_per_bucket: int
) -> tuple[DataFrame, DataFrame]:
    """Return every document's set ``size``, and the sets with enough shared shingles to match.

    Each set has a ``doc_id``, a ``size``, its sorted shared ``tokens``, their count (``listed``) and
    ``prefix``, and a ``fingerprint``. A token packs a shingle's frequency into the high bits and its
    hash into the rest, so numeric order puts the rarest first. Sets with the same fingerprint meet
    the similarity threshold with each other, and are either identical or differ only in an equal
    number of shingles that occur in no other document.
    """
    stats_schema = (
        "docs array<struct<doc_id: long, size: long>>, "
        "repeated array<struct<shingle: long, holders: long>>"
    )
    count_shingles = partial(_count_frequent_shingles, width=width)
    block_stats = store(
        map_text_blocks(texts, count_shingles, stats_schema, _BLOCK_BYTES)
    )
    sizes = block_stats.select(inline("docs"))
    common_shingles = (
        block_stats.select(inline("repeated"))
        .groupBy("shingle")
        .agg(F.sum("holders").alias("holders"))
        .orderBy(desc("holders"), "shingle")
        .limit(MAX_COMMON_SHINGLES)
    )
    partition_kwargs = {
        "common": texts.sparkSession.sparkContext.broadcast(common_shingles.toArrow()),
        "buckets": math.ceil(
            (sizes.agg(F.sum("size")).first()[0] or 1) / shingles_per_bucket
        ),
    }
    set_schema = (
        "doc_id long, size long, listed long, fingerprint binary, "
        "prefix array<long>, tokens array<long>"
    )
    partition_shingles = partial(_partition_shingles, width=width, **partition_kwargs)
    shingles = map_text_blocks(texts, partition_shingles, PACKED_SCHEMA, _BLOCK_BYTES)
    tokens = map_buckets(
        shingles, partial(_find_shared_tokens, **partition_kwargs), PACKED_SCHEMA
    )
    return sizes, store(
        map_buckets(tokens, partial(_build_ordered_sets, percent=percent), set_schema)
    )


def _count_frequent_shingles(blocks: Batches, width: int) -> Batches:
    def to_struct_list(**columns: np.ndarray | pa.Array) -> pa.Array:
        entries = pa.record_batch(columns).to_struct_array()
        return to_list_array(entries, np.array([0, len(entries)]))

    for block in blocks:
        sizes, shingles = compute_shingle_sets(block["text"], width)
        shingles, doc_freqs = np.unique(shingles, return_counts=True)
        is_frequent = doc_freqs > 2
        yield pa.record_batch(
            {
                "docs": to_struct_list(doc_id=block["doc_id"], size=sizes),
                "repeated": to_struct_list(
                    shingle=shingles[is_frequent], holders=doc_freqs[is_frequent]
                ),
            }
        )


def _lookup_common_shingles(shingles: np.ndarray, common: Broadcast) -> np.ndarray:
    return pc.index_in(shingles, common.value["shingle"]).fill_null(-1).to_numpy()


def _partition_shingles(
    blocks: Batches, width: int, common: Broadcast, buckets: int
) -> Batches:
    for block in blocks:
        sizes, shingles = compute_shingle_sets(block["text"], width)
        doc_ids = np.repeat(block["doc_id"].to_numpy(), sizes)
        key_hashes = hash_uint64(
            np.where(_lookup_common_shingles(shingles, common) >= 0, doc_ids, shingles)
        )
        yield pack(
            key_hashes % buckets,
            [doc_ids, np.repeat(sizes.astype(np.int32), sizes), shingles],
        )


def _find_shared_tokens(parcels: pa.Table, common: Broadcast, buckets: int) -> pa.Table:
    doc_ids, sizes, shingles = unpack(parcels, _RECORD_DTYPES)
    unique_shingles, inverse, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    common_indices = _lookup_common_shingles(unique_shingles, common)
    doc_freqs[common_indices >= 0] = common.value["holders"].to_numpy()[
        common_indices[common_indices >= 0]
    ]
    log_freqs = (
        (4 * np.log2(doc_freqs)).astype(np.uint64).clip(max=2**_FREQUENCY_BITS - 1)
    )
    tokens = (
        log_freqs << 63 - _FREQUENCY_BITS
        | unique_shingles.view(np.uint64) >> _FREQUENCY_BITS + 1
    )
    shared_indices = np.flatnonzero(doc_freqs[inverse] > 1)
    records = [
        doc_ids[shared_indices],
        sizes[shared_indices],
        tokens[inverse[shared_indices]],
    ]
    return pa.table(pack(hash_uint64(doc_ids[shared_indices]) % buckets, records))


def _build_ordered_sets(parcels: pa.Table, percent: int) -> pa.Table:
    token_doc_ids, sizes, tokens = unpack(parcels, _RECORD_DTYPES)
    doc_order = np.argsort(token_doc_ids, kind="stable")
    starts = find_run_starts(token_doc_ids[doc_order])
    doc_ids, sizes = token_doc_ids[doc_order[starts]], sizes[doc_order[starts]].astype(
        np.int64
    )
    shared_counts = np.diff(starts, append=len(token_doc_ids))
    prefix_lengths = compute_prefix_lengths(sizes, shared_counts, percent)
    doc_ids, sizes, shared_counts, starts, prefix_lengths = (
        column[prefix_lengths > 0]
        for column in (doc_ids, sizes, shared_counts, starts, prefix_lengths)
    )
    tokens = tokens[doc_order[concat_ranges(starts, shared_counts)]]
    offsets = sizes_to_offsets(shared_counts)
    fingerprints = []
    for doc_id, size, start, end in zip(doc_ids, sizes, offsets[:-1], offsets[1:]):
        tokens[start:end].sort()
        # If two sets differ only in corpus-unique shingles, their intersection is exactly these tokens.
        meets_threshold = (100 + percent) * (end - start) >= 2 * percent * size
        hash_input = (
            np.append(tokens[start:end], size) if meets_threshold else doc_id.tobytes()
        )
        fingerprints.append(hashlib.blake2b(hash_input, digest_size=16).digest())
    return pa.table(
        {
            "doc_id": doc_ids,
            "size": sizes,
            "listed": shared_counts,
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "prefix": to_list_array(
                tokens[concat_ranges(offsets[:-1], prefix_lengths)],
                sizes_to_offsets(prefix_lengths),
            ),
            "tokens": to_list_array(tokens, offsets),
        }
    )
