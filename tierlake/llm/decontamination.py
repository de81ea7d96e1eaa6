"""Detect and remove training documents that contain benchmark text.

Each task builds a suffix array over one shard of training text at a time and binary-searches it
for every benchmark suffix. A suffix whose longest match covers a full window is then expanded to
all its occurrences. Documents never span shards, so their text is never shuffled.

Tasks write the benchmark to shared storage in parts of bounded size. Each shard searches all parts
with the same suffix array, so the corpus is read once regardless of benchmark size.

Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_sort,
    col,
    collect_list,
    concat_ws,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from tierlake.llm.arrays import (
    sizes_to_offsets,
    distinct_pairs,
    sizes_to_parent_indices,
    concat_ranges,
    find_run_starts,
    to_list_array,
)
from tierlake.llm.documents import (
    Batches,
    distinct_documents,
    map_text_blocks,
    exclude_documents,
)
from tierlake.llm.mapped import map_arrays, write_arrays
from tierlake.llm.parcels import map_buckets
from tierlake.llm.shipping import ship_library
from tierlake.llm.suffix_array import END_TOKEN, Sequences, SuffixArray
from tierlake.llm.words import Separators, split_words
from tierlake.sources.scratch import create_scratch_dir

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 1024 * 1024
BENCHMARK_PART_BYTES = 8 * 1024 * 1024

_HIT_SCHEMA = (
    "doc_id long, n_words long, longest_match long, item_ids array<string>, "
    "spans array<struct<start: long, end: long>>"
)
_MATCH_SCHEMA = (
    "item_id string, item_word long, n_words long, doc_id long, doc_word long"
)
_ITEM_ID_SCHEMA = pa.schema({"item_id": pa.string()})


@dataclass(frozen=True)
class _ShardSearchResult:
    """A shard and its longest match for each of the benchmark's ``suffixes``."""

    doc_ids: pa.Array
    docs: Sequences
    index: SuffixArray
    item_ids: pa.Array
    items: Sequences
    item_index: SuffixArray
    suffixes: np.ndarray
    lengths: np.ndarray
    places: np.ndarray


@dataclass(frozen=True)
class _MatchedWindows:
    """Distinct windows found in a shard. Positions (``places``) and ``items`` are grouped by window."""

    widths: np.ndarray
    place_counts: np.ndarray
    places: np.ndarray
    item_counts: np.ndarray
    items: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find the word spans in each document that match a window of a benchmark item.

    A window is ``window`` consecutive words of an item's ``text``, or all words of a shorter item.
    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit``, the matched ``spans``
    (zero-based word offsets, end exclusive), the sorted ``item_ids`` as strings, and
    ``longest_match``, the length in words of the longest verbatim match starting at a window.

    Null and empty texts have zero words. Items with a null id are matched but not listed, and
    duplicate items count once. Documents are deduplicated by id, and null ids are dropped.
    """
    texts = distinct_documents(docs, "text")
    report = partial(_report_hits, window=window)
    partial_hits, num_parts = _search_benchmark(
        texts, benchmark, report, _HIT_SCHEMA, shard_bytes, part_bytes
    )
    hits = partial_hits if num_parts == 1 else _merge_hits(partial_hits)
    zero = lit(0).cast("long")
    n_hit = aggregate(
        "spans", zero, lambda acc, span: acc + span["end"] - span["start"]
    )
    return hits.withColumn("n_hit", n_hit).withColumn(
        "item_ids", array_sort(array_compact(array_distinct("item_ids")))
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop all rows for any ``doc_id`` that has a row containing a benchmark window.

    Windows are defined in :func:`find_contamination`. A row with a null id or no words never
    triggers removal. The remaining rows are unchanged.
    """
    texts = docs.select(col("doc_id").cast("long"), "text")
    report = partial(_report_hit_ids, window=window)
    hit_ids, _ = _search_benchmark(
        texts, benchmark, report, "doc_id long", SHARD_BYTES, BENCHMARK_PART_BYTES
    )
    return exclude_documents(docs, hit_ids)


def longest_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    min_words: int = 5,
    shard_bytes: int = SHARD_BYTES,
    part_bytes: int = BENCHMARK_PART_BYTES,
) -> DataFrame:
    """Find each benchmark item's longest verbatim corpus match of at least ``min_words`` words.

    Returns ``item_id`` as a string, ``n_words``, and the location of one such match: ``item_word``,
    ``doc_id`` and ``doc_word``. Nulls, empty texts and duplicates are handled as in
    :func:`find_contamination`.
    """
    texts = distinct_documents(docs, "text")
    report = partial(_report_longest_match_per_item, min_words=max(min_words, 1))
    matches, _ = _search_benchmark(
        texts, benchmark, report, _MATCH_SCHEMA, shard_bytes, part_bytes
    )
    best_match = F.max(struct("n_words", "item_word", "doc_id", "doc_word")).alias(
        "best"
    )
    return matches.groupBy("item_id").agg(best_match).select("item_id", "best.*")


def _search_benchmark(
    texts: DataFrame,
    benchmark: DataFrame,
    report: Callable[[_ShardSearchResult], pa.RecordBatch],
    schema: str,
    shard_bytes: int,
    part_bytes: int,
) -> tuple[DataFrame, int]:
    """Return the ``report`` output for every shard and benchmark part, and the number of parts."""
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter("text != ''")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    num_parts = math.ceil((total_bytes or 1) / part_bytes)
    folder = _write_benchmark_parts(items, num_parts)
    search_fn = partial(_search_shards, folder=folder, parts=num_parts, report=report)
    return map_text_blocks(texts, search_fn, schema, shard_bytes), num_parts


def _write_benchmark_parts(items: DataFrame, parts: int) -> str:
    """Write the items and their suffix arrays to numbered files and return the directory."""
    spark = items.sparkSession
    folder = create_scratch_dir(spark, "benchmark")

    def write_part(part: pa.Table) -> pa.Table:
        rows = part.filter(part["text"].is_valid())
        item_ids = pa.record_batch(
            [rows["item_id"].combine_chunks()], schema=_ITEM_ID_SCHEMA
        )
        tokenized = _tokenize_texts(rows["text"].combine_chunks())
        arrays = {
            "item_ids": np.frombuffer(item_ids.serialize(), np.uint8),
            "tokens": tokenized.tokens,
            "counts": tokenized.counts,
            "order": SuffixArray(tokenized.tokens).order,
        }
        return pa.table(
            {"bytes": [write_arrays(f"{folder}/{part['bucket'][0]}.arrow", arrays)]}
        )

    ship_library(spark)
    bucketed = items.withColumn("bucket", pmod(xxhash64("item_id", "text"), lit(parts)))
    # Add a null-text placeholder row per bucket so that empty parts are written too.
    padded = bucketed.unionByName(
        spark.range(parts).toDF("bucket"), allowMissingColumns=True
    )
    map_buckets(padded, write_part, "bytes long").count()
    return folder


def _tokenize_texts(texts: pa.Array) -> Sequences:
    return Sequences.of(split_words(texts, Separators.NOT_ALPHANUMERIC))


def _search_shards(
    shards: Batches,
    folder: str,
    parts: int,
    report: Callable[[_ShardSearchResult], pa.RecordBatch],
) -> Batches:
    for shard in shards:
        doc_ids = shard["doc_id"]
        docs = _tokenize_texts(shard["text"])
        index = SuffixArray(docs.tokens)
        for part in (
            map_arrays(f"{folder}/{part_id}.arrow") for part_id in range(parts)
        ):
            item_ids = pa.ipc.read_record_batch(
                pa.py_buffer(part["item_ids"]), _ITEM_ID_SCHEMA
            )[0]
            items = Sequences(part["tokens"], part["counts"])
            item_index = SuffixArray(items.tokens, part["order"])
            suffixes = np.flatnonzero(items.tokens != END_TOKEN)
            matches = index.longest_matches(items.tokens, suffixes)
            yield report(
                _ShardSearchResult(
                    doc_ids,
                    docs,
                    index,
                    item_ids,
                    items,
                    item_index,
                    suffixes,
                    *matches,
                )
            )


def _find_matched_windows(search: _ShardSearchResult, window: int) -> _MatchedWindows:
    """Expand each distinct window to its positions once, even if many items share it (e.g. a prompt)."""
    items = search.items.locate(search.suffixes)[0]
    widths = search.items.counts[items].clip(max=window)
    is_match = search.lengths >= widths
    items, widths = items[is_match], widths[is_match]
    starts, ends = search.index.occurrences(
        search.items.tokens, search.suffixes[is_match], widths
    )
    window_keys = widths * len(search.index.order) + starts
    _, unique_indices, window_ids = np.unique(
        window_keys, return_index=True, return_inverse=True
    )
    position_counts = (ends - starts)[unique_indices]
    positions = search.index.order[
        concat_ranges(starts[unique_indices], position_counts)
    ]
    window_ids, items = distinct_pairs(window_ids, items)
    return _MatchedWindows(
        widths[unique_indices],
        position_counts,
        positions,
        np.bincount(window_ids),
        items,
    )


def _get_doc_item_pairs(
    windows: _MatchedWindows, doc_rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct (document row, matched item) pairs, given the row of each match position."""
    window_ids, doc_rows = distinct_pairs(
        sizes_to_parent_indices(windows.place_counts), doc_rows
    )
    counts = windows.item_counts[window_ids]
    items = windows.items[
        concat_ranges(sizes_to_offsets(windows.item_counts)[window_ids], counts)
    ]
    return distinct_pairs(np.repeat(doc_rows, counts), items)


def _report_hit_ids(search: _ShardSearchResult, window: int) -> pa.RecordBatch:
    doc_rows = search.docs.locate(_find_matched_windows(search, window).places)[0]
    return pa.record_batch({"doc_id": search.doc_ids.take(np.unique(doc_rows))})


def _report_hits(search: _ShardSearchResult, window: int) -> pa.RecordBatch:
    docs = search.docs
    num_tokens = len(search.docs.tokens)
    windows = _find_matched_windows(search, window)
    positions = windows.places
    widths = np.repeat(windows.widths, windows.place_counts)
    doc_rows = docs.locate(positions)[0]
    row_indices = np.arange(len(docs.counts) + 1)

    coverage_deltas = np.bincount(positions, minlength=num_tokens)
    coverage_deltas -= np.bincount(positions + widths, minlength=num_tokens)
    edges = np.flatnonzero(np.diff(coverage_deltas.cumsum() > 0, prepend=False))
    span_rows, span_starts = docs.locate(edges[0::2])
    span_ends = span_starts + edges[1::2] - edges[0::2]
    spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])

    longest_match = np.zeros(len(docs.counts), np.int64)
    np.maximum.at(
        longest_match,
        doc_rows,
        search.item_index.longest_matches(docs.tokens, positions)[0],
    )

    matched_rows, items = _get_doc_item_pairs(windows, doc_rows)
    return pa.record_batch(
        {
            "doc_id": search.doc_ids,
            "n_words": docs.counts,
            "longest_match": longest_match,
            "item_ids": to_list_array(
                search.item_ids.take(items), np.searchsorted(matched_rows, row_indices)
            ),
            "spans": to_list_array(spans, np.searchsorted(span_rows, row_indices)),
        }
    )


def _report_longest_match_per_item(
    search: _ShardSearchResult, min_words: int
) -> pa.RecordBatch:
    items, item_offsets = search.items.locate(search.suffixes)
    longest_first = np.lexsort((-search.lengths, items))
    best = longest_first[find_run_starts(items[longest_first])]
    best = best[search.lengths[best] >= min_words]
    doc_rows, doc_offsets = search.docs.locate(search.places[best])
    return pa.record_batch(
        {
            "item_id": search.item_ids.take(items[best]),
            "item_word": item_offsets[best],
            "n_words": search.lengths[best],
            "doc_id": search.doc_ids.take(doc_rows),
            "doc_word": doc_offsets,
        }
    )


def _merge_hits(hits: DataFrame) -> DataFrame:
    """Aggregate each document's hits across benchmark parts, merging overlapping or adjacent spans."""
    merge_spans_sql = """
        aggregate(spans, slice(spans, 1, 0), (done, span) -> if(
            span.start <= try_element_at(done, -1).end,
            array_append(slice(done, 1, size(done) - 1), named_struct(
                'start', element_at(done, -1).start,
                'end', greatest(element_at(done, -1).end, span.end))),
            array_append(done, span)))
    """
    return (
        hits.groupBy("doc_id", "n_words")
        .agg(
            F.max("longest_match").alias("longest_match"),
            flatten(collect_list("item_ids")).alias("item_ids"),
            array_sort(flatten(collect_list("spans"))).alias("spans"),
        )
        .withColumn("spans", expr(merge_spans_sql))
    )
