"""Exact BM25 top-k search over a sharded inverted index.

Shards and query blocks are size-bounded files on shared storage, so neither the corpus nor the
queries are broadcast. Each task runs one query block against a few shards, carrying each query's
score threshold from one shard to the next. All shards are scored with corpus-wide statistics, so
merging the per-task results gives the global top k.
"""

import math
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log1p,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from tierlake.llm.arrays import find_run_starts
from tierlake.llm.documents import Batches, distinct_documents, map_text_blocks
from tierlake.llm.mapped import map_arrays, write_arrays
from tierlake.llm.steps import stored_steps
from tierlake.llm.wand import SCORE_UNITS, Ranking, Shard, build_shard, build_postings
from tierlake.llm.words import Separators, split_words
from tierlake.sources.folders import StorageFolder
from tierlake.sources.scratch import create_scratch_dir

K1, B = 1.2, 0.75
TOP_K = 10
SHARD_POSTINGS = 3_000_000
QUERY_BLOCK_TERMS = 200_000
SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class SearchIndex:
    """A sharded inverted index on shared storage.

    Attributes:
        shards: the ``file`` path of each shard.
        terms: each hashed ``term`` with its corpus-wide ``idf``.
    """

    shards: DataFrame
    terms: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "SearchIndex":
        """Load an index written to ``folder`` by :func:`build_index`."""
        return cls(
            spark.read.parquet(f"{folder}/shards"),
            spark.read.parquet(f"{folder}/terms"),
        )


def build_index(
    docs: DataFrame,
    folder: str | None = None,
    k1: float = K1,
    b: float = B,
    shard_postings: int = SHARD_POSTINGS,
) -> SearchIndex:
    """Index each document's full ``text`` into a new ``folder`` (default: a scratch directory).

    Texts aren't shuffled. A null or empty text counts as a document and matches nothing. Rows
    with a null id are dropped, and documents are deduplicated by id.
    """
    spark = docs.sparkSession
    texts = distinct_documents(docs, "text")
    folder = folder or create_scratch_dir(spark, "index")
    StorageFolder(spark, folder).make("postings")
    block_sizes = map_text_blocks(texts, _sizes, "documents long, words long")
    num_docs, num_words = (total or 0 for total in block_sizes.groupBy().sum().first())

    def write_shards(blocks: Batches) -> Batches:
        parts = (
            _compute_bm25_impacts(block, k1, b, max(num_words, 1) / num_docs)
            for block in blocks
        )
        for shard in _build_shards(parts, shard_postings):
            # Files from failed task attempts never reach the shards table, so they are never read.
            shard_path = f"{folder}/postings/{uuid.uuid4().hex}.arrow"
            write_arrays(shard_path, shard)
            yield pa.record_batch({"file": [shard_path]})

    map_text_blocks(texts, write_shards, "file string").write.parquet(
        f"{folder}/shards"
    )
    doc_freq = F.sum("holders")
    (
        spark.read.parquet(f"{folder}/shards")
        .mapInArrow(_read_term_dictionaries, "term long, holders int")
        .groupBy("term")
        .agg(log1p((num_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"))
        .write.parquet(f"{folder}/terms")
    )
    return SearchIndex.load(spark, folder)


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = TOP_K,
    terms_per_block: int = QUERY_BLOCK_TERMS,
) -> DataFrame:
    """Find the top ``k`` documents for the distinct terms in each query's full ``text``.

    Returns ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties are broken by document
    id. Only documents that share a term with the query are returned, so a null or empty query
    yields no rows. Queries are deduplicated by ``query_id``, and those with a null id are dropped.
    """
    folder = create_scratch_dir(queries.sparkSession, "queries")
    num_blocks = _write_query_blocks(index, queries, folder, terms_per_block)
    num_shard_groups = math.ceil(max(index.shards.count(), 1) / SHARDS_PER_TASK)
    tasks = (
        index.shards.groupBy(pmod(xxhash64("file"), lit(num_shard_groups)))
        .agg(array_sort(collect_list("file")).alias("shards"))
        .select("shards", explode(sequence(lit(0), lit(num_blocks - 1))).alias("block"))
        .repartition(num_shard_groups * num_blocks)
    )
    search_partition = partial(_search_shards, folder=folder, k=k)
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return (
        tasks.mapInArrow(search_partition, "query_id long, doc_id long, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "doc_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _sizes(blocks: Batches) -> Batches:
    for block in blocks:
        words = split_words(block["text"], Separators.NOT_ALPHANUMERIC)
        yield pa.record_batch({"documents": [len(block)], "words": [len(words.starts)]})


def _compute_bm25_impacts(
    block: pa.RecordBatch, k1: float, b: float, avg_doc_length: float
) -> list[np.ndarray]:
    """Return a block's document ids and postings, with each posting's BM25 term-frequency factor."""
    rows, terms, term_freqs, doc_lengths = build_postings(block["text"])
    length_norms = k1 * (1 - b + b * doc_lengths / avg_doc_length)
    impacts = term_freqs * (k1 + 1) / (term_freqs + length_norms[rows])
    return [
        block["doc_id"].to_numpy(),
        rows.astype(np.int32),
        terms,
        impacts.astype(np.float32),
    ]


def _build_shards(
    parts: Iterator[list[np.ndarray]], shard_postings: int
) -> Iterator[dict[str, np.ndarray]]:
    buffer, num_docs, buffer_size = [], 0, 0
    for doc_ids, rows, terms, impacts in parts:
        buffer.append((doc_ids, rows + num_docs, terms, impacts))
        num_docs = num_docs + len(doc_ids)
        buffer_size = buffer_size + len(doc_ids) + len(terms)
        if buffer_size >= shard_postings:
            yield build_shard(*map(np.concatenate, zip(*buffer)))
            buffer, num_docs, buffer_size = [], 0, 0
    if buffer:
        yield build_shard(*map(np.concatenate, zip(*buffer)))


def _read_term_dictionaries(batches: Batches) -> Batches:
    for batch in batches:
        for shard in map(map_arrays, batch["file"].to_pylist()):
            yield pa.record_batch(
                {"term": shard["terms"], "holders": np.diff(shard["bounds"])}
            )


def _extract_query_terms(blocks: Batches) -> Batches:
    for block in blocks:
        postings = build_postings(block["text"])
        yield pa.record_batch(
            {"query_id": block["doc_id"].take(postings.rows), "term": postings.terms}
        )


def _write_query_blocks(
    index: SearchIndex, queries: DataFrame, folder: str, terms_per_block: int
) -> int:
    """Write the query terms found in the index to numbered files and return the file count.

    Each file holds about ``terms_per_block`` terms.
    """
    spark = queries.sparkSession
    texts = distinct_documents(
        queries.select(col("query_id").alias("doc_id"), "text"), "text"
    )

    def write_block(block: pa.Table) -> pa.Table:
        terms = block.drop_null().sort_by(
            [("query_id", "ascending"), ("term", "ascending")]
        )
        arrays = {name: terms[name].to_numpy() for name in ("query_id", "term", "idf")}
        return pa.table(
            {"bytes": [write_arrays(f"{folder}/{block['block'][0]}.arrow", arrays)]}
        )

    with stored_steps(spark) as store:
        terms = map_text_blocks(texts, _extract_query_terms, "query_id long, term long")
        weighted_terms = store(terms.join(index.terms, "term"))
        num_blocks = math.ceil(max(weighted_terms.count(), 1) / terms_per_block)
        return (
            weighted_terms.withColumn(
                "block", pmod(xxhash64("query_id"), lit(num_blocks))
            )
            .unionByName(
                spark.range(num_blocks).toDF("block"), allowMissingColumns=True
            )
            .groupBy("block")
            .applyInArrow(write_block, "bytes long")
            .count()
        )


def _search_shards(batches: Batches, folder: str, k: int) -> Batches:
    for task in (task for batch in batches for task in batch.to_pylist()):
        block = map_arrays(f"{folder}/{task['block']}.arrow")
        query_starts = find_run_starts(block["query_id"])
        query_slices = list(map(slice, query_starts, [*query_starts[1:], None]))
        terms, term_indices = np.unique(block["term"], return_inverse=True)
        rankings = [Ranking()] * len(query_slices)
        for shard in map(Shard, map(map_arrays, task["shards"])):
            posting_lists = shard.lists_of(terms)[term_indices]
            rankings = [
                shard.search(
                    posting_lists[query_slice], block["idf"][query_slice], k, ranking
                )
                for query_slice, ranking in zip(query_slices, rankings)
            ]
        doc_ids, scores = map(np.concatenate, zip(Ranking(), *rankings))
        hit_counts = np.array([len(ranking.doc_ids) for ranking in rankings], np.int64)
        query_ids = np.repeat(block["query_id"][query_starts], hit_counts)
        yield pa.record_batch(
            {"query_id": query_ids, "doc_id": doc_ids, "score": scores / SCORE_UNITS}
        )
