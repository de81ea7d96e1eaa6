"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Sort each set by ascending shingle frequency and deduplicate by fingerprint. Equivalent sets
   (identical sets, or templated pages that differ only in a serial number) have the same
   neighbours and are represented by their minimum id.
2. Assign sets that are likely to be similar to the same block, and split oversized blocks.
3. Join sets to blocks on their prefix shingles. Each set is then shuffled once per tile (a pair
   of blocks) in which it may have a match, instead of once per candidate.
4. Apply the length, positional and suffix filters in each tile and verify the remaining
   candidates. A pair of sets is compared in only one tile, so it is verified once.

This splits a near-duplicate cluster into many tiles of bounded size, and its pairs are only
materialized on request. Words are split on ASCII whitespace, with A to Z lower-cased.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    element_at,
    explode,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    xxhash64,
)

from tierlake.llm.documents import distinct_documents
from tierlake.llm.prefix_filter import OrderedSets
from tierlake.llm.shingles import BUCKET_SHINGLES, build_frequency_ordered_sets
from tierlake.llm.steps import Store, stored_steps
from tierlake.operators.components import connected_components
from tierlake.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80
BLOCK_SETS = 1024
BLOCK_TOKENS = 500_000


def cluster_near_duplicates(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_sets: int = BLOCK_SETS,
    bucket_shingles: int = BUCKET_SHINGLES,
) -> DataFrame:
    """Cluster documents by the Jaccard similarity of their ``width``-word shingle sets.

    Two documents share an edge if their similarity is at least ``percent`` percent. Returns one
    row per document with ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its
    connected component, including its own) and ``n_links`` (its number of direct neighbours).

    A text shorter than ``width`` words is a single shingle. A null text, or one without words, has
    an empty set and no edges. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    texts = distinct_documents(docs, "text")
    with stored_steps(docs.sparkSession) as store:
        sizes, sets = build_frequency_ordered_sets(
            texts, width, percent, store, bucket_shingles
        )
        representatives = store(_aggregate_by_fingerprint(sets))

        def find_edges(tile: pa.Table) -> pa.Table:
            return _find_spanning_edges(tile, percent)

        tiles = _group_into_tiles(sets, representatives, percent, block_sets, store)
        edges = store(
            tiles.applyInArrow(find_edges, "src long, dst long, partners long")
        )
        components = store(connected_components(edges.filter(col("src") != col("dst"))))
        min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
        degrees = edges.groupBy("src").sum("partners").toDF("node", "partners")
        clusters = (
            representatives.withColumnRenamed("doc_id", "node")
            .join(components.join(min_ids, "component"), "node", "left")
            .join(degrees, "node", "left")
            .select(
                "fingerprint",
                coalesce("least", "node").alias("component_id"),
                (col("copies") - 1 + coalesce("partners", lit(0))).alias("n_links"),
            )
        )
        members = sets.select("doc_id", "fingerprint").join(clusters, "fingerprint")
        return materialize(
            sizes.join(members, "doc_id", "left").select(
                "doc_id",
                col("size").alias("n_shingles"),
                coalesce("component_id", "doc_id").alias("component_id"),
                coalesce("n_links", lit(0)).alias("n_links"),
            )
        )


def find_similar_pairs(
    docs: DataFrame,
    width: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    block_sets: int = BLOCK_SETS,
    bucket_shingles: int = BUCKET_SHINGLES,
) -> DataFrame:
    """Return the edges of the similarity graph used by :func:`cluster_near_duplicates`.

    Each row has ``doc_id`` < ``other_id`` and their ``similarity``.

    Matching documents are equivalent if their sets have the same size and differ at most in
    shingles that occur nowhere else. The minimum id of such a group is paired with each other
    member, and represents the group in all other pairs.
    """
    texts = distinct_documents(docs, "text")
    with stored_steps(docs.sparkSession) as store:
        sets = build_frequency_ordered_sets(
            texts, width, percent, store, bucket_shingles
        )[1]
        representatives = store(_aggregate_by_fingerprint(sets))

        def score_pairs(tile: pa.Table) -> pa.Table:
            return _score_tile_pairs(tile, percent)

        similarity = col("listed") / (2 * col("size") - col("listed"))
        equivalent_pairs = (
            representatives.join(
                sets.withColumnRenamed("doc_id", "other_id"), "fingerprint"
            )
            .filter(col("doc_id") != col("other_id"))
            .select("doc_id", "other_id", similarity.alias("similarity"))
        )
        tiles = _group_into_tiles(sets, representatives, percent, block_sets, store)
        pairs = tiles.applyInArrow(
            score_pairs, "doc_id long, other_id long, similarity double"
        )
        return materialize(pairs.unionByName(equivalent_pairs))


def _aggregate_by_fingerprint(sets: DataFrame) -> DataFrame:
    """Return the minimum ``doc_id`` and the document count (``copies``) per ``fingerprint``."""
    return sets.groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("copies")
    )


def _assign_blocks(sets: DataFrame, block_sets: int) -> DataFrame:
    """Add a ``block`` column that co-locates near-duplicates in a small number of tiles.

    Block assignment affects performance only, not which edges are found. The blocking key is the
    minimum id whose prefix contains the set's last prefix token. That is the most frequent token
    in the prefix, so it is the most likely to come from the original text rather than an edit.
    """
    blocking_keys = (
        sets.select("doc_id", explode("prefix").alias("token"))
        .groupBy("token")
        .agg(F.min("doc_id").alias("leader"))
    )
    keyed_sets = sets.withColumn("token", element_at("prefix", -1)).join(
        blocking_keys, "token"
    )
    load_factor = greatest(count("*") / block_sets, F.sum("listed") / BLOCK_TOKENS)
    split_counts = keyed_sets.groupBy("leader").agg(ceil(load_factor).alias("parts"))
    block = xxhash64("leader", pmod(xxhash64("doc_id"), col("parts")))
    return keyed_sets.join(split_counts, "leader").select(
        *sets.columns, block.alias("block")
    )


def _group_into_tiles(
    sets: DataFrame,
    representatives: DataFrame,
    percent: int,
    block_sets: int,
    store: Store,
) -> GroupedData:
    """Group distinct sets by block pair, keeping those with a candidate in the other block."""
    distinct_sets = sets.select("doc_id", "size", "listed", "prefix").join(
        representatives.select("doc_id", "copies"), "doc_id"
    )
    postings = (
        store(_assign_blocks(distinct_sets, block_sets))
        .select("*", posexplode("prefix").alias("place", "token"))
        .withColumn("rest", col("listed") - col("place"))
    )
    token_block_stats = postings.groupBy("token", col("block").alias("other")).agg(
        F.min("size").alias("least_size"),
        F.max("rest").alias("most_rest"),
        count("*").alias("sets"),
    )
    # Apply the positional filter against the best-case set that the block could contain.
    scaled_max_overlap = (100 + percent) * least("rest", "most_rest")
    tile_assignments = (
        postings.join(token_block_stats, "token")
        .filter((col("other") != col("block")) | (col("sets") > 1))
        .filter(scaled_max_overlap >= percent * (col("size") + col("least_size")))
        .select("doc_id", "copies", "block", "other")
        .distinct()
    )
    return (
        tile_assignments.join(
            sets.select("doc_id", "size", "listed", "tokens"), "doc_id"
        )
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .groupBy("low", "high")
    )


def _find_tile_edges(
    tile: pa.Table, percent: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Find the edges between a tile's two blocks, or within the block if there is only one.

    The tile must be sorted by block.
    """
    sizes, token_counts, blocks = (
        tile[name].to_numpy() for name in ("size", "listed", "block")
    )
    sets = OrderedSets(
        sizes, token_counts, pc.list_flatten(tile["tokens"]).to_numpy(), percent
    )
    return sets.links(
        np.flatnonzero(blocks == blocks[-1]), np.flatnonzero(blocks == blocks[0])
    )


def _find_spanning_edges(tile: pa.Table, percent: int) -> pa.Table:
    """Return each matched set's component root (minimum id) and neighbour count in the tile."""
    tile = tile.sort_by("block")
    doc_ids = tile["doc_id"].to_numpy()
    copies = tile["copies"].to_numpy()
    roots = doc_ids.copy()
    degrees = np.zeros(len(tile), np.int64)
    for probe, matches, _ in _find_tile_edges(tile, percent):
        degrees[probe] += copies[matches].sum()
        degrees[matches] += copies[probe]
        if (roots[matches] != roots[probe]).any():
            roots_to_merge = np.append(roots[matches], roots[probe])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"src": doc_ids, "dst": roots, "partners": degrees}).filter(
        degrees > 0
    )


def _score_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    tile = tile.sort_by("block")
    edges = [
        np.stack(np.broadcast_arrays(*result))
        for result in _find_tile_edges(tile, percent)
    ]
    probes, matches, overlaps = np.hstack([np.empty((3, 0), np.int64), *edges])
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["size"].to_numpy()
    return pa.table(
        {
            "doc_id": np.minimum(doc_ids[probes], doc_ids[matches]),
            "other_id": np.maximum(doc_ids[probes], doc_ids[matches]),
            "similarity": overlaps / (sizes[probes] + sizes[matches] - overlaps),
        }
    )
