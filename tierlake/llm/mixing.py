"""Mix sources according to target weights using Sainte-Laguë apportionment.

Each source's documents are concatenated in seeded order, repeated once per allowed epoch and split
into fixed-size blocks. Blocks in the mix are the apportioned seats: a source with ``k`` blocks has
the quotient ``target / (2k + 1)``, and the highest quotient gets the next block. Shards are filled
in allocation order, so every shard and every prefix of the shard sequence is also proportional.
Each source fills its quotas with its own blocks, so the seed determines which text is sampled.

Sources, allocations and documents all stay in Spark, and running sums are computed in buckets. This
scales to any number of sources and tolerates skew where one source holds most of the documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from tierlake.llm.documents import distinct_documents, deduplicate_by_doc_id
from tierlake.operators.lookups import Lookup
from tierlake.operators.scans import running_sum, scan
from tierlake.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
SHARD_BLOCKS = 16_384
# Blocks shrink for a small corpus so that an average source has at least this many.
MIN_BLOCKS_PER_SOURCE = 256

_BLOCKS_PER_TASK = 65_536
_OFFSET_BUCKET_BITS = 12


@dataclass(frozen=True)
class Mix:
    """The result of mixing sources. Sizes are measured in words.

    Attributes:
        quotas: The integer number of ``blocks`` allocated per ``shard`` and ``source``.
        pieces: One row per document slice assigned to a shard, with ``doc_id``, ``epoch``,
            ``shard``, ``first_word``, ``n_words`` and ``is_whole``.
        documents: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``, the
            number of words sampled from the document, including repeats.
    """

    quotas: DataFrame
    pieces: DataFrame
    documents: DataFrame
    block_words: int


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to sources sorted by code point, nulls last."""
    source_name = coalesce("source", lit(""))
    sources = docs.select("source").distinct().withColumn("unnamed", isnull("source"))
    bucket = struct("unnamed", substring(source_name, 1, 4))
    ranked = scan(sources, [], ["unnamed", "source"], bucket, rank=running_sum(lit(1)))
    cycle_index = ((col("rank") - 1) % len(cycle)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in cycle])[cycle_index].alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    fraction: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
) -> Mix:
    """Sample ``fraction`` of the corpus's words, in proportion to each source's ``weight``.

    Each target is capped at ``max_epochs`` times the source's size, and the excess is redistributed
    by weight. The result is deterministic for the same rows and seed, regardless of partitioning.
    Tied quotients are broken by source sort order.

    Null is treated as a regular source, and sources without a positive weight contribute nothing.
    Null or empty texts have size 0. Rows with a null id are dropped, and ids are deduplicated.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    texts = distinct_documents(docs, "text", "source")
    doc_sizes = materialize(texts.select("doc_id", size.alias("size"), _source_key()))
    max_weights = weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(max_weights, "key", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("capacity", col("source_size") * max_epochs)
    )
    n_sources, total_words = sources.agg(count("*"), F.sum("source_size")).first()
    budget = fraction * (total_words or 0)
    block_words = max(
        1, min(block_words, int(budget / max(n_sources, 1) / MIN_BLOCKS_PER_SOURCE))
    )
    sources = _with_target_sizes(sources, budget)
    allocations = materialize(
        _allocate_blocks(sources, n_sources, block_words, shard_blocks)
    )

    enriched = Lookup(sources, "key").attach(
        _with_word_offsets(doc_sizes, seed), col("key"), "of"
    )
    doc_offsets = materialize(
        enriched.select(
            "doc_id", "key", "size", "offset", "of.source_size", "of.target"
        )
    )
    pieces = _pieces(doc_offsets, allocations, block_words, max_epochs)
    sampled_counts = pieces.groupBy("doc_id").agg(F.sum("n_words").alias("taken"))
    return Mix(
        quotas=allocations.groupBy("shard", "key.source").agg(
            count("*").alias("blocks")
        ),
        pieces=pieces.groupBy("doc_id", "epoch", "shard").agg(
            F.min("first_word").alias("first_word"),
            F.sum("n_words").alias("n_words"),
            (F.sum("n_words") == F.max("size")).alias("is_whole"),
        ),
        documents=doc_offsets.join(sampled_counts, "doc_id", "left")
        .select("doc_id", "key.source", "size", "source_size", "target", "taken")
        .fillna({"taken": 0}),
        block_words=block_words,
    )


def build_mixed_texts(docs: DataFrame, mix: Mix) -> DataFrame:
    """Return each piece of the mix with its ``text`` and its input row as a ``document`` struct.

    Documents sampled in full keep their exact text. They are only split at quota boundaries.
    """
    deduped = deduplicate_by_doc_id(docs).select(
        "doc_id", "text", struct("*").alias("document")
    )
    words = regexp_extract_all("text", lit(rf"{WORD_PATTERN}[\x20\x09-\x0D]*"), 0)
    word_slice = F.slice(
        words, col("first_word").cast("int") + 1, col("n_words").cast("int")
    )
    text = when(col("is_whole"), col("text")).otherwise(array_join(word_slice, ""))
    return mix.pieces.join(deduped, "doc_id").withColumn("text", text)


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return struct(col("source").cast("string").alias("source")).alias("key")


def _with_target_sizes(sources: DataFrame, budget: float) -> DataFrame:
    """Add ``target`` sizes by water-filling until the budget is met or every source is capped."""
    scale = 0.0
    while True:
        is_capped = col("weight") * scale > col("capacity")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("capacity"))),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_scale = (
            (budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else scale
        )
        if next_scale <= scale:
            return sources.withColumn(
                "target", least(col("weight") * scale, col("capacity"))
            )
        scale = next_scale


def _allocate_blocks(
    sources: DataFrame, n_sources: int, block_words: int, shard_blocks: int
) -> DataFrame:
    """Return the allocated blocks as ``key``, ``block`` (index within the source) and ``shard``."""
    max_blocks = ceil(col("capacity") / block_words)
    # A source sampled to capacity also includes its final partial block.
    quota = when(col("target") >= col("capacity"), max_blocks).otherwise(
        col("target") / block_words
    )
    eligible_sources = sources.withColumn("claim", quota).filter(col("claim") > 0)
    total_blocks = round(eligible_sources.agg(F.sum("claim")).first()[0] or 0)

    # Rounding costs each source less than one block, so candidates past this bound never qualify.
    max_scale = 1 + n_sources / max(total_blocks, 1)
    last_block = least(max_blocks - 1, floor(col("claim") * max_scale))
    batches = eligible_sources.select(
        "key",
        "claim",
        last_block.alias("last"),
        explode(sequence(lit(0), last_block, lit(_BLOCKS_PER_TASK))).alias("first"),
    ).repartition("key", "first")
    block_indices = sequence(
        "first", least("last", col("first") + _BLOCKS_PER_TASK - 1)
    )
    candidates = batches.select(
        "key", "claim", explode(block_indices).alias("block")
    ).withColumn("inverse_quotient", (2 * col("block") + 1) / col("claim"))
    bucket = floor(col("inverse_quotient") * total_blocks / (2 * _BLOCKS_PER_TASK))
    ranked = scan(
        candidates, [], ["inverse_quotient", "key"], bucket, seat=running_sum(lit(1))
    )
    return ranked.filter(col("seat") <= total_blocks).select(
        "key", "block", floor((col("seat") - 1) / shard_blocks).alias("shard")
    )


def _with_word_offsets(doc_sizes: DataFrame, seed: int) -> DataFrame:
    """Add each document's word ``offset`` within its source, ordered by a seeded hash of its id."""
    hashed = doc_sizes.withColumn("draw", xxhash64(lit(seed), "doc_id"))
    bucket = shiftright("draw", 64 - _OFFSET_BUCKET_BITS)
    cumulative = scan(
        hashed, ["key"], ["draw", "doc_id"], bucket, end=running_sum("size")
    )
    return cumulative.select(
        *doc_sizes.columns, (col("end") - col("size")).alias("offset")
    )


def _pieces(
    doc_offsets: DataFrame, allocations: DataFrame, block_words: int, max_epochs: int
) -> DataFrame:
    """Return the word range where each document overlaps each allocated block, per epoch."""
    start = col("epoch") * col("source_size") + col("offset")
    end = start + col("size")
    blocks = sequence(floor(start / block_words), floor((end - 1) / block_words))
    overlap_start = greatest(start, col("block") * block_words)
    overlap_end = least(end, (col("block") + 1) * block_words)
    return (
        doc_offsets.filter(col("size") > 0)
        .withColumn("epoch", explode(sequence(lit(0), lit(max_epochs - 1))))
        .withColumn("block", explode(blocks))
        # Force a sort-merge join: allocations compress so well that Spark would underestimate
        # their size and broadcast too many rows.
        .join(allocations.hint("merge"), ["key", "block"])
        .select(
            "doc_id",
            "epoch",
            "shard",
            "size",
            (overlap_start - start).alias("first_word"),
            (overlap_end - overlap_start).alias("n_words"),
        )
    )
