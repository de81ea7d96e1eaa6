"""Document DataFrame helpers shared by all corpus operators.

A document has an integer ``doc_id`` and a ``text``. Operators select the columns they need before
adding new ones, so other input columns can't cause name collisions.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, max_by, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from tierlake.llm.arrays import sizes_to_offsets
from tierlake.llm.memory import release_freed_memory
from tierlake.llm.shipping import ship_library
from tierlake.sources.scratch import materialize

BLOCK_BYTES = 2 * 1024 * 1024
BROADCAST_IDS = 1_000_000

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, keeping all rows with a null id.

    Among duplicates, keep the row with the greatest ``text``, then ``source``, breaking ties by a
    hash of the whole row. Duplicate ids are counted first. If there are few enough to broadcast,
    only their rows are shuffled.
    """
    has_id = col("doc_id").isNotNull()
    duplicate_counts = (
        docs.filter(has_id).groupBy("doc_id").count().filter(col("count") > 1)
    )
    if duplicate_counts.isEmpty():
        return docs
    ids, join_condition = _prepare_id_join(duplicate_counts)
    if ids.count() <= BROADCAST_IDS:
        candidates, passthrough = (
            docs.join(broadcast(ids), join_condition, how) for how in ("semi", "anti")
        )
    else:
        candidates = docs.filter(has_id)
        passthrough = docs.filter(~has_id)
    sort_cols = [name for name in ("text", "source") if name in docs.columns]
    sort_key = struct(*sort_cols, xxhash64(to_json(struct("*"))))
    deduplicated = candidates.groupBy("doc_id").agg(
        max_by(struct("*"), sort_key).alias("row")
    )
    return passthrough.union(materialize(deduplicated.select("row.*")))


def distinct_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``doc_id`` and ``columns``, drop null ids and apply :func:`deduplicate_by_doc_id`."""
    rows = docs.select(col("doc_id").cast("long"), *columns)
    return deduplicate_by_doc_id(rows.filter(col("doc_id").isNotNull()))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``rejected`` on ``doc_id``, keeping rows with a null id.

    The rejected ids are counted and, if there are few enough, broadcast to avoid shuffling text.
    """
    ids, join_condition = _prepare_id_join(rejected)
    if ids.count() <= BROADCAST_IDS:
        ids = broadcast(ids)
    return docs.join(ids, join_condition, "anti")


def _prepare_id_join(rows: DataFrame) -> tuple[DataFrame, Column]:
    """Materialize the ids under a unique column name and return them with the join condition."""
    join_key = f"listed_{uuid.uuid4().hex}"
    return materialize(rows.select(col("doc_id").alias(join_key))), col(
        "doc_id"
    ) == col(join_key)


def map_text_blocks(
    rows: DataFrame,
    func: Callable[[Batches], Iterable[pa.RecordBatch]],
    schema: StructType | str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in blocks of whole rows with about ``block_bytes`` of text."""

    def process_partition(batches: Batches) -> Batches:
        yield from func(rebatch_by_text_size(batches, block_bytes))
        release_freed_memory()

    ship_library(rows.sparkSession)
    return rows.mapInArrow(process_partition, schema)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Batches:
    """Rebatch rows, ending each block with the row that brings its text size to ``block_bytes``."""
    pending, remaining_bytes = [], block_bytes
    for batch in batches:
        # A fixed per-row overhead bounds the number of rows in a block even if texts are empty.
        offsets = sizes_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16
        )
        start = 0
        while start < len(batch):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_bytes)),
                len(batch),
            )
            pending.append(batch.slice(start, end - start))
            remaining_bytes -= offsets[end] - offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending)
                pending, remaining_bytes = [], block_bytes
    if pending:
        yield pa.concat_batches(pending)
