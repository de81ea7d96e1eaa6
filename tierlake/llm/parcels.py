"""Shuffle small per-word numeric records without creating a Spark row for each.

Each task packs all records for a bucket into a single compressed value, called a packed batch.
Spark shuffles these batches by bucket, and the receiving task unpacks them into arrays.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from tierlake.llm.arrays import find_run_starts
from tierlake.llm.memory import release_freed_memory

_CODEC = "zstd"
_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int64(), "records": pa.int64(), "content": pa.binary()}
)
PACKED_SCHEMA = from_arrow_schema(_PACKED_ARROW_SCHEMA)


def map_buckets(
    packed: DataFrame, func: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Shuffle packed batches by bucket and apply ``func`` to each bucket."""

    def process_bucket(bucket_table: pa.Table) -> pa.Table:
        result = func(bucket_table)
        release_freed_memory()
        return result

    return packed.groupBy("bucket").applyInArrow(process_bucket, schema)


def group_by_bucket(buckets: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Return each non-empty bucket with its record indices in ascending order."""
    # Downcast the keys so that NumPy can use radix sort.
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = find_run_starts(buckets[order])
    return zip(buckets[order[starts]].tolist(), np.split(order, starts[1:]))


def pack(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> pa.RecordBatch:
    """Pack records into one compressed row per bucket, preserving their order within the bucket."""
    rows = []
    for bucket, indices in group_by_bucket(buckets):
        content = pa.compress(
            b"".join(column[indices] for column in columns), _CODEC, asbytes=True
        )
        rows.append({"bucket": bucket, "records": len(indices), "content": content})
    return pa.RecordBatch.from_pylist(rows, _PACKED_ARROW_SCHEMA)


def unpack(
    packed: pa.Table | pa.RecordBatch, dtypes: Sequence[type]
) -> list[np.ndarray]:
    """Unpack all batches into one array per column. ``dtypes`` must match the packed columns."""
    sizes = packed["records"].to_pylist()
    columns = [np.empty(sum(sizes), dtype) for dtype in dtypes]
    record_bytes = sum(column.itemsize for column in columns)
    row_start = 0
    for size, content in zip(sizes, packed["content"]):
        data = pa.decompress(content.as_buffer(), size * record_bytes, _CODEC)
        offset = 0
        for column in columns:
            column[row_start : row_start + size] = np.frombuffer(
                data, column.dtype, size, offset
            )
            offset += size * column.itemsize
        row_start += size
    return columns
