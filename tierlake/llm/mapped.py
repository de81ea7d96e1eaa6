"""Write and memory-map Arrow files of named arrays on shared storage from Spark tasks."""

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tierlake.llm.arrays import to_list_array


def write_arrays(location: str, arrays: Mapping[str, np.ndarray]) -> int:
    """Write arrays to an Arrow file and return their size in bytes.

    The write is atomic, so task retries are safe.
    """
    batch = pa.record_batch(
        {
            name: to_list_array(values, np.array([0, len(values)]))
            for name, values in arrays.items()
        }
    )
    filesystem, path = storage_of(location)
    tmp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write(batch)
    filesystem.move(tmp_path, path)
    return batch.nbytes


def map_arrays(location: str) -> dict[str, np.ndarray]:
    """Memory-map a file's arrays read-only, or read them into memory if storage is not mounted."""
    filesystem, path = storage_of(location)
    with filesystem.open_input_file(path) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


def storage_of(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow filesystem and path."""
    scheme, sep, rest = location.partition(":/")
    if not sep or scheme == "file":
        return fs.LocalFileSystem(use_mmap=True), (
            f"/{rest.lstrip('/')}" if sep else location
        )
    return fs.FileSystem.from_uri(f"s3:/{rest}" if scheme == "s3a" else location)
