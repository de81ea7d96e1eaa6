"""Reduce the memory footprint of idle Python workers.

Spark reuses Python workers across tasks, and their allocators retain freed memory. Unless it is
released, an executor needs room for the combined peak usage of all workers on top of its own heap.
"""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release unused memory to the OS from Arrow's memory pool and, where supported, from libc."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
