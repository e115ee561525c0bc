"""Reduce the memory footprint of idle Python workers."""

from __future__ import annotations

import ctypes
import sys

import pyarrow as pa


def release_memory[Result](result: Result) -> Result:
    """Release freed memory to the operating system and return `result` unchanged.

    The Arrow and libc allocators would otherwise retain it. Spark also keeps idle workers alive, so an executor
    would end up holding every worker's peak memory at once.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
    return result
