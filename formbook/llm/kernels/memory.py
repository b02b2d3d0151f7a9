"""Release freed memory to the operating system."""

import ctypes
import sys

import pyarrow as pa


def release_freed_memory() -> None:
    """Release the pages that the Arrow and glibc (used by NumPy) allocators retain after arrays are freed.

    Neither allocator can reuse the other's pages, and Spark reuses its Python workers. Without this call, a worker
    stays at the peak memory usage of its largest task for all later jobs.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))
