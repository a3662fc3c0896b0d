"""Memory allocator tuning for Python workers."""

from __future__ import annotations

import ctypes
import os
import sys

RETAINED_HEAP_MB_ENV_VAR = "TALLYFIT_KEPT_HEAP_MB"
# glibc mallopt parameters: M_MMAP_THRESHOLD (the size limit for heap allocations) and
# M_TRIM_THRESHOLD (how much free heap is retained).
_HEAP_ALLOCATIONS, _KEPT_HEAP = -3, -1


def reuse_freed_memory() -> None:
    """Make the worker retain freed memory for reuse by the next batch. Call this inside a task.

    By default, memory is returned to the OS after every batch, and remapping it can cost more than
    the computation itself, especially in a virtual machine. Peak memory usage is unchanged. To
    change the amount retained, set the environment variable named by ``RETAINED_HEAP_MB_ENV_VAR``
    on the executors; 0 disables this behaviour.
    """
    retained_bytes = int(os.environ.get(RETAINED_HEAP_MB_ENV_VAR, 128)) * 2**20
    if retained_bytes and sys.platform == "linux":
        if mallopt := getattr(ctypes.CDLL(None), "mallopt", None):
            mallopt(_HEAP_ALLOCATIONS, 32 * 2**20)
            mallopt(_KEPT_HEAP, retained_bytes)
