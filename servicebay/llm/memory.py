"""Caching and memory cleanup for Python workers between tasks.

Spark reuses workers across jobs, so without cleanup each worker would stay at its peak memory usage.
"""

import ctypes
import sys
from collections.abc import Callable, Hashable
from typing import Any

import pyarrow as pa

_cache: dict[tuple, Any] = {}
_used_keys: set[tuple] = set()


def get_or_create_cached(factory: Callable[[Any], Any], argument: Hashable) -> Any:
    """Return ``factory(argument)``, cached until another key is requested or a task finishes without using it."""
    key = (factory, argument)
    if key not in _cache:
        _cache.clear()
        _cache[key] = factory(argument)
    _used_keys.add(key)
    return _cache[key]


def release_task_memory() -> None:
    """Clear the cache if this task did not use it, and return freed memory to the operating system."""
    if not _used_keys:
        _cache.clear()
    _used_keys.clear()
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
