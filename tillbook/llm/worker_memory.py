"""Memory management for Python workers. Spark reuses them, so memory retained by one stage affects later stages."""

from __future__ import annotations

import ctypes
import sys
from collections.abc import Callable, Hashable, Iterator
from contextlib import contextmanager
from functools import cache, lru_cache
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import TaskContext

T = TypeVar("T")


@lru_cache(maxsize=1)
def _cache_for_stage(stage_id: int | None) -> dict[Hashable, Any]:
    return {}


def _current_stage_cache() -> dict[Hashable, Any]:
    """Return this process's cache for the current stage, evicting the cache of any other stage."""
    task_context = TaskContext.get()
    return _cache_for_stage(task_context.stageId() if task_context else None)


@cache
def _load_malloc_trim() -> Callable[[int], int] | None:
    return (
        getattr(ctypes.CDLL(None), "malloc_trim", None)
        if sys.platform == "linux"
        else None
    )


def trim_heap() -> None:
    """Release free heap pages to the OS, since glibc would otherwise retain them."""
    if malloc_trim := _load_malloc_trim():
        malloc_trim(0)


def once_per_stage(factory: Callable[..., T], *args: Hashable) -> T:
    """Return ``factory(*args)``, cached across a worker's tasks until it runs a different stage."""
    stage_cache = _current_stage_cache()
    key = (factory, args)
    if key not in stage_cache:
        stage_cache[key] = factory(*args)
        trim_heap()
    return stage_cache[key]


@contextmanager
def tidy_memory() -> Iterator[None]:
    """Make Arrow share the system allocator with NumPy, and release free heap pages to the OS after the block."""
    _current_stage_cache()
    pa.set_memory_pool(pa.system_memory_pool())
    yield
    trim_heap()
