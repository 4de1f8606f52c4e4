"""Reduce the memory that an executor's Python workers retain between tasks."""

import ctypes
import platform
from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def iter_and_release_memory(batches: Iterable[T]) -> Iterator[T]:
    """Yield a task's batches, then return freed memory to the OS so that the idle worker does not retain it."""
    yield from batches
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
