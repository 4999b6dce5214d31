"""Memory and broadcast cleanup for Python workers, which Spark reuses across tasks and jobs."""

from __future__ import annotations

import ctypes
import gc
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession

Batch = TypeVar("Batch")


def with_memory_cleanup(
    func: Callable[[Iterator[Batch]], Iterable[Batch]],
) -> Callable[[Iterator[Batch]], Iterator[Batch]]:
    """Wrap a partition function so that the worker releases unused memory after the last batch."""

    def wrapper(batches: Iterator[Batch]) -> Iterator[Batch]:
        yield from func(batches)
        release_memory()

    return wrapper


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and libc allocators would otherwise each retain their peak usage."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


@contextmanager
def broadcasting(spark: SparkSession, value: Any) -> Iterator[Broadcast]:
    """Broadcast ``value`` for jobs run inside the ``with`` block, and destroy the broadcast on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()
