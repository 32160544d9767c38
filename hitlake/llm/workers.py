"""Memory management for Python workers, which share executor memory with the JVM and are reused across stages."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import wraps

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 1 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``BATCH_BYTES``, unless the session already configures a size.

    A default-sized batch of documents takes tens of megabytes, with several copies held off-heap. The setting is not
    restored, because a DataFrame may be evaluated long after its operator returns. It does not affect results.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def release_memory() -> None:
    """Return freed memory to the OS, which this process's allocators would otherwise retain."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available in glibc.
    with suppress(AttributeError):
        ctypes.pythonapi.malloc_trim(0)


def releasing_memory(
    task: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Decorate a batch iterator function to call ``release_memory`` after its last batch."""

    @wraps(task)
    def wrapper(batches):
        yield from task(batches)
        release_memory()

    return wrapper
