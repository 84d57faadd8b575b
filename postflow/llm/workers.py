"""Release memory held by reused Python workers between tasks."""

import ctypes
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

Batches = Iterable[pa.RecordBatch]


def map_blocks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply a memory-intensive function with ``mapInArrow``, then release unused memory.

    A worker outlives its task, and its allocators retain freed memory. Unless that is returned to
    the OS, every later stage inherits this stage's peak memory usage.
    """

    def apply_and_release(batches: Batches) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(apply_and_release, from_arrow_schema(schema))


def release_memory() -> None:
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, on glibc.
    with suppress(OSError):
        ctypes.CDLL("libc.so.6").malloc_trim(0)
