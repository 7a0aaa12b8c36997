"""Keep the memory of Python workers low.

Rows reach a worker in batches, which the JVM and the worker both hold whole, several times over while they are
converted. Ten thousand long texts in one batch take far more than the work on them, so batches are limited by size.

Spark keeps workers for later tasks. What a large batch has taken then stays with the process, beside that of
other idle workers, unless it is returned to the system.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES = 2 * 1024 * 1024


def release_unused() -> None:
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


def releasing(run: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``run`` for ``mapInPandas`` or ``mapInArrow``, with unused memory released when a task ends."""

    def run_and_release(batches: Iterator) -> Iterator:
        yield from run(batches)
        release_unused()

    return run_and_release


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Limit batches to ``BATCH_BYTES`` for jobs run inside, unless the session has set a limit of its own."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(name)
