"""Utilities for limiting Python worker memory, which is not managed by Spark."""

import ctypes
import sys

import pyarrow as pa
from pyspark.sql import SparkSession

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 1024 * 1024


def limit_text_batches() -> None:
    """Limit Arrow batches sent to Python to `BATCH_BYTES`, unless the session already sets a size.

    Otherwise, batches of full documents reach 64 MiB, with several copies of each held in memory.
    """
    conf = SparkSession.active().conf
    if conf.get(BATCH_BYTES_SETTING, None) is None:
        conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def release_freed_memory() -> None:
    """Release freed memory to the OS so reused workers do not retain earlier jobs' peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)
