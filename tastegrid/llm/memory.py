"""Limits the memory that text operators use for buffers, which Spark cannot spill to disk."""

import ctypes
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SMALL_BATCH_CONF = {
    # A task holds about four copies of each batch. Spark's default is eight times this size.
    "spark.sql.execution.arrow.maxBytesPerBatch": 8 << 20,
    # A scan decodes this many texts into one array, regardless of length. The default is 4096.
    "spark.sql.parquet.columnarReaderBatchSize": 256,
    # Vectored reads run on a thread pool, and each thread retains an off-heap buffer as large as
    # all the texts in a row group.
    "parquet.hadoop.vectored.io.enabled": False,
}

Batches = Iterator[pa.RecordBatch]


def use_small_batches(spark: SparkSession) -> None:
    """Configure small Parquet and Arrow batches without overriding explicit session settings."""
    for key, value in _SMALL_BATCH_CONF.items():
        if all(
            spark.conf.get(name, None) is None for name in (key, f"spark.hadoop.{key}")
        ):
            spark.conf.set(key, value)


def map_texts(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run `mapInArrow` in small batches, releasing unused memory before and after each task."""

    def apply_with_cleanup(batches: Batches) -> Batches:
        release_freed_memory()
        yield from func(batches)
        release_freed_memory()

    use_small_batches(df.sparkSession)
    return df.mapInArrow(apply_with_cleanup, schema)


def release_freed_memory() -> None:
    """Return freed memory to the OS so that reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)
