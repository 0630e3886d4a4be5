"""Bound the memory used by each task or Python worker, regardless of input size."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
SCAN_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
SHUFFLE_BYTES_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"

BATCH_BYTES = 1 << 20
# Compressed sizes. The same rows need 10 to 20 times as much memory in a sort or hash table.
SCAN_BYTES = 16 << 20
SHUFFLE_BYTES = 8 << 20

# Maps (session, setting) to the original value, followed by the active overrides.
_values: dict[tuple[SparkSession, str], list[str | None]] = {}
_values_lock = threading.Lock()


def batch_by_weight[T](
    items: Iterable[T], weight_fn: Callable[[T], int], limit: int
) -> Iterator[list[T]]:
    """Split items into consecutive batches, yielding each once its weight reaches ``limit``."""
    batch, weight = [], 0
    for item in items:
        batch.append(item)
        weight += weight_fn(item)
        if weight >= limit:
            yield batch
            batch, weight = [], 0
    if batch:
        yield batch


@contextmanager
def with_settings(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily override session settings for actions run within the context.

    Contexts in different threads may exit in any order. The last one restores the original value.
    """
    with _values_lock:
        for name, value in settings.items():
            _values.setdefault((spark, name), [spark.conf.get(name, None)]).append(
                str(value)
            )
            spark.conf.set(name, str(value))
    try:
        yield
    finally:
        with _values_lock:
            for name, value in settings.items():
                values = _values[spark, name]
                del values[values.index(str(value), 1)]
                if len(values) == 1:
                    del _values[spark, name]
                if values[-1] is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, values[-1])


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches sent to Python to about ``BATCH_BYTES`` within the context.

    Spark's default of 10,000 rows per batch is too large for rows containing messages or files.
    """
    return with_settings(
        spark, _cap_size_settings(spark, {BATCH_BYTES_SETTING: BATCH_BYTES})
    )


@contextmanager
def small_tasks(
    spark: SparkSession, inputs: Iterable[DataFrame] = ()
) -> Iterator[None]:
    """Cap partition sizes within the context, so that the task count scales with ``inputs``."""
    sizes = {SCAN_BYTES_SETTING: SCAN_BYTES, SHUFFLE_BYTES_SETTING: SHUFFLE_BYTES}
    with with_settings(spark, _cap_size_settings(spark, sizes)):
        # A new select forces the scan to be replanned with these sizes.
        num_splits = sum(df.select(lit(0)).rdd.getNumPartitions() for df in inputs)
        configured_partitions = spark.conf.get(
            PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
        )
        # AQE coalescing merges small partitions but never splits large ones.
        num_partitions = max(
            int(configured_partitions), num_splits * SCAN_BYTES // SHUFFLE_BYTES
        )
        with with_settings(spark, {PARTITIONS_SETTING: num_partitions}):
            yield


def _cap_size_settings(spark: SparkSession, sizes: Mapping[str, int]) -> dict[str, int]:
    """Return the smaller of the requested and configured size in bytes for each setting."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return {
        name: min(size, parse_bytes(spark.conf.get(name)))
        for name, size in sizes.items()
    }
