"""Batch and streaming readers for named Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crossfoot import folders


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: StructType | str,
    max_bytes_per_batch: int | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream that ingests new files as they arrive."""
    reader = spark.readStream.schema(schema)
    if max_bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
    path = f"{data_dir}/{name}.parquet"
    if folders.is_file(spark, path):
        # The streaming file source accepts a single file only if the path is a glob pattern.
        path = f"{folders.escape_glob(data_dir)}/{{{name}.parquet}}"
    return reader.parquet(path)


def repartition_small_scan(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the scan has fewer partitions than the default parallelism."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, key)
        if df.rdd.getNumPartitions() < parallelism
        else df
    )
