"""Shared streaming helpers for starting queries and appending micro-batches exactly once."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crossfoot.sinks.files import list_completed_writes, read_writes, replace_table


def start_batches(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that triggers every ``interval``.

    Without an interval, the query processes all available data and then stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def collect_distinct_dates(rows: DataFrame, date_column: str) -> list[dt.date]:
    """Collect a column's distinct dates. The result is small: at most one per calendar day."""
    return [day for (day,) in rows.select(date_column).distinct().collect()]


def append_batch(
    rows: DataFrame, path: str, batch_id: int, partition_by: str | None = None
) -> None:
    """Append a batch idempotently by writing it to its own directory, which a replay overwrites."""
    replace_table(rows, f"{path}/batch={batch_id}", partition_by=partition_by)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the completed batches of a table written by ``append_batch``."""
    return read_writes(
        spark, path, "batch", list_completed_writes(spark, path, "batch"), schema
    )
