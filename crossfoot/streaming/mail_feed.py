"""Stream settlement emails into an append-only table with the declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from crossfoot.plans.mail.settlements import (
    TEXT_SCHEMA,
    decode_settlement_attachments,
    extract_settlement_rows,
)
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.attachments import get_unreadable_files
from crossfoot.sources.tables import repartition_small_scan
from crossfoot.streaming.batches import append_batch, read_batches, start_batches

_SCHEMA = f"""
    message_seq bigint, part_idx int, member_idx int, row_idx bigint, {TEXT_SCHEMA}, other_cells int
"""
_QUARANTINE_SCHEMA = """
    message_seq bigint, part_idx int, filename string, file_format string, reason string
"""


def start(
    messages: DataFrame, output_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Start ingesting messages, quarantining unreadable attachments without failing the query."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with limit_arrow_batch_size(batch_df.sparkSession):
            chunks_df = decode_settlement_attachments(
                repartition_small_scan(batch_df, "message_seq")
            ).persist()
            try:
                append_batch(
                    extract_settlement_rows(chunks_df), f"{output_dir}/rows", batch_id
                )
                append_batch(
                    get_unreadable_files(chunks_df),
                    f"{output_dir}/quarantine",
                    batch_id,
                )
            finally:
                chunks_df.unpersist()

    messages = messages.select("message_seq", "raw_message")
    return start_batches(messages, process_batch, output_dir, interval)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the rows ingested so far."""
    return read_batches(spark, f"{output_dir}/rows", _SCHEMA)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the unreadable attachments quarantined so far, with their failure reasons."""
    return read_batches(spark, f"{output_dir}/quarantine", _QUARANTINE_SCHEMA)
