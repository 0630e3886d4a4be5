"""Track the latest matching message for each search, even when mail arrives out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by, struct
from pyspark.sql.streaming import StreamingQuery

from crossfoot.plans.mail.searches import match_searches
from crossfoot.sinks.merged_table import MergedTable
from crossfoot.sources.mailbox import attachment_count
from crossfoot.streaming.batches import start_batches

_SCHEMA = """
    search_id bigint, message_seq bigint, subject string, attachment_count int, match_count bigint
"""


def _table(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(spark, f"{output_dir}/latest", _SCHEMA, _merge_latest_matches)


def _merge_latest_matches(matches: DataFrame) -> DataFrame:
    message = struct(*matches.drop("search_id", "match_count").columns)
    return (
        matches.groupBy("search_id")
        .agg(
            max_by(message, "message_seq").alias("newest"),
            F.sum("match_count").alias("total"),
        )
        .selectExpr("search_id", "newest.*", "total AS match_count")
    )


def start(
    messages: DataFrame,
    searches: DataFrame,
    output_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start the query that matches a stream of messages against a static table of searches."""
    matches = match_searches(messages, searches).selectExpr(
        "search_id", "message_seq", "subject", "raw_message", "1L AS match_count"
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Count attachments once, and only for each search's latest match in the batch.
        # Raw messages are not stored.
        latest_df = _merge_latest_matches(batch_df).withColumn(
            "attachment_count", attachment_count("raw_message")
        )
        _table(batch_df.sparkSession, output_dir).merge(latest_df, batch_id)

    return start_batches(matches, upsert_batch, output_dir, interval)


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return one row for each search that has at least one match."""
    return _table(spark, output_dir).read()
