"""Landing zone that stores every accepted attachment unmodified, for auditing and reprocessing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, sha2

from crossfoot import folders
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.mailbox import (
    ATTACHMENT_KEY,
    extract_accepted_attachments,
    with_headers,
)


def land(attachments: DataFrame, store: str) -> None:
    """Append the attachments that are not already in the store.

    Attachments are keyed by message and part because senders reuse file names.
    """
    spark = attachments.sparkSession
    if folders.count(spark, store, "part-*"):
        attachments = _exclude_stored(
            attachments, read_store(spark, store), ATTACHMENT_KEY
        )
    stored_name = format_string(
        "email_%s_attachment_%s.%s", *ATTACHMENT_KEY, "file_format"
    )
    records = attachments.select(
        *ATTACHMENT_KEY,
        "file_format",
        stored_name.alias("stored_name"),
        "size_bytes",
        sha2("content", 256).alias("sha256"),
        "filename",
        "content",
    )
    with limit_arrow_batch_size(spark):
        records.write.parquet(store, mode="append")


def land_mail(messages: DataFrame, store: str) -> None:
    """Store the ``attachments`` and message ``subjects`` needed to rebuild the feeds.

    Messages without attachments are recorded too: if one is the latest, its feed is empty. Subjects
    are written last, so a rebuild never selects a message whose attachments are not yet stored.
    """
    spark = messages.sparkSession
    land(extract_accepted_attachments(messages), f"{store}/attachments")
    subjects = with_headers(messages).select("message_seq", "subject")
    if folders.count(spark, store, "subjects/part-*"):
        subjects = _exclude_stored(
            subjects, read_subjects(spark, store), ["message_seq"]
        )
    subjects.write.parquet(f"{store}/subjects", mode="append")


def _exclude_stored(
    df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    (high_watermark,) = stored_df.agg(F.max("message_seq")).first()
    if high_watermark is None:
        return df
    # Messages above the high watermark (the common case) skip the anti join and its shuffle.
    older_df = df.filter(f"message_seq <= {high_watermark}")
    missing_df = older_df.join(stored_df.select(*keys), list(keys), "left_anti")
    return df.filter(f"message_seq > {high_watermark}").unionByName(missing_df)


def read_subjects(spark: SparkSession, store: str) -> DataFrame:
    """Read the sequence number and subject of every message recorded by ``land_mail``."""
    return spark.read.parquet(f"{store}/subjects")


def read_store(spark: SparkSession, store: str) -> DataFrame:
    """Read the stored attachments, ready to pass to ``crossfoot.sources.attachments.decode``."""
    return spark.read.parquet(store)
