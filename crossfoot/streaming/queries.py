"""Run the streaming jobs on a directory of tables until all available data is processed.

Rerunning a job with the same ``output_dir`` processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.sources.feeds import stream_feeds
from crossfoot.sources.mailbox import stream_messages
from crossfoot.sources.tables import read_table
from crossfoot.streaming import (
    billing,
    hourly_volume,
    latest_mail,
    live_summary,
    mail_feed,
)
from crossfoot.workspace import new_output_folder


def stream_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest settlement emails as a stream and return all ingested rows."""
    output_dir = output_dir or new_output_folder(spark, "mail-feed")
    mail_feed.start(stream_messages(spark, data_dir), output_dir).awaitTermination()
    return mail_feed.read(spark, output_dir)


def stream_latest_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest matching message for each search."""
    output_dir = output_dir or new_output_folder(spark, "latest-mail")
    searches_df = read_table(spark, data_dir, "mail_searches")
    latest_mail.start(
        stream_messages(spark, data_dir), searches_df, output_dir
    ).awaitTermination()
    return latest_mail.read(spark, output_dir)


def stream_recon_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the total summary, built incrementally from the three feed streams."""
    output_dir = output_dir or new_output_folder(spark, "live-summary")
    live_summary.start(stream_feeds(spark, data_dir), output_dir).awaitTermination()
    return cast_decimals_to_double(live_summary.read(spark, output_dir))


def stream_bill_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each transaction with its billing status: billed, waiting or overdue."""
    output_dir = output_dir or new_output_folder(spark, "billing")
    feeds = stream_feeds(spark, data_dir, "loyalty", "partner")
    billing.start(feeds, output_dir).awaitTermination()
    return cast_decimals_to_double(billing.read(spark, output_dir))


def stream_hourly_volume(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the transaction count and total amount per hour and payment mode."""
    output_dir = output_dir or new_output_folder(spark, "hourly-volume")
    hourly_volume.start(
        stream_feeds(spark, data_dir, "loyalty"), output_dir
    ).awaitTermination()
    return cast_decimals_to_double(hourly_volume.read(spark, output_dir))
