"""Rebuild the combined feeds from landed attachments, e.g. to backfill after a reader fix."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from crossfoot.plans.mail import landing
from crossfoot.plans.mail.combine import build_combined_headers
from crossfoot.plans.mail.ingest import decode_per_search, write_feeds, write_records
from crossfoot.plans.mail.searches import match_subjects, group_searches_by_message
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.workspace import stage


@dataclass(frozen=True)
class RebuiltFeeds:
    """The readable chunks of every search, and the reasons for any rejected output paths."""

    chunks: DataFrame
    refused: dict[int, str]


def rebuild_feeds(
    store_path: str, searches: DataFrame, output_dir: str
) -> RebuiltFeeds:
    """Select, decode and combine the attachments stored by ``landing.land_mail``.

    Every search's output is overwritten, even if the new result is empty. Files that are still
    unreadable are recorded in ``quarantine`` and do not fail the run. The mailbox is not read and
    the landing store is not modified.
    """
    spark = searches.sparkSession
    hits = match_subjects(landing.read_subjects(spark, store_path), searches)
    attachments = landing.read_store(spark, f"{store_path}/attachments")
    # Staging gives the message list a known size, so Spark can broadcast it when it is small and
    # avoid shuffling the attachments.
    selected = attachments.join(stage(group_searches_by_message(hits)), "message_seq")
    with limit_arrow_batch_size(spark):
        chunks = stage(
            decode_per_search(selected.drop("stored_name", "sha256")), "search_id"
        )
    write_records(chunks, output_dir, "search_id")

    readable = chunks.filter("first_row IS NOT NULL")
    feeds = searches.join(
        build_combined_headers(readable, "search_id"), "search_id", "left"
    ).selectExpr(
        "search_id",
        "output_path",
        "output_file_name",
        "nvl(combined_header, array()) AS header",
    )
    return RebuiltFeeds(
        readable, write_feeds(sorted(feeds.collect()), readable, output_dir)
    )
