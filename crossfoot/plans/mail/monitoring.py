"""Monitor senders for schema drift, duplicate attachments and delivery gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    lag,
    lit,
    sha2,
    struct,
    unhex,
)

from crossfoot.operators.ordering import with_previous_row
from crossfoot.operators.skew import join_lookup
from crossfoot.plans.mail.searches import match_searches, default_banner_rows
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.attachments import decode, get_table_headers
from crossfoot.sources.mailbox import (
    ATTACHMENT_KEY,
    extract_accepted_attachments,
    attachment_count,
    with_headers,
)
from crossfoot.workspace import materialize


def decode_mailbox(
    messages: DataFrame, formats: tuple[str, ...] = (), with_rows: bool = True
) -> DataFrame:
    """Decode attachments in ``formats`` (all by default), deriving banner rows from the subject."""
    attachments = extract_accepted_attachments(
        with_headers(messages), "subject", "sender"
    )
    selected = (
        attachments.filter(col("file_format").isin(*formats))
        if formats
        else attachments
    )
    return decode(selected, default_banner_rows(col("subject")), with_rows)


def detect_header_changes(messages: DataFrame) -> DataFrame:
    """Return tables with columns added, removed or reordered since the sender's previous table."""
    sort_keys = [*ATTACHMENT_KEY, "member_idx"]
    tables = get_table_headers(decode_mailbox(messages, with_rows=False)).filter(
        "sender IS NOT NULL"
    )
    with limit_arrow_batch_size(messages.sparkSession):
        tables = materialize(tables.select(*sort_keys, "sender", "header"))
    return (
        with_previous_row(tables, ["sender"], sort_keys, ["header"])
        .filter("header <> previous.header")
        .selectExpr(
            *sort_keys,
            "sender",
            "array_join(sort_array(array_except(header, previous.header)), '|') AS added",
            "array_join(sort_array(array_except(previous.header, header)), '|') AS removed",
            "array_intersect(header, previous.header) <> array_intersect(previous.header, header)"
            " AS reordered",
        )
    )


def find_duplicate_attachments(messages: DataFrame) -> DataFrame:
    """Return attachments that duplicate earlier content, each with the key of its original."""
    # Shuffle only the digests, never the file contents.
    with limit_arrow_batch_size(messages.sparkSession):
        digests = materialize(
            extract_accepted_attachments(messages).select(
                *ATTACHMENT_KEY,
                "size_bytes",
                unhex(sha2("content", 256)).alias("digest"),
            )
        )
    originals = (
        digests.groupBy("digest")
        .agg(
            F.min(struct(*ATTACHMENT_KEY)).alias("first"),
            count("*").alias("copy_count"),
        )
        .filter("copy_count > 1")
    )
    return (
        join_lookup(digests, originals, ["digest"], "inner")
        .filter("struct(message_seq, part_idx) <> first")
        .selectExpr(
            *ATTACHMENT_KEY,
            "first.message_seq AS first_message_seq",
            "first.part_idx AS first_part_idx",
            "copy_count",
            "size_bytes",
        )
    )


def find_delivery_gaps(messages: DataFrame, searches: DataFrame) -> DataFrame:
    """Find consecutive days on which a search received no file, within the mailbox's date range."""
    day = col("received_at").cast("date").alias("day")
    first_day, last_day = (
        lit(bound).cast("date")
        for bound in messages.agg(F.min(day), F.max(day)).first()
    )
    # Use a flag, not a filter: Spark would push a filter below the search and parse every message.
    has_file = (attachment_count("raw_message") > 0).alias("has_file")
    hits = match_searches(messages, searches).select("search_id", day, has_file)
    # A sentinel delivery after the last day closes the final gap, even for searches with no files.
    sentinels = searches.select("search_id", date_add(last_day, 1), lit(True))
    previous_day = lag("day").over(Window.partitionBy("search_id").orderBy("day"))
    return (
        hits.union(sentinels)
        .groupBy("search_id", "day")
        .agg(bool_or("has_file").alias("served"))
        .filter("served")
        .select(
            "search_id",
            coalesce(date_add(previous_day, 1), first_day).alias("gap_start"),
            date_sub("day", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter("gap_days > 0")
    )
