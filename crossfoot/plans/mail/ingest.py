"""Ingestion jobs that turn raw messages into combined feeds and audit tables.

<folder>/feeds/<output_path>/<output_file_name>/part-*    combined feeds, as CSV
<folder>/attachments/     raw bytes of every accepted attachment, from all runs
<folder>/file_audit/      table and row counts per attachment, from the last run
<folder>/quarantine/      unreadable attachments and their errors, from the last run
<folder>/outcomes/        search outcomes and write errors (``refusal``), from the last run
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    map_from_arrays,
    try_element_at,
)

from crossfoot.errors import UnreadableAttachmentError, UnwritableOutputError
from crossfoot.functions.text import text_array
from crossfoot.plans.mail.combine import build_combined_headers, write_combined_csv
from crossfoot.plans.mail.landing import land
from crossfoot.plans.mail.searches import (
    SETTLEMENT_SUBJECT,
    find_hits,
    select_messages,
    default_banner_rows,
    filter_by_subject,
)
from crossfoot.sinks.files import replace_table
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.attachments import decode, file_audit, get_unreadable_files
from crossfoot.sources.mailbox import extract_accepted_attachments
from crossfoot.workspace import materialize, run_concurrently, stage

log = logging.getLogger(__name__)

_OUTCOME = """
    CASE
        WHEN hit_count IS NULL THEN 'no_emails'
        WHEN bad_files > 0 THEN 'bad_file'
        WHEN bad_archives > 0 THEN 'bad_archive'
        WHEN tables > 0 THEN 'success'
        ELSE 'no_data'
    END
"""


@dataclass(frozen=True)
class IngestedFeed:
    """The decoded chunks, combined header and data row count of one feed."""

    chunks: DataFrame
    header: list[str]
    row_count: int


@dataclass(frozen=True)
class SearchRuns:
    """Search outcomes, the chunks of successful searches, and write errors by search id."""

    outcomes: DataFrame
    chunks: DataFrame
    refused: dict[int, str]


def ingest_feed(
    messages: DataFrame,
    search_text: str,
    output_dir: str,
    file_name: str,
    mode: Literal["all", "latest"] | None = None,
    banner_rows: int | None = None,
    on_error: Literal["skip", "fail"] = "skip",
) -> IngestedFeed:
    """Combine the attachments of the messages whose subject contains ``search_text``.

    Defaults for ``mode`` and ``banner_rows`` are derived from ``search_text``. Existing feed output
    is preserved if the message selected in ``latest`` mode has no table, or if an attachment is
    unreadable and ``on_error`` is ``fail``.
    """
    target_path = _feed_path(output_dir, "", file_name)
    selected = filter_by_subject(messages, search_text)
    ingest_all = mode == "all" if mode else SETTLEMENT_SUBJECT in search_text
    if not ingest_all:
        (latest_seq,) = selected.agg(F.max("message_seq")).first()
        selected = messages.filter(col("message_seq") == latest_seq)
    skip_rows = (
        default_banner_rows(lit(search_text))
        if banner_rows is None
        else lit(banner_rows)
    )

    with limit_arrow_batch_size(messages.sparkSession):
        attachments = materialize(extract_accepted_attachments(selected))
        chunks = _store_and_stage(
            attachments, decode(attachments, skip_rows), output_dir
        )
    stats, (header,), _ = run_concurrently(
        messages.sparkSession,
        chunks.agg(*_chunk_aggregates()).first,
        build_combined_headers(chunks).first,
        partial(write_records, chunks, output_dir),
    )
    error_count = stats.bad_files + stats.bad_archives
    log.info(
        "%d rows in %d tables, %d files unreadable",
        stats.rows,
        stats.tables,
        error_count,
    )
    if error_count and on_error == "fail":
        raise UnreadableAttachmentError(
            f"{error_count} unreadable, see {output_dir}/quarantine"
        )
    if stats.tables or ingest_all:
        write_combined_csv(chunks, header, target_path)
    return IngestedFeed(chunks, header, stats.rows)


def select_attachments(messages: DataFrame, hits: DataFrame) -> DataFrame:
    """Extract the accepted attachments from the messages selected by the searches."""
    return extract_accepted_attachments(select_messages(messages, hits), "takers")


def decode_per_search(attachments: DataFrame) -> DataFrame:
    """Return chunks per search, decoding a shared file once per distinct ``banner_rows`` value."""
    decode_inputs = attachments.selectExpr(
        "*", "explode(array_distinct(takers.banner_rows)) AS banner"
    ).selectExpr(
        "* EXCEPT (takers)",
        "filter(takers, search -> search.banner_rows = banner).search_id AS search_ids",
    )
    chunks = decode(decode_inputs, col("banner"))
    return chunks.withColumn("search_id", explode("search_ids")).drop(
        "search_ids", "banner"
    )


def run_searches(
    messages: DataFrame, searches: DataFrame, output_dir: str
) -> SearchRuns:
    """Run all configured searches together. Each succeeds or fails independently.

    A search fails if any of its attachments is unreadable, and its existing output is preserved.
    """
    spark = messages.sparkSession
    hits = find_hits(messages, searches)
    with limit_arrow_batch_size(spark):
        attachments = materialize(select_attachments(messages, hits))
        decoded = decode_per_search(attachments)
        chunks = _store_and_stage(attachments, decoded, output_dir, "search_id")
    outcomes, _ = run_concurrently(
        spark,
        lambda: materialize(_compute_search_outcomes(searches, hits, chunks)),
        partial(write_records, chunks, output_dir, "search_id"),
    )
    # Each feed has its own schema and needs a separate write, so collect one row per feed.
    succeeded = sorted(outcomes.filter("outcome = 'success'").collect())
    chunks = chunks.filter(
        col("search_id").isin([search.search_id for search in succeeded])
    )
    write_errors = write_feeds(succeeded, chunks, output_dir)

    # Write outcomes last, so that they never report a file that has not been written.
    error_map = map_from_arrays(
        text_array(map(str, write_errors)), text_array(write_errors.values())
    )
    error_message = try_element_at(error_map, col("search_id").cast("string"))
    is_written = (col("outcome") == "success") & error_message.isNull()
    outcomes = outcomes.withColumns({"written": is_written, "refusal": error_message})
    replace_table(outcomes, f"{output_dir}/outcomes")
    return SearchRuns(outcomes, chunks, write_errors)


def _store_and_stage(
    attachments: DataFrame, chunks: DataFrame, output_dir: str, *keys: str
) -> DataFrame:
    _, staged = run_concurrently(
        attachments.sparkSession,
        partial(land, attachments, f"{output_dir}/attachments"),
        partial(stage, chunks, *keys),
    )
    return staged


def write_records(chunks: DataFrame, output_dir: str, *keys: str) -> None:
    """Overwrite the file audit table and the quarantine table of unreadable files."""
    run_concurrently(
        chunks.sparkSession,
        partial(replace_table, file_audit(chunks, *keys), f"{output_dir}/file_audit"),
        partial(
            replace_table,
            get_unreadable_files(chunks, *keys),
            f"{output_dir}/quarantine",
        ),
    )


def _chunk_aggregates() -> list[Column]:
    return [
        expr("count_if(error IS NOT NULL AND file_format <> 'zip') AS bad_files"),
        expr("count_if(error IS NOT NULL AND file_format = 'zip') AS bad_archives"),
        expr("count_if(first_row = 0) AS tables"),
        expr("coalesce(sum(row_count), 0) AS rows"),
    ]


def _compute_search_outcomes(
    searches: DataFrame, hits: DataFrame, chunks: DataFrame
) -> DataFrame:
    hit_counts = hits.groupBy("search_id").agg(
        expr("count(*) AS hit_count"),
        expr(
            "IF(bool_or(takes_all), count_if(exact_case), max(INT(exact_case))) AS selected"
        ),
    )
    return (
        searches.select("search_id", "output_path", "output_file_name")
        .join(hit_counts, "search_id", "left")
        .join(
            chunks.groupBy("search_id").agg(*_chunk_aggregates()), "search_id", "left"
        )
        .join(build_combined_headers(chunks, "search_id"), "search_id", "left")
        .selectExpr(
            "*",
            f"{_OUTCOME} AS outcome",
            "coalesce(combined_header, array()) AS header",
        )
        .selectExpr(
            "search_id",
            "coalesce(hit_count, 0) AS hit_count",
            "coalesce(selected, 0) AS selected_count",
            "outcome",
            "IF(outcome = 'success', rows, NULL) AS row_count",
            "IF(outcome = 'success', size(header), NULL) AS column_count",
            "header",
            "output_path",
            "output_file_name",
        )
    )


def write_feeds(
    searches: list[Row], chunks: DataFrame, output_dir: str
) -> dict[int, str]:
    """Write each search's CSV files and return errors for unwritable outputs by search id."""
    write_errors: dict[int, str] = {}

    @contextmanager
    def capture_write_error(search: Row) -> Iterator[None]:
        try:
            yield
        except UnwritableOutputError as exc:
            log.error("search %d was not written: %s", search.search_id, exc)
            write_errors[search.search_id] = str(exc)

    def write_feed(path: str, search: Row) -> None:
        with capture_write_error(search):
            search_chunks = chunks.filter(f"search_id = {search.search_id}")
            write_combined_csv(search_chunks, search.header, path)

    search_by_path: dict[str, Row] = {}
    for search in searches:
        with capture_write_error(search):
            path = _feed_path(output_dir, search.output_path, search.output_file_name)
            if search_by_path.setdefault(path, search) is not search:
                raise UnwritableOutputError(
                    f"search {search_by_path[path].search_id} writes {path}"
                )
    run_concurrently(
        chunks.sparkSession,
        *(partial(write_feed, *entry) for entry in search_by_path.items()),
    )
    return write_errors


def _feed_path(output_dir: str, folder: str, file_name: str) -> str:
    """Build a combined feed's output path, rejecting path traversal outside ``feeds``."""
    parts = [
        part for part in f"{folder}/{file_name}".split("/") if part not in ("", ".")
    ]
    if not parts or ".." in parts:
        raise UnwritableOutputError(
            f"{folder}/{file_name} is not inside the output folder"
        )
    return "/".join([output_dir, "feeds", *parts])
