"""Entry points for the mail jobs, which read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.mail import (
    combine,
    ingest,
    landing,
    monitoring,
    searches,
    settlements,
)
from crossfoot.plans.mail.reprocessing import rebuild_feeds
from crossfoot.sinks.files import replace_table
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.attachments import (
    union_by_header,
    explode_cells,
    decode,
    file_audit,
    get_unreadable_files,
)
from crossfoot.sources.mailbox import (
    ATTACHMENT_KEY,
    extract_accepted_attachments,
    extract_message_parts,
    read_messages,
    with_headers,
)
from crossfoot.sources.tables import read_table
from crossfoot.workspace import materialize, new_output_folder, stage


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_messages(spark, data_dir), read_table(spark, data_dir, "mail_searches")


def _decode_attachments(
    spark: SparkSession, data_dir: str, file_format: str, banner_rows: int = 0
) -> DataFrame:
    attachments = extract_accepted_attachments(read_messages(spark, data_dir))
    return decode(attachments.filter(f"file_format = '{file_format}'"), banner_rows)


def _quarantine_and_extract_cells(
    chunks: DataFrame, quarantine: str | None, *member_columns: str
) -> DataFrame:
    """Record unreadable files in the quarantine table and return the cells of readable files."""
    with limit_arrow_batch_size(chunks.sparkSession):
        chunks = stage(chunks)
    quarantine = quarantine or new_output_folder(chunks.sparkSession, "quarantine")
    replace_table(get_unreadable_files(chunks), quarantine)
    return explode_cells(chunks).select(
        *ATTACHMENT_KEY, *member_columns, "row_idx", "column_no", "column_name", "cell"
    )


def scan_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the subject, sender and size of every message."""
    return with_headers(read_messages(spark, data_dir)).selectExpr(
        "message_seq",
        "subject",
        "sender",
        "BIGINT(coalesce(length(raw_message), 0)) AS size_bytes",
    )


def select_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each search's hits by recency and flag those selected for its feed."""
    return searches.rank_hits(searches.find_hits(*_read_inputs(spark, data_dir)))


def explode_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per message part, with the file format for accepted attachments."""
    return extract_message_parts(read_messages(spark, data_dir))


def land_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write accepted attachments to the landing store and return metadata for all stored files."""
    store_path = output_dir or new_output_folder(spark, "attachments")
    landing.land(
        extract_accepted_attachments(read_messages(spark, data_dir)), store_path
    )
    return landing.read_store(spark, store_path).drop("filename", "content")


def read_csv_attachments(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return the cells of all readable CSV attachments."""
    return _quarantine_and_extract_cells(
        _decode_attachments(spark, data_dir, "csv"), quarantine
    )


def read_zipped_csv(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return the cells of all CSV files inside readable ZIP attachments."""
    return _quarantine_and_extract_cells(
        _decode_attachments(spark, data_dir, "zip"),
        quarantine,
        "member_idx",
        "member_name",
    )


def read_xlsx_attachments(
    spark: SparkSession,
    data_dir: str,
    quarantine: str | None = None,
    banner_rows: int | None = None,
) -> DataFrame:
    """Return the cells of all readable XLSX attachments.

    If ``banner_rows`` is not given, it is inferred from each message's subject.
    """
    if banner_rows is None:
        chunks = monitoring.decode_mailbox(read_messages(spark, data_dir), ("xlsx",))
    else:
        chunks = _decode_attachments(spark, data_dir, "xlsx", banner_rows)
    return _quarantine_and_extract_cells(chunks, quarantine)


def read_xlsb_attachments(
    spark: SparkSession, data_dir: str, quarantine: str | None = None
) -> DataFrame:
    """Return the cells of all readable XLSB attachments, with known date columns as timestamps."""
    return _quarantine_and_extract_cells(
        _decode_attachments(spark, data_dir, "xlsb"), quarantine
    )


def unreadable_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files skipped by the CSV, ZIP, XLSX and XLSB readers, with failure reasons."""
    chunks = monitoring.decode_mailbox(read_messages(spark, data_dir), with_rows=False)
    with limit_arrow_batch_size(spark):
        return materialize(get_unreadable_files(chunks, "sender"))


def ingest_file_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an audit table of accepted attachments, including reasons, and return its metrics."""
    output_dir = output_dir or new_output_folder(spark, "file-audit")
    chunks = monitoring.decode_mailbox(read_messages(spark, data_dir), with_rows=False)
    with limit_arrow_batch_size(spark):
        replace_table(file_audit(chunks), output_dir)
    return spark.read.parquet(output_dir).drop("filename", "reason")


def ingest_mail_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all settlement messages and return their rows in the settlement schema."""
    feed = ingest.ingest_feed(
        read_messages(spark, data_dir),
        searches.SETTLEMENT_SUBJECT,
        output_dir or new_output_folder(spark, "ingest"),
        "settlements.csv",
    )
    return settlements.extract_settlement_rows(feed.chunks)


def ingest_latest_mail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the searches that select only their latest message and return the combined cells."""
    messages, search_configs = _read_inputs(spark, data_dir)
    latest_only = searches.with_default_options(search_configs).filter("NOT takes_all")
    runs = ingest.run_searches(
        messages, latest_only, output_dir or new_output_folder(spark, "ingest")
    )
    return combine.get_combined_cells(runs.chunks)


def ingest_run_outcomes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all configured searches and return the outcome of each."""
    output_dir = output_dir or new_output_folder(spark, "ingest")
    runs = ingest.run_searches(*_read_inputs(spark, data_dir), output_dir)
    return runs.outcomes.drop(
        "header", "output_path", "output_file_name", "written", "refusal"
    )


def reprocess_landed_attachments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land the mail, rebuild each search's feed from the store and return its numbered rows."""
    output_dir = output_dir or new_output_folder(spark, "rebuilt")
    messages, search_configs = _read_inputs(spark, data_dir)
    landing.land_mail(messages, f"{output_dir}/store")
    chunks = rebuild_feeds(f"{output_dir}/store", search_configs, output_dir).chunks
    key_columns = ["search_id", combine.ROW_NO]
    return union_by_header(
        combine.with_chunk_offsets(chunks), settlements.COLUMNS, leading=key_columns
    )


def combined_feed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns each search's combined feed would have, with completeness statistics."""
    messages, search_configs = _read_inputs(spark, data_dir)
    hits = searches.find_hits(messages, search_configs, ignore_case=False)
    chunks = ingest.decode_per_search(ingest.select_attachments(messages, hits))
    return combine.compute_column_usage(chunks)


def load_settlement_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the settlement rows to CSV, then load, parse and validate the exported files."""
    output_dir = output_dir or new_output_folder(spark, "settlements")
    chunks = settlements.decode_settlement_attachments(read_messages(spark, data_dir))
    with limit_arrow_batch_size(spark):
        settlements.export_csv(
            settlements.extract_settlement_rows(chunks), f"{output_dir}/csv"
        )
    loaded = settlements.load_csv(
        spark, f"{output_dir}/csv", f"{output_dir}/quarantine"
    )
    return cast_decimals_to_double(loaded)


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift in each sender's file headers."""
    return monitoring.detect_header_changes(read_messages(spark, data_dir))


def resent_attachments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attachments that are byte-for-byte duplicates of an earlier attachment."""
    return monitoring.find_duplicate_attachments(read_messages(spark, data_dir))


def missed_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a configured feed delivered no file."""
    return monitoring.find_delivery_gaps(*_read_inputs(spark, data_dir))
