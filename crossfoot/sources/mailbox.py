"""Read raw emails as a DataFrame, parsing headers into columns and MIME parts into rows.

Each message has a ``message_seq`` (mailbox sequence number, higher is newer) and a ``raw_message``.
All transformations also support streaming DataFrames, and none of them shuffles the messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    expr,
    inline,
    posexplode,
    regexp_extract,
    size,
    substring_index,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from crossfoot.sizing import BATCH_BYTES, batch_by_weight
from crossfoot.sources.formats.chunks import WHOLE_MESSAGE
from crossfoot.sources.formats.mime import (
    UNPARSED,
    extract_leaf_parts,
    subject_and_sender,
)
from crossfoot.sources.tables import read_table, repartition_small_scan, stream_table

MESSAGE_SCHEMA = "message_seq bigint, received_at timestamp_ntz, raw_message binary"
ATTACHMENT_KEY = ("message_seq", "part_idx")
FILE_FORMATS = ("csv", "xlsx", "xlsb", "zip")

_HEADERS = pa.struct({"subject": pa.string(), "sender": pa.string()})
_PART_LABELS = {
    "filename": pa.string(),
    "disposition": pa.string(),
    "size_bytes": pa.int64(),
}
_PARTS = pa.list_(pa.struct(_PART_LABELS | {"content": pa.binary()}))


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``mail_messages`` table, repartitioning if needed so parsing uses every core."""
    return repartition_small_scan(
        read_table(spark, data_dir, "mail_messages"), "message_seq"
    )


def stream_messages(
    spark: SparkSession, data_dir: str, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the ``mail_messages`` table as a stream."""
    return stream_table(
        spark, data_dir, "mail_messages", MESSAGE_SCHEMA, max_bytes_per_batch
    )


def read_message_files(
    spark: SparkSession, input_dir: str, streaming: bool = False
) -> DataFrame:
    """Read or stream a directory of files named by sequence number, such as ``17.eml`` or ``17``.

    Other files are skipped. The file modification time, in UTC, is used as ``received_at``.
    """
    reader = spark.readStream if streaming else spark.read
    files_df = reader.format("binaryFile").load(
        input_dir,
        schema="path string, modificationTime timestamp, length bigint, content binary",
    )
    message_seq = regexp_extract("path", r"/(\d+)(?:\.[^./]+)?\z", 1).try_cast("bigint")
    mtime_sql = "timestampadd(MICROSECOND, unix_micros(modificationTime), TIMESTAMP_NTZ '1970-01-01')"
    return files_df.select(
        message_seq.alias("message_seq"),
        expr(mtime_sql).alias("received_at"),
        col("content").alias("raw_message"),
    ).where("message_seq IS NOT NULL")


def _apply_parser(
    parse: Callable[[bytes | None], Any], return_type: pa.DataType, column: Column | str
) -> Column:
    """Apply a parser to a binary column, splitting Arrow batches at about ``BATCH_BYTES``."""

    @arrow_udf(from_arrow_type(return_type))
    def parse_batch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = (value.as_py() for value in batch)
            for sub_batch in batch_by_weight(
                values, lambda value: len(value or b""), BATCH_BYTES
            ):
                yield pa.array(map(parse, sub_batch), return_type)

    return parse_batch(column)


def with_headers(messages: DataFrame) -> DataFrame:
    """Add the top-level message's decoded ``subject`` and ``sender`` address."""
    # Headers end at the first empty line. Truncate there to avoid sending bodies to Python.
    header_block = col("raw_message").cast("string")
    for empty_line in ("\n\r\n", "\n\n"):
        header_block = substring_index(header_block, empty_line, 1)
    headers = _apply_parser(subject_and_sender, _HEADERS, header_block.cast("binary"))
    # Use a generator (inline) so that filtering on the subject does not evaluate the UDF twice.
    return messages.select("*", inline(array(headers)))


def _accepted_format(part: Column) -> Column:
    """Return the file format of an accepted attachment, or null for any other part.

    The format comes from the file extension because MIME types are unreliable.
    """
    is_attachment = part["disposition"].contains("attachment") & (
        part["size_bytes"] > 0
    )
    name = part["filename"]
    format_cases = (
        when(name.rlike(rf"(?i)\.{suffix}\z"), suffix) for suffix in FILE_FORMATS
    )
    return when(is_attachment, coalesce(*format_cases))


def _parse_parts(raw_message: Column | str, with_content: bool) -> Column:
    """Parse a message's leaf parts. Bodies are sent to the JVM only if ``with_content`` is set."""

    def parse_with_sizes(raw: bytes | None) -> list[tuple]:
        parts = extract_leaf_parts(raw)
        return [
            (*metadata, len(body), body if with_content else None)
            for *metadata, body in parts
        ]

    return _apply_parser(parse_with_sizes, _PARTS, raw_message)


def _explode_parts(
    messages: DataFrame, extra_cols: Sequence[str], with_content: bool
) -> DataFrame:
    parts = posexplode(_parse_parts("raw_message", with_content)).alias(
        "part_idx", "part"
    )
    return messages.select("message_seq", parts, *extra_cols).select(
        *ATTACHMENT_KEY,
        "part.*",
        _accepted_format(col("part")).alias("file_format"),
        *extra_cols,
    )


def extract_message_parts(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per leaf MIME part. ``file_format`` is set only for accepted attachments."""
    return _explode_parts(messages, extra_cols, with_content=False).drop(
        "disposition", "content"
    )


def extract_accepted_attachments(messages: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the non-empty attachments with a CSV, XLSX, XLSB or ZIP file extension.

    An unparseable message is passed through as a single attachment, so it is retained as evidence
    and reported as unreadable instead of being mistaken for a message with no attachments.
    """
    fallback_format = when(col("disposition") == UNPARSED, WHOLE_MESSAGE)
    return (
        _explode_parts(messages, extra_cols, with_content=True)
        .withColumn("file_format", coalesce("file_format", fallback_format))
        .where("file_format IS NOT NULL")
        .drop("disposition")
    )


def attachment_count(raw_message: Column | str) -> Column:
    """Count the accepted attachments in a message."""
    parts = _parse_parts(raw_message, with_content=False)
    return size(F.filter(parts, lambda part: _accepted_format(part).isNotNull()))
