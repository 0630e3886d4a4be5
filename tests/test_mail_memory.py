"""Tests for Python worker memory usage in mail jobs, using synthetic messages and files."""

import tracemalloc
import uuid
from collections import deque

import pytest

from crossfoot.plans.current.transactions import SettlementTable
from crossfoot.plans.mail import ingest, monitoring
from crossfoot.sizing import (
    BATCH_BYTES_SETTING,
    batch_by_weight,
    limit_arrow_batch_size,
    with_settings,
)
from crossfoot.sources.formats.chunks import read_chunks
from crossfoot.sources.formats.mime import extract_leaf_parts
from crossfoot.sources.tables import read_table
from tests.support.mail import (
    SETTLEMENT_SUBJECT,
    csv_file,
    mime_message,
    message_row,
    mime_part,
)
from tests.support.tables import to_row_multiset

MB = 1 << 20
MESSAGE_COUNT = 40


@pytest.fixture
def watched(spark, tables, tmp_path_factory):
    """Return about 5 MB of messages in one partition and a getter for the max Arrow batch size."""
    sizes_dir = tmp_path_factory.mktemp("batches")

    def build_message(seq):
        header = ["Transaction ID", "Amount", "Narration" if seq else "Remark"]
        content = csv_file(header, [f"T{seq % 30}", "5", "x" * 100_000])
        return mime_message(SETTLEMENT_SUBJECT, mime_part("a.csv", content))

    def record_batch_sizes(batches):
        for batch in batches:
            (sizes_dir / uuid.uuid4().hex).write_text(str(batch.nbytes))
            yield batch

    data_dir = tables(
        messages=[message_row(seq, build_message(seq)) for seq in range(MESSAGE_COUNT)]
    )
    messages_df = read_table(spark, data_dir, "mail_messages").coalesce(1)
    return (
        messages_df.mapInArrow(record_batch_sizes, messages_df.schema),
        lambda: max(int(path.read_text()) for path in sizes_dir.iterdir()),
    )


def measure_peak_memory(make_iterable):
    tracemalloc.start()
    try:
        deque(make_iterable(), maxlen=0)
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_large_csv():
    return csv_file(list("abcdefgh"), *([f"{row:08}"] * 8 for row in range(30_000)))


def test_batch_by_weight_preserves_items_and_order():
    assert list(batch_by_weight([1, 2, 9, 0, 3, 1], int, 3)) == [
        [1, 2],
        [9],
        [0, 3],
        [1],
    ]
    assert list(batch_by_weight([], int, 3)) == []


def test_limit_arrow_batch_size_restores_session_config(spark):
    with pytest.raises(OSError), limit_arrow_batch_size(spark):
        raise OSError("stopped on purpose")
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None
    with with_settings(spark, {BATCH_BYTES_SETTING: "2k"}):
        with limit_arrow_batch_size(spark):
            assert spark.conf.get(BATCH_BYTES_SETTING) == "2048"
        assert spark.conf.get(BATCH_BYTES_SETTING) == "2k"


def test_header_change_detection_uses_small_batches(watched):
    messages_df, get_max_batch_bytes = watched
    changes_df = monitoring.detect_header_changes(messages_df)
    assert to_row_multiset(changes_df, "message_seq", "added", "removed") == {
        (1, "Narration", "Remark"): 1
    }
    assert get_max_batch_bytes() < 2 * MB


def test_incremental_parsing_of_large_batch_preserves_message_keys(watched):
    messages_df, get_max_batch_bytes = watched
    chunks_df = monitoring.decode_mailbox(messages_df).selectExpr(
        "message_seq", "rows[0][0]"
    )
    assert to_row_multiset(chunks_df) == {
        (seq, f"T{seq % 30}"): 1 for seq in range(MESSAGE_COUNT)
    }
    assert get_max_batch_bytes() > 4 * MB


def test_read_chunks_without_rows_validates_but_does_not_buffer():
    content = make_large_csv()
    assert (
        measure_peak_memory(lambda: read_chunks(content, "csv", 0, with_rows=False))
        < MB
    )
    assert (
        sum(
            chunk.row_count for chunk in read_chunks(content, "csv", 0, with_rows=False)
        )
        == 30_000
    )
    (error_chunk,) = read_chunks(content + b'"', "csv", 0, with_rows=False)
    assert "never closed" in error_chunk.error


def test_settlement_load_uses_small_batches(spark, watched, tmp_path):
    messages_df, get_max_batch_bytes = watched
    table = SettlementTable(spark, str(tmp_path))
    table.load(messages_df)
    assert to_row_multiset(table.read(), "message_count") == {(1,): 20, (2,): 10}
    assert get_max_batch_bytes() < 2 * MB


def test_row_buffer_memory_stays_under_twice_file_size():
    content = make_large_csv()
    assert measure_peak_memory(lambda: read_chunks(content, "csv", 0)) < 2 * len(
        content
    )


def test_duplicate_attachment_detection_uses_small_batches(watched):
    messages_df, get_max_batch_bytes = watched
    duplicates = to_row_multiset(
        monitoring.find_duplicate_attachments(messages_df),
        "message_seq",
        "first_message_seq",
    )
    assert duplicates == {(seq, seq - 30): 1 for seq in range(31, MESSAGE_COUNT)}
    assert get_max_batch_bytes() < 2 * MB


def test_large_message_is_not_fully_copied_before_parsing():
    content = make_large_csv()
    raw = mime_message(SETTLEMENT_SUBJECT, mime_part("a.csv", content))
    assert [body for *_, body in extract_leaf_parts(raw)] == [content]
    assert measure_peak_memory(lambda: extract_leaf_parts(raw)) < 6.5 * len(raw)


def test_feed_ingestion_uses_small_batches(watched, tmp_path):
    messages_df, get_max_batch_bytes = watched
    feed = ingest.ingest_feed(
        messages_df, SETTLEMENT_SUBJECT, str(tmp_path), "settlements.csv"
    )
    assert feed.row_count == MESSAGE_COUNT
    assert feed.header == ["Transaction ID", "Amount", "Narration", "Remark"]
    assert get_max_batch_bytes() < 2 * MB
