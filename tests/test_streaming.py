"""Test streaming jobs with out-of-order input and a crash between a batch's write and commit."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from crossfoot.catalog import QUERIES
from crossfoot.sources.mailbox import read_message_files
from crossfoot.streaming import (
    batches,
    billing,
    hourly_volume,
    latest_mail,
    live_summary,
    mail_feed,
)
from tests.support.feeds import (
    generate_edge_case_feeds,
    date_at_offset,
    ledger,
    loyalty,
    partner,
)
from tests.support.mail import SEARCHES, SETTLEMENT_SUBJECT, mime_message, mime_part
from tests.support.tables import assert_same_rows, append_to_tables, to_row_multiset

JOBS = {
    "stream_ingest": mail_feed,
    "stream_latest_mail": latest_mail,
    "stream_recon_summary": live_summary,
    "stream_bill_match": billing,
    "stream_hourly_volume": hourly_volume,
}


def start_and_crash(stream, handle, *arguments, **options):
    def handle_then_crash(batch_df, batch_id):
        handle(batch_df, batch_id)
        raise OSError("stopped on purpose")

    return batches.start_batches(stream, handle_then_crash, *arguments, **options)


@pytest.mark.parametrize("name", JOBS)
def test_incremental_runs_with_crash_match_single_run(
    spark, tables, awkward, mailbox, tmp_path, monkeypatch, name
):
    rows_by_table = generate_edge_case_feeds(seed=1) | {
        "messages": [mail.row() for mail in mailbox]
    }
    for rows in rows_by_table.values():
        random.Random(2).shuffle(rows)
    folder = tables(searches=SEARCHES)
    job = JOBS[name]
    incremental_path = f"{tmp_path}/pieces"
    single_run_path = f"{tmp_path}/whole"

    for batch_index in range(3):
        append_to_tables(
            folder,
            **{table: rows[batch_index::3] for table, rows in rows_by_table.items()},
        )
        if batch_index == 1:
            expect_crash = pytest.raises(StreamingQueryException, match="on purpose")
            with monkeypatch.context() as patch, expect_crash:
                patch.setattr(job, "start_batches", start_and_crash)
                QUERIES[name](spark, folder, incremental_path)
        else:
            QUERIES[name](spark, folder, incremental_path)

    expected = to_row_multiset(QUERIES[name](spark, awkward, single_run_path))
    assert_same_rows(
        to_row_multiset(QUERIES[name](spark, folder, incremental_path)), expected
    )
    if job in (mail_feed, live_summary):
        quarantine_counts = [
            job.read_quarantine(spark, path).count()
            for path in (incremental_path, single_run_path)
        ]
        assert quarantine_counts[0] == quarantine_counts[1] > 0


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_recon_summary", "summary"),
        ("stream_bill_match", "billing"),
        ("stream_hourly_volume", "seen"),
    ],
)
def test_one_new_row_writes_one_row(spark, tables, tmp_path, name, table):
    folder = tables(
        loyalty=[loyalty(f"R{n}", p_transactionid=f"{n}") for n in range(1, 30)]
    )
    QUERIES[name](spark, folder, str(tmp_path))
    append_to_tables(folder, loyalty=[loyalty("NEW")])
    QUERIES[name](spark, folder, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/{table}/load=1").count() == 1


def test_late_arriving_feed_updates_remark_for_other_status(spark, tables, tmp_path):
    folder = tables(
        ledger=[ledger(status="UNMATCHED")], loyalty=[loyalty(status="UNMATCHED")]
    )

    def get_unmatched_remark():
        summary_df = QUERIES["stream_recon_summary"](spark, folder, str(tmp_path))
        return (
            summary_df.filter("matching_status = 'UNMATCHED'").first().three_way_remarks
        )

    assert get_unmatched_remark() == "REFERENCE missing in CAPILLARY_TRANSACTION_REPORT"
    append_to_tables(folder, partner=[partner(status="MATCHED")])
    assert get_unmatched_remark() == "SAP, ALP and CAPILLARY Amount Mismatched"


def test_billing_outcome_transitions_from_waiting_to_overdue_to_billed(
    spark, tables, tmp_path
):
    folder = tables(loyalty=[loyalty()])
    steps = [
        (
            partner(bill_number="other", statement_date=date_at_offset(7)),
            (None, "waiting"),
        ),
        (partner(statement_date=date_at_offset(30)), (None, "overdue")),
        (partner(statement_date=date_at_offset(-7)), (date_at_offset(-7), "billed")),
        (partner(statement_date=date_at_offset(7)), (date_at_offset(-7), "billed")),
    ]
    for bill, expected in steps:
        append_to_tables(folder, partner=[bill])
        outcomes_df = QUERIES["stream_bill_match"](spark, folder, str(tmp_path))
        assert to_row_multiset(outcomes_df, "billed_on", "outcome") == {expected: 1}


def test_streams_message_files_with_processing_time_trigger(spark, tmp_path):
    inbox = tmp_path / "inbox"
    output_path = str(tmp_path / "output")
    inbox.mkdir()
    (inbox / "7.eml").write_bytes(
        mime_message(SETTLEMENT_SUBJECT, mime_part("a.csv", b"Amount\n5"))
    )
    messages = read_message_files(spark, str(inbox), streaming=True)
    query = mail_feed.start(messages, output_path, interval="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_row_multiset(
        mail_feed.read(spark, output_path), "message_seq", "amount"
    ) == {(7, "5"): 1}
