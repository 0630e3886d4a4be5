"""Compare mail jobs with plain Python references that use known mailbox contents, not parsers."""

import datetime as dt
import hashlib
from collections import Counter, defaultdict
from itertools import groupby, pairwise
from typing import NamedTuple
from unittest.mock import patch

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.operators import lookups
from crossfoot.operators.skew import GROUP_ROWS_SETTING
from crossfoot.plans.mail import queries
from tests.support.mail import SEARCHES, SETTLEMENT_SUBJECT
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    run_queries,
    fetch_sql_records,
)

DECLARED_COLUMNS = [
    "Transaction ID",
    "Reference",
    "Transaction Date",
    "Settlement Date",
    "InstrDt",
]
DECLARED_COLUMNS += ["Amount", "Outlet", "Narration"]
PARSED_AMOUNTS = {None: 0.0, "10": 10.0, "20.00": 20.0, "30": 30.0, "1,200.50": None}
SIZE_AWARE_QUERIES = [
    "select_messages",
    "combined_feed_columns",
    "ingest_latest_mail",
    "header_drift",
    "resent_attachments",
    "missed_deliveries",
    "stream_latest_mail",
]


class ExpectedTable(NamedTuple):
    place: tuple[int, int, int]
    file_format: str
    header: list[str]
    rows: list[dict[str, str | None]]


def list_attachments(mails):
    return [(mail, n, file) for mail in mails for n, file in enumerate(mail.files)]


def iter_expected_tables(mails, search_text=None):
    for mail, part_idx, file in list_attachments(mails):
        has_banner = file.file_format == "xlsx" and "SFL" in (
            search_text or mail.subject or ""
        )
        for member_idx, records in enumerate(file.tables or []):
            header, *rows = records[has_banner:]
            cells = (
                [None if c in ("", "NA", "#N/A", "null") else c for c in row]
                for row in rows
            )
            row_dicts = [dict(zip(header, row, strict=True)) for row in cells]
            yield ExpectedTable(
                (mail.number, part_idx, member_idx), file.file_format, header, row_dicts
            )


def search_by_subject(mailbox, text):
    return [
        mail
        for mail in reversed(mailbox)
        if text.lower() in (mail.subject or "").lower()
    ]


def select_expected_messages(mailbox, text):
    case_sensitive_matches = [
        mail for mail in search_by_subject(mailbox, text) if text in mail.subject
    ]
    return (
        case_sensitive_matches
        if SETTLEMENT_SUBJECT in text
        else case_sensitive_matches[:1]
    )


def get_tables_and_columns(mailbox, text):
    tables = list(iter_expected_tables(select_expected_messages(mailbox, text), text))
    tables.sort(key=lambda table: table.file_format == "zip")
    return tables, list(
        dict.fromkeys(name for table in tables for name in table.header)
    )


def list_searches():
    return [(search["search_id"], search["subject_to_search"]) for search in SEARCHES]


def iter_settlement_rows(mailbox):
    for table in iter_expected_tables(
        reversed(select_expected_messages(mailbox, SETTLEMENT_SUBJECT)),
        SETTLEMENT_SUBJECT,
    ):
        for row_idx, row in enumerate(table.rows):
            yield (*table.place, row_idx), row


def expected_settlements(mailbox):
    versions_by_id = defaultdict(list)
    for row_key, row in iter_settlement_rows(mailbox):
        if (row.get("Transaction ID") or "").strip("0"):
            versions_by_id[row["Transaction ID"]].append((row_key[0], row))
    for transaction_id, versions in versions_by_id.items():
        message_seqs = {seq for seq, _ in versions}
        latest_row = versions[-1][1]
        amount = PARSED_AMOUNTS[latest_row.get("Amount")]
        message_stats = min(message_seqs), max(message_seqs), len(message_seqs)
        yield transaction_id, latest_row.get("Reference"), amount, *message_stats


@pytest.fixture(scope="module")
def results(spark, awkward):
    names = [
        name for name, query in QUERIES.items() if query.__module__ == queries.__name__
    ]
    names += ["upsert_settlements", "mailed_settlement_recon"]
    return run_queries(spark, awkward, [*names, "stream_ingest", "stream_latest_mail"])


@pytest.fixture(scope="module")
def results_as_if_large(spark, awkward):
    """Run size-aware queries with low thresholds to force group splitting and search joins."""
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "5")
    with patch.object(lookups, "MAX_INLINE_ROWS", 2):
        return run_queries(session, awkward, SIZE_AWARE_QUERIES)


@pytest.fixture
def check(results, results_as_if_large):
    def assert_query_result(name, expected, *columns):
        expected = Counter(expected)
        assert expected, "the mailbox should give this job something to find"
        assert_same_rows(to_row_multiset(results[name].result(), *columns), expected)
        if name in SIZE_AWARE_QUERIES:
            assert_same_rows(
                to_row_multiset(results_as_if_large[name].result(), *columns), expected
            )

    return assert_query_result


def test_scan_messages(check, mailbox):
    expected = (
        (m.number, m.subject, m.sender, len(m.row()["raw_message"])) for m in mailbox
    )
    check("scan_messages", expected)


def test_select_messages(check, mailbox):
    expected = (
        (
            search_id,
            mail.number,
            recency_rank,
            text in mail.subject,
            mail in select_expected_messages(mailbox, text),
        )
        for search_id, text in list_searches()
        for recency_rank, mail in enumerate(search_by_subject(mailbox, text), start=1)
    )
    check("select_messages", expected)


def test_explode_attachments(check, mailbox):
    expected = [
        (
            mail.number,
            n,
            f"data.{file.file_format}",
            len(file.content),
            file.file_format,
        )
        for mail, n, file in list_attachments(mailbox)
    ]
    expected += [
        (m.number, 0, None, len("Nothing today."), None) for m in mailbox if not m.files
    ]
    check("explode_attachments", expected)


def test_land_attachments(check, mailbox):
    expected = (
        (
            f"email_{m.number}_attachment_{n}.{f.file_format}",
            hashlib.sha256(f.content).hexdigest(),
        )
        for m, n, f in list_attachments(mailbox)
    )
    check("land_attachments", expected, "stored_name", "sha256")


@pytest.mark.parametrize("file_format", ["csv", "xlsx", "xlsb", "zip"])
def test_read_attachment_cells(check, mailbox, file_format):
    def get_source_key(table):
        member = (
            (table.place[2], f"in/{table.place[2]}.CSV") if file_format == "zip" else ()
        )
        return *table.place[:2], *member

    expected = (
        (*get_source_key(table), row_idx, column_no, *cell)
        for table in iter_expected_tables(mailbox)
        if table.file_format == file_format
        for row_idx, row in enumerate(table.rows)
        for column_no, cell in enumerate(row.items())
    )
    name = (
        "read_zipped_csv" if file_format == "zip" else f"read_{file_format}_attachments"
    )
    check(name, expected)


def test_ingest_file_audit(check, mailbox):
    def build_audit_row(mail, part_idx, file):
        file_tables = [
            table
            for table in iter_expected_tables([mail])
            if table.place[1] == part_idx
        ]
        readable_stats = (
            True,
            len(file_tables),
            sum(len(table.rows) for table in file_tables),
        )
        stats = (False, None, None) if file.tables is None else readable_stats
        return mail.number, part_idx, file.file_format, *stats

    check(
        "ingest_file_audit",
        (build_audit_row(*entry) for entry in list_attachments(mailbox)),
    )
    unreadable = (
        (mail.number, n)
        for mail, n, file in list_attachments(mailbox)
        if file.tables is None
    )
    check("unreadable_attachments", unreadable, "message_seq", "part_idx")


@pytest.mark.parametrize("name", ["ingest_mail_feed", "stream_ingest"])
def test_settlement_feed(check, mailbox, name):
    def count_undeclared_cells(row):
        return sum(
            cell is not None
            for name, cell in row.items()
            if name not in DECLARED_COLUMNS
        )

    rows = iter_settlement_rows(mailbox)
    check(
        name,
        (
            (*row_key, *map(row.get, DECLARED_COLUMNS), count_undeclared_cells(row))
            for row_key, row in rows
        ),
    )


def test_ingest_latest_mail(check, mailbox):
    def iter_feed_cells(search_id, text):
        selected = select_expected_messages(mailbox, text)
        if SETTLEMENT_SUBJECT in text or any(
            file.tables is None for *_, file in list_attachments(selected)
        ):
            return
        tables, columns = get_tables_and_columns(mailbox, text)
        for row_no, row in enumerate(row for table in tables for row in table.rows):
            for column_no, name in enumerate(columns):
                yield search_id, selected[0].number, row_no, column_no, name, row.get(
                    name
                )

    check(
        "ingest_latest_mail",
        (cell for search in list_searches() for cell in iter_feed_cells(*search)),
    )


def test_ingest_run_outcomes(check, mailbox):
    def get_outcome(text):
        tables, columns = get_tables_and_columns(mailbox, text)
        unreadable_formats = {
            f.file_format
            for *_, f in list_attachments(select_expected_messages(mailbox, text))
            if f.tables is None
        }
        if unreadable_formats:
            return (
                "bad_archive" if unreadable_formats == {"zip"} else "bad_file",
                None,
                None,
            )
        if not tables:
            return (
                "no_data" if search_by_subject(mailbox, text) else "no_emails",
                None,
                None,
            )
        return "success", sum(len(table.rows) for table in tables), len(columns)

    expected = [
        (
            search_id,
            len(search_by_subject(mailbox, text)),
            len(select_expected_messages(mailbox, text)),
            *get_outcome(text),
        )
        for search_id, text in list_searches()
    ]
    assert len({row[3] for row in expected}) == 5
    check("ingest_run_outcomes", expected)


def test_combined_feed_columns(check, mailbox):
    def iter_column_stats(search_id, text):
        tables, columns = get_tables_and_columns(mailbox, text)
        for column_no, name in enumerate(columns):
            tables_with_column = [table for table in tables if name in table.header]
            non_null_count = sum(
                row[name] is not None
                for table in tables_with_column
                for row in table.rows
            )
            yield search_id, name, column_no, len(tables_with_column), non_null_count

    check(
        "combined_feed_columns",
        (row for search in list_searches() for row in iter_column_stats(*search)),
    )


def test_load_settlement_csv(check, mailbox):
    def parse_row(row):
        transaction_id = row.get("Transaction ID")
        amount = PARSED_AMOUNTS[row.get("Amount")]
        problem = "bad_amount" if amount is None else None
        problem = problem if (transaction_id or "").strip("0") else "no_id"
        return (
            transaction_id,
            row.get("Reference"),
            amount,
            row.get("Narration"),
            problem,
        )

    columns = ("transaction_id", "reference", "amount", "narration", "problem")
    check(
        "load_settlement_csv",
        (parse_row(row) for _, row in iter_settlement_rows(mailbox)),
        *columns,
    )


def test_upsert_settlements(check, mailbox):
    check("upsert_settlements", expected_settlements(mailbox))


def test_settlement_reconciliation(check, mailbox, awkward):
    settled_by_id = {row[0]: row[2] for row in expected_settlements(mailbox)}
    transactions = fetch_sql_records("upsert_current_transactions", awkward)
    booked_by_id = {row["transaction_id"]: row["amount"] for row in transactions}
    wallet_txn_ids = {
        row["transaction_id"] for row in transactions if row["paymentcode"] == "WALLET"
    }

    def reconcile(txn_id):
        settled_amount = settled_by_id.get(txn_id)
        booked_amount = booked_by_id.get(txn_id)
        status_flags = {
            "unsettled": txn_id not in settled_by_id,
            "unknown": booked_amount is None,
        }
        status_flags |= {
            "bad_amount": settled_amount is None,
            "agreed": settled_amount == booked_amount,
            "differs": True,
        }
        difference = round(abs((settled_amount or 0) - (booked_amount or 0)), 4)
        return (
            txn_id,
            settled_amount,
            booked_amount,
            difference,
            next(filter(status_flags.get, status_flags)),
        )

    check(
        "mailed_settlement_recon", map(reconcile, wallet_txn_ids | settled_by_id.keys())
    )


def test_header_drift(check, mailbox):
    def iter_changes(sender):
        for old, new in pairwise(
            iter_expected_tables(mail for mail in mailbox if mail.sender == sender)
        ):
            old_cols, new_cols = set(old.header), set(new.header)
            is_reordered = [n for n in old.header if n in new_cols] != [
                n for n in new.header if n in old_cols
            ]
            column_diffs = (
                "|".join(sorted(names))
                for names in (new_cols - old_cols, old_cols - new_cols)
            )
            if old.header != new.header:
                yield *new.place, sender, *column_diffs, is_reordered

    check(
        "header_drift",
        [*iter_changes("desk@north.example"), *iter_changes("desk@south.example")],
    )


def test_resent_attachments(check, mailbox):
    keys_by_content = defaultdict(list)
    for mail, part_idx, file in list_attachments(mailbox):
        keys_by_content[file.content].append((mail.number, part_idx))
    expected = (
        (*key, *keys[0], len(keys), len(content))
        for content, keys in keys_by_content.items()
        for key in keys[1:]
    )
    check("resent_attachments", expected)


def test_missed_deliveries(check, mailbox):
    days = [mail.received_at.toordinal() for mail in mailbox]
    date_range = [dt.date.fromordinal(n) for n in range(min(days), max(days) + 1)]

    def iter_gaps(search_id, text):
        delivery_dates = {
            m.received_at.date()
            for m in mailbox
            if m.files and text in (m.subject or "")
        }
        for has_delivery, dates in groupby(date_range, delivery_dates.__contains__):
            if not has_delivery:
                dates = list(dates)
                yield search_id, dates[0], dates[-1], len(dates)

    check(
        "missed_deliveries",
        (gap for search in list_searches() for gap in iter_gaps(*search)),
    )


def test_stream_latest_mail(check, mailbox):
    expected = (
        (
            search_id,
            matches[-1].number,
            matches[-1].subject,
            len(matches[-1].files),
            len(matches),
        )
        for search_id, text in list_searches()
        if (matches := [mail for mail in mailbox if text in (mail.subject or "")])
    )
    check("stream_latest_mail", expected)
