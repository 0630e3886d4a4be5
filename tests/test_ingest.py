"""Tests for ingestion input filtering, output and overwrite behavior, using synthetic messages."""

import csv
import email
import email.policy
import io
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from crossfoot.errors import MissingColumnError, UnreadableAttachmentError
from crossfoot.plans.mail import ingest, landing, queries, settlements
from crossfoot.sources import attachments
from crossfoot.sources.mailbox import (
    extract_accepted_attachments,
    read_message_files,
    read_messages,
    with_headers,
)
from crossfoot.sources.tables import read_table
from tests.support.mail import (
    SETTLEMENT_SUBJECT,
    csv_file,
    mime_message,
    message_row,
    mime_part,
    search,
    xlsx_file,
    zip_file,
)
from tests.support.tables import assert_same_rows, to_row_multiset, run_sql


@pytest.fixture
def inbox(spark, tables):
    def build(messages_by_seq):
        return read_messages(
            spark, tables(messages=[message_row(*m) for m in messages_by_seq.items()])
        )

    return build


def read_csv_output(output_dir):
    """Return the shared header and all rows from a directory of CSV part files."""
    files = [
        list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))
        for path in sorted(Path(output_dir).glob("part-*"))
    ]
    headers = [records[0] for records in files if records]
    assert all(header == headers[0] for header in headers)
    return [*headers[:1], *(row for records in files for row in records[1:])]


def test_accepts_only_supported_attachments(inbox):
    raw = mime_message(
        "s",
        mime_part("FEED.CSV", b"a"),
        mime_part("attachment.zip", b"a", disposition="inline"),
        mime_part("shown.csv", b"a", disposition="inline"),
        mime_part("loud.csv", b"a", disposition="ATTACHMENT"),
        mime_part("empty.csv", b""),
        mime_part(None, b"a"),
        mime_part("old.xls", b"a"),
        mime_part("advice.csv.pdf", b"a"),
    )
    accepted_df = extract_accepted_attachments(inbox({1: raw, 2: None, 3: b""}))
    assert_same_rows(
        to_row_multiset(accepted_df, "part_idx", "file_format"),
        [(0, "csv"), (1, "zip")],
    )


def test_reads_message_files_from_directory(spark, tmp_path):
    for name in ("2.eml", "10", "notes.txt", "copy of 3.eml"):
        (tmp_path / name).write_bytes(mime_message(name))
    messages_df = with_headers(read_message_files(spark, str(tmp_path)))
    assert_same_rows(
        to_row_multiset(messages_df, "message_seq", "subject"),
        [(2, "2.eml"), (10, "10")],
    )


def test_landing_appends_only_new_attachments(spark, inbox, tmp_path):
    raw = mime_message(
        "s", mime_part("same.csv", b"a\n1"), mime_part("same.csv", b"a\n1")
    )
    for message_seqs in ([5], [5], [3, 5, 8], [3, 8]):
        landing.land(
            extract_accepted_attachments(inbox(dict.fromkeys(message_seqs, raw))),
            str(tmp_path),
        )
    landed_df = landing.read_store(spark, str(tmp_path))
    expected = [(seq, part_idx, "1") for seq in (3, 5, 8) for part_idx in (0, 1)]
    reprocessed_df = attachments.explode_cells(attachments.decode(landed_df))
    assert_same_rows(
        to_row_multiset(reprocessed_df, "message_seq", "part_idx", "cell"), expected
    )


def test_null_markers_are_configurable(inbox):
    messages_df = inbox({1: mime_message("s", mime_part("a.csv", b"a\nNA\n-"))})
    chunks_df = attachments.decode(extract_accepted_attachments(messages_df))
    assert_same_rows(
        to_row_multiset(attachments.explode_cells(chunks_df), "cell"), [(None,), ("-",)]
    )
    assert_same_rows(
        to_row_multiset(attachments.explode_cells(chunks_df, ["-"]), "cell"),
        [("NA",), (None,)],
    )


def test_short_and_empty_sheet_rows_are_padded_with_nulls(inbox):
    raw = mime_message(
        "s", mime_part("a.xlsx", xlsx_file(["a", "b"], [], ["1"], ["", "2"], []))
    )
    cells_df = attachments.explode_cells(
        attachments.decode(extract_accepted_attachments(inbox({1: raw})))
    )
    ordered_cells = [
        cell
        for *_, cell in sorted(
            to_row_multiset(cells_df, "row_idx", "column_no", "cell")
        )
    ]
    assert ordered_cells == [None, None, "1", None, None, "2"]


def test_row_indexes_are_preserved_across_batches(inbox):
    raw = mime_message(
        "s", mime_part("a.csv", csv_file(["n"], *([n] for n in range(45_000))))
    )
    cells_df = attachments.explode_cells(
        attachments.decode(extract_accepted_attachments(inbox({1: raw})))
    )
    assert_same_rows(
        to_row_multiset(cells_df, "row_idx", "cell"),
        ((n, str(n)) for n in range(45_000)),
    )


def test_combined_csv_unions_columns_and_overwrites_previous_output(
    spark, inbox, tmp_path
):
    latest_message = mime_message(
        "Daily Feed",
        mime_part("z.zip", zip_file({"m.csv": "last,Amount\nz,3"})),
        mime_part("a.csv", b"Amount,AMOUNT,x.y\n1,2,NA"),
        mime_part("b.xlsx", xlsx_file(["title"], ["x.y", "Amount"], [' "q", ', "007"])),
    )
    messages_df = inbox(
        {
            2: mime_message("Daily Feed", mime_part("old.csv", b"old\n1")),
            10: latest_message,
        }
    )
    output_dir = tmp_path / "feeds" / "out.csv"

    feed = ingest.ingest_feed(
        messages_df, "Daily", str(tmp_path), "out.csv", "all", banner_rows=1
    )
    assert (feed.header, feed.row_count) == (
        ["Amount", "AMOUNT", "x.y", "old", "last"],
        4,
    )
    assert ["".join(row) for row in read_csv_output(output_dir)[1:]] == [
        "12",
        '007 "q", ',
        "1",
        "3z",
    ]

    ingest.ingest_feed(messages_df, "Daily", str(tmp_path), "out.csv", banner_rows=1)
    assert read_csv_output(output_dir) == [
        ["Amount", "AMOUNT", "x.y", "last"],
        ["1", "2", "", ""],
        ["007", "", ' "q", ', ""],
        ["3", "", "", "z"],
    ]
    assert landing.read_store(spark, f"{tmp_path}/attachments").count() == 4
    audit_df = spark.read.parquet(f"{tmp_path}/file_audit")
    assert to_row_multiset(audit_df, "message_seq", "row_count") == {(10, 1): 3}


def test_failed_or_empty_run_preserves_previous_output(spark, inbox, tmp_path):
    valid_message = mime_message("Daily", mime_part("a.csv", b"a\n1"))
    corrupt_message = mime_message(
        "Daily", mime_part("a.csv", b"a\n2"), mime_part("cut.zip", b"PK")
    )
    ingest.ingest_feed(inbox({1: valid_message}), "Daily", str(tmp_path), "out.csv")

    with pytest.raises(UnreadableAttachmentError):
        ingest.ingest_feed(
            inbox({2: corrupt_message}),
            "Daily",
            str(tmp_path),
            "out.csv",
            on_error="fail",
        )
    (quarantined,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert quarantined.filename == "cut.zip" and "not a zip file" in quarantined.reason

    latest_empty_df = inbox({1: valid_message, 3: mime_message("Daily")})
    assert (
        ingest.ingest_feed(latest_empty_df, "Daily", str(tmp_path), "out.csv").header
        == []
    )
    assert read_csv_output(tmp_path / "feeds" / "out.csv") == [["a"], ["1"]]


def test_empty_run_over_all_messages_overwrites_previous_output(inbox, tmp_path):
    for parts in ([mime_part("a.csv", b"a\n1")], []):
        messages_df = inbox({1: mime_message(SETTLEMENT_SUBJECT, *parts)})
        ingest.ingest_feed(messages_df, SETTLEMENT_SUBJECT, str(tmp_path), "out")
        assert len(read_csv_output(tmp_path / "feeds" / "out")) == 2 * len(parts)


def test_row_order_is_preserved_across_part_files(spark, inbox, tmp_path):
    values = ["a,b", 'say "x"', "two\n\nlines", "\r", " ", "\\"]
    files = (csv_file(["n", "t"], [n, values[n % 6]]) for n in range(60))
    messages_by_seq = {
        n: mime_message("s", mime_part("a.csv", file)) for n, file in enumerate(files)
    }
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ingest.ingest_feed(inbox(messages_by_seq), "s", str(tmp_path), "out", "all")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list(tmp_path.glob("feeds/out/part-*"))) > 4
    expected = [[str(n), values[n % 6]] for n in reversed(range(60))]
    assert read_csv_output(tmp_path / "feeds" / "out") == [["n", "t"], *expected]


def test_ingests_very_wide_file(spark, tables, tmp_path):
    columns = [f"c{n}" for n in range(20_000)]
    parts = mime_part("good.csv", b"Amount,c7\n5,x"), mime_part(
        "wide.csv", csv_file(columns, columns)
    )
    data_dir = tables(
        messages=[message_row(1, mime_message(f"Daily {SETTLEMENT_SUBJECT}", *parts))],
        searches=[search(1, "Daily")],
    )
    expected = [
        ["Amount", "c7", *columns[:7], *columns[8:]],
        ["5", "x", *[""] * 19_999],
    ]
    expected.append(["", *expected[0][1:]])

    feed_df = queries.ingest_mail_feed(spark, data_dir, f"{tmp_path}/a")
    assert_same_rows(
        to_row_multiset(feed_df, "amount", "other_cells"), [("5", 1), (None, 20_000)]
    )
    assert (
        queries.ingest_latest_mail(spark, data_dir, f"{tmp_path}/b").count()
        == 2 * 20_001
    )
    outcomes_df = queries.ingest_run_outcomes(spark, data_dir, f"{tmp_path}/c")
    assert to_row_multiset(outcomes_df) == {(1, 1, 1, "success", 2, 20_001): 1}
    for path in (
        "a/feeds/settlements.csv",
        "b/feeds/inbound/1.csv",
        "c/feeds/inbound/1.csv",
    ):
        assert read_csv_output(tmp_path / path) == expected


def test_unparseable_message_is_reported(spark, tables):
    raw = b"Content-Type: message/rfc822\r\n\r\n" * 5000 + b"x"
    data_dir = tables(messages=[message_row(1, raw)])
    (unreadable,) = queries.unreadable_attachments(spark, data_dir).collect()
    assert "nested too deeply" in unreadable.reason


def test_feeds_are_rebuilt_in_order_from_landed_attachments(spark, tables, tmp_path):
    archive = mime_part("z.zip", zip_file({"m.csv": "Amount\n4"}))
    messages_by_seq = {
        1: mime_message(
            f"Daily {SETTLEMENT_SUBJECT}", mime_part("a.csv", b"Amount,Fee\n2,x\n3,y")
        ),
        2: mime_message(
            SETTLEMENT_SUBJECT,
            archive,
            mime_part("b.csv", b"Amount\n1"),
            mime_part("bad.csv", b'"'),
        ),
    }
    search_configs = [search(1, SETTLEMENT_SUBJECT), search(2, "Daily")]
    data_dir = tables(
        messages=[message_row(*m) for m in messages_by_seq.items()],
        searches=search_configs,
    )
    rebuilt_df = queries.reprocess_landed_attachments(spark, data_dir, str(tmp_path))
    expected = [
        (1, 0, "1"),
        (1, 1, "2"),
        (1, 2, "3"),
        (1, 3, "4"),
        (2, 0, "2"),
        (2, 1, "3"),
    ]
    assert_same_rows(
        to_row_multiset(rebuilt_df, "search_id", "row_no", "amount"), expected
    )

    # The mailbox now holds only a newer message, which has no attachment.
    data_dir = tables(
        messages=[message_row(3, mime_message("Daily"))], searches=search_configs
    )
    rebuilt_df = queries.reprocess_landed_attachments(spark, data_dir, str(tmp_path))
    assert_same_rows(
        to_row_multiset(rebuilt_df, "search_id", "row_no", "amount"), expected[:4]
    )
    files = [
        read_csv_output(tmp_path / "feeds" / "inbound" / f"{n}.csv") for n in (1, 2)
    ]
    assert files == [
        [["Amount", "Fee"], ["1", ""], ["2", "x"], ["3", "y"], ["4", ""]],
        [],
    ]
    assert to_row_multiset(
        spark.read.parquet(f"{tmp_path}/quarantine"), "filename"
    ) == {("bad.csv",): 1}


def test_search_failures_are_isolated(spark, inbox, tables, tmp_path):
    search_configs = [
        search(1, "Good"),
        search(2, "Bad"),
        search(3, "Good", path="../../outside"),
        search(4, "Good") | {"output_file_name": "1.csv"},
        search(5, "Good") | {"output_file_name": "taken"},
    ]
    unrelated_file = tmp_path / "feeds" / "inbound" / "taken" / "notes.txt"
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("not ours")
    messages_df = inbox(
        {
            1: mime_message("Good", mime_part("a.csv", b"a\n1\nNA")),
            2: mime_message("Bad", mime_part("a.csv", b'"')),
        }
    )
    searches_df = read_table(spark, tables(searches=search_configs), "mail_searches")

    runs = ingest.run_searches(messages_df, searches_df, str(tmp_path))
    assert sorted(runs.refused) == [3, 4, 5]
    outcomes = sorted(spark.read.parquet(f"{tmp_path}/outcomes").collect())
    assert [row.written for row in outcomes] == [True, False, False, False, False]
    assert {
        row.search_id: row.refusal for row in outcomes if row.refusal
    } == runs.refused
    assert read_csv_output(tmp_path / "feeds" / "inbound" / "1.csv") == [
        ["a"],
        ["1"],
        [""],
    ]
    assert (
        unrelated_file.exists()
        and not (tmp_path / "feeds" / "inbound" / "2.csv").exists()
    )
    (quarantined,) = spark.read.parquet(f"{tmp_path}/quarantine").collect()
    assert quarantined.search_id == 2 and "quote" in quarantined.reason


def test_shared_workbook_is_landed_once_and_read_with_per_search_banner_rows(
    spark, inbox, tables, tmp_path
):
    workbook = mime_part("b.xlsx", xlsx_file(["title"], ["a"], ["1"]))
    data_dir = tables(
        searches=[search(1, "SFL Claims"), search(2, "Claims"), search(3, "Cl")]
    )
    searches_df = read_table(spark, data_dir, "mail_searches").selectExpr(
        "*", "IF(search_id = 3, 2, NULL) AS banner_rows"
    )
    ingest.run_searches(
        inbox({1: mime_message("SFL Claims", workbook)}), searches_df, str(tmp_path)
    )
    headers = [
        read_csv_output(tmp_path / "feeds" / "inbound" / f"{n}.csv")[0]
        for n in (1, 2, 3)
    ]
    assert headers == [["a"], ["title"], ["1"]]
    assert landing.read_store(spark, f"{tmp_path}/attachments").count() == 1


def test_settlement_csv_round_trip_preserves_arbitrary_text(spark, tables, tmp_path):
    values = [
        " ",
        "\t",
        "a\rb",
        "a\r\nb",
        "\n",
        "\r",
        '"',
        '""',
        '\\"',
        "\\",
        "#x",
        ",",
    ]
    values += ["a\x00b", "\x00"]
    values += ["\ufeffx", "\x1a", "\u2028", '"a', 'a"', ' "a" ', '\x00"', "x" * 200_000]
    header = ["Transaction ID", "Narration", "Settlement Date"]
    content = csv_file(
        header, *([text, text, "45323"] for text in values), ["NA", "NA", "NA"]
    )
    data_dir = tables(
        messages=[
            message_row(
                1, mime_message(SETTLEMENT_SUBJECT, mime_part("a.csv", content))
            )
        ]
    )

    loaded_df = queries.load_settlement_csv(spark, data_dir, str(tmp_path))
    expected = [(text, text, "bad_date") for text in values] + [(None, None, "no_id")]
    assert_same_rows(
        to_row_multiset(loaded_df, "transaction_id", "narration", "problem"), expected
    )
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == len(expected)


def test_load_csv_raises_with_missing_column_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text(
        ",".join(c for c in settlements.COLUMNS if c != "outlet")
    )
    with pytest.raises(MissingColumnError, match="outlet"):
        settlements.load_csv(spark, f"{tmp_path}/in.csv", f"{tmp_path}/quarantine")


def test_supplied_mail_matches_reference_parsers(spark, supplied, tmp_path):
    data_dir, expected_subjects, expected_cells = supplied(0.01), [], []
    actual_cells = to_row_multiset(
        queries.read_csv_attachments(spark, data_dir, str(tmp_path))
    )
    unreadable = to_row_multiset(
        spark.read.parquet(str(tmp_path)), "message_seq", "part_idx"
    )
    for row in pq.read_table(f"{data_dir}/mail_messages.parquet").to_pylist():
        parsed = email.message_from_bytes(
            row["raw_message"] or b"", policy=email.policy.default
        )
        expected_subjects.append(
            (row["message_seq"], parsed["subject"] and str(parsed["subject"]))
        )
        for part_idx, leaf in enumerate(
            p for p in parsed.walk() if not p.is_multipart()
        ):
            key, content = (row["message_seq"], part_idx), leaf.get_payload(decode=True)
            is_attachment = "attachment" in dict(leaf.raw_items()).get(
                "Content-Disposition", ""
            )
            is_csv = leaf.get_filename("").lower().endswith(".csv")
            if is_attachment and is_csv and content and key not in unreadable:
                table_pdf = pd.read_csv(io.BytesIO(content), dtype=str)
                expected_cells += [
                    (*key, row_idx, column_no, name, None if pd.isna(cell) else cell)
                    for column_no, name in enumerate(table_pdf.columns)
                    for row_idx, cell in table_pdf[name].items()
                ]
    scanned_df = queries.scan_messages(spark, data_dir)
    assert_same_rows(
        to_row_multiset(scanned_df, "message_seq", "subject"), expected_subjects
    )
    assert_same_rows(actual_cells, expected_cells)
    assert len(unreadable) < len({cell[:2] for cell in expected_cells}) / 10


@pytest.mark.parametrize(
    "read", [queries.read_xlsx_attachments, queries.read_xlsb_attachments]
)
def test_supplied_workbooks_contain_loyalty_transactions(spark, supplied, read):
    """Check that most rows in workbooks from an independent writer match the loyalty feed."""
    cells_pdf = read(spark, supplied(0.01)).toPandas()
    key_columns = ["message_seq", "part_idx", "row_idx"]
    rows_pdf = cells_pdf.pivot(index=key_columns, columns="column_name", values="cell")
    sql = "SELECT p_transactionid, p_transactiondate, TRY_CAST(dc_net_amount AS DOUBLE)"
    loyalty_rows = run_sql(
        f"{sql} FROM loyalty_transactions", supplied(0.01)
    ).to_pylist()
    loyalty_rows = {tuple(row.values()) for row in loyalty_rows}
    amounts = pd.to_numeric(rows_pdf["Amount"], errors="coerce")
    workbook_rows = zip(
        rows_pdf["Transaction ID"], rows_pdf["Transaction Date"], amounts, strict=True
    )
    assert sum(row in loyalty_rows for row in workbook_rows) > 0.8 * len(rows_pdf) > 100
