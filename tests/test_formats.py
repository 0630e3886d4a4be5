"""Tests for the MIME and file format parsers, using synthetic messages and corrupt files."""

import io
import struct
import zipfile

import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crossfoot.sources.formats import chunks
from crossfoot.sources.formats.mime import extract_leaf_parts, subject_and_sender
from tests.support import mail

deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=300
)


def parse_records(content, file_format, banner_rows=0):
    """Return the header and rows of a single-table file, or None if it is unreadable."""
    parsed = list(chunks.read_chunks(content, file_format, banner_rows))
    return (
        None
        if parsed[0].error
        else [parsed[0].header, *(r for chunk in parsed for r in chunk.rows)]
    )


@pytest.mark.parametrize(
    ("value", "subject"),
    [
        (b"  Daily\r\n Feed ", "Daily Feed "),
        (b"\r\n\tDaily", "Daily"),
        (b"=?utf-8?b?RGFpbHkgRmVlZA==?=", "Daily Feed"),
        (
            b"Re: =?ISO-8859-1?Q?Relev=E9_?=\r\n =?utf-8?B?ZGVz?=  x",
            "Re: Relevé des  x",
        ),
        (b"=?utf-8?q?=C3?= =?utf-8?q?=A9?=", "é"),
        (b"=?no-such-charset?q?=C3=A9?=", "é"),
        (b"=?utf-8*en?b?YQ?=", "a"),
        (b"caf\xc3\xa9 \xff", "café \ufffd"),
        (b"=?broken", "=?broken"),
        (b"", ""),
    ],
)
def test_decodes_subject(value, subject):
    raw = b"SUBJECT:" + value + b"\r\nSubject: second\r\n\r\nFrom: body@not.header"
    assert subject_and_sender(raw) == (subject, None)


@pytest.mark.parametrize(
    "value",
    [
        "A@b.example",
        '"Desk, c@d" <a@B.example>, e@f',
        "a@b.example (Desk)",
        "Desk, The <a@b.example>",
    ],
)
def test_extracts_sender_address(value):
    assert subject_and_sender(f"From: {value}\n".encode()) == (None, "a@b.example")


@pytest.mark.parametrize("encoding", ["base64", "quoted-printable", "8bit"])
def test_attachment_bytes_round_trip(encoding):
    content = b"a,b \r\n\xff=\n\n"
    raw = mail.mime_message(
        "s", mail.forwarded_part(mail.mime_part("é.csv", content, encoding=encoding))
    )
    assert extract_leaf_parts(raw) == [
        ("é.csv", 'attachment; filename="é.csv"', content)
    ]


def test_extracts_filenames():
    raw = mail.mime_message(
        "s",
        b"Content-Disposition: attachment;\r\n filename*=utf-8''r%C3%A8gle.csv\r\n\r\nx",
        b'Content-Type: text/csv; name="typed.csv"\r\nContent-Disposition: attachment\r\n\r\nx',
        b"\r\nx",
    )
    assert [name for name, *_ in extract_leaf_parts(raw)] == [
        "règle.csv",
        "typed.csv",
        None,
    ]


def test_filenames_are_not_trimmed():
    raw = mail.mime_message(
        "s", mail.mime_part("a.csv ", b"a"), mail.mime_part("<a.csv>", b"a")
    )
    assert [name for name, *_ in extract_leaf_parts(raw)] == ["a.csv ", "<a.csv>"]


def test_deep_nesting_does_not_raise():
    assert subject_and_sender(b"From: " + b"(" * 5000) == (None, "")
    assert (
        len(extract_leaf_parts(b"Content-Type: message/rfc822\r\n\r\n" * 5000 + b"x"))
        == 1
    )


@deterministic_settings
@given(st.data())
def test_corrupt_input_does_not_raise(data):
    def corrupt(content):
        start = data.draw(st.integers(0, len(content)))
        end = start + data.draw(st.integers(0, 8))
        return content[:start] + data.draw(st.binary(max_size=8)) + content[end:]

    table = [["a", "b"], ["1", "2"]]
    raw = corrupt(
        mail.mime_message(
            "=?utf-8?b?YQ==?=", mail.forwarded_part(mail.mime_part("a.csv", b"a,b"))
        )
    )
    subject_and_sender(raw)
    extract_leaf_parts(raw)
    parse_records(corrupt(mail.csv_file(*table)), "csv")
    parse_records(corrupt(mail.xlsx_file(*table)), "xlsx")
    parse_records(corrupt(mail.xlsb_file(*table)), "xlsb")


@deterministic_settings
@given(st.lists(st.lists(st.text(), min_size=2, max_size=2), max_size=5))
def test_csv_round_trip(rows):
    assert parse_records(mail.csv_file(["a", "b"], *rows), "csv") == [["a", "b"], *rows]


def test_csv_edge_cases():
    content = b'\xef\xbb\xbf\r\na,b\n\n007\n x ,"c:\\"\r\n"q"r,5"\n""'
    assert parse_records(content, "csv") == [
        ["a", "b"],
        ["007"],
        [" x ", "c:\\"],
        ["qr", '5"'],
        [""],
    ]


@pytest.mark.parametrize(
    "content", [b"a\n\xff", b"\r\n\n", b"\xef\xbb\xbf", b'a\n"x\ny\n', b"a\n1,"]
)
def test_rejects_malformed_csv(content):
    assert parse_records(content, "csv") is None


@pytest.mark.parametrize("header", ["X,X,X", "X,X,X.1", ",a,,NA", "a,A,a "])
def test_header_names_match_pandas(header):
    assert parse_records(header.encode(), "csv") == [
        list(pd.read_csv(io.StringIO(header)).columns)
    ]


def test_large_file_is_chunked_and_rejected_entirely_on_error(monkeypatch):
    monkeypatch.setattr(chunks, "CHUNK_ROWS", 10)
    monkeypatch.setattr(chunks, "HELD_CHUNKS", 2)
    table = [["n"], *([str(n)] for n in range(50))]
    content = mail.csv_file(*table)
    parsed = chunks.read_chunks(content, "csv", 0)
    assert [chunk.first_row for chunk in parsed] == [0, 10, 20, 30, 40]
    assert parse_records(content, "csv") == table
    assert parse_records(content + b"too,long", "csv") is None


def test_zip_archives():
    nested_zip = mail.zip_file({"hidden.csv": "h\n1"})
    members = {
        "z.csv": "a\n1",
        "c.xlsx": "x",
        "in.zip": nested_zip,
        "d.csv/": "",
        "dir/B.CSV": "b",
    }
    parsed = chunks.read_chunks(mail.zip_file(members), "zip", 0)
    assert [chunk[1:4] for chunk in parsed] == [
        (0, "z.csv", ["a"]),
        (1, "dir/B.CSV", ["b"]),
    ]
    assert list(chunks.read_chunks(mail.zip_file({"a.txt": "x"}), "zip", 0)) == [
        chunks.Chunk()
    ]
    assert parse_records(mail.zip_file({**members, "empty.csv": ""}), "zip") is None
    assert parse_records(mail.zip_file(members)[:-30], "zip") is None
    assert (
        parse_records(mail.zip_file(members, zipfile.ZIP_STORED)[:-30], "zip") is None
    )


@pytest.mark.parametrize(
    ("cell", "text"),
    [
        ('<c t="s"><v>0</v></c>', " rich text"),
        ("<c><v>500.0</v></c>", "500"),
        ("<c><v>-0</v></c>", "0"),
        ("<c><v>1.0000000000000001E-7</v></c>", "0.00000010000000000000001"),
        ("<c><v>0.30000000000000004</v></c>", "0.30000000000000004"),
        ("<c><v>1E+20</v></c>", "100000000000000000000"),
        ('<c s="1"><v>45323</v></c>', "2024-02-01 00:00:00"),
        ('<c s="2"><v>45323.999999</v></c>', "2024-02-02 00:00:00"),
        ('<c s="3"><v>2.5</v></c>', "2.5"),
        ('<c s="1"><v>1e9</v></c>', "1000000000"),
        ('<c t="d"><v>2024-02-01T10:15:00</v></c>', "2024-02-01 10:15:00"),
        ('<c t="b"><v>0</v></c>', "False"),
        ('<c t="str"><f>A1</f><v>stored</v></c>', "stored"),
        ('<c t="e"><v>#DIV/0!</v></c>', None),
    ],
)
def test_xlsx_cells(cell, text):
    shared_strings = (
        "<si><r><t> rich</t></r><r><t> text</t></r><rPh><t>reading aid</t></rPh></si>"
    )
    workbook = mail.xlsx_from_xml(
        f"<row><c><v>1</v></c></row><row>{cell}</row>", shared_strings
    )
    assert parse_records(workbook, "xlsx") == [["1"], [text]]


def test_xlsx_sheet_dimensions():
    workbook = mail.xlsx_from_xml(
        '<row r="1"><c r="A1"><v>9</v></c></row><row r="2"><c r="B2"><v>1</v></c></row>'
        '<row r="4"><c r="C4"><v>2</v></c><c r="AA4" s="1"/></row><row r="9"><c r="A9"/></row>'
    )
    assert parse_records(workbook, "xlsx", banner_rows=1) == [
        ["Unnamed: 0", "1", "Unnamed: 2"],
        [],
        [None, None, "2"],
    ]
    assert parse_records(mail.xlsx_from_xml(""), "xlsx") == [[]]
    assert (
        parse_records(
            mail.xlsx_from_xml('<row><c r="ZZZZZZZ1"><v>1</v></c></row>'), "xlsx"
        )
        is None
    )


@pytest.mark.parametrize("held_cells", [1, 4, 5, 100])
@pytest.mark.parametrize("stored_order", [(1, 2, 5), (5, 1, 2)])
def test_buffered_and_streamed_sheet_reads_match(monkeypatch, held_cells, stored_order):
    monkeypatch.setattr(chunks, "HELD_CELLS", held_cells)
    columns = {1: "A", 2: "AB", 5: "C"}
    rows = (
        f'<row r="{n}">'
        + "".join(f'<c r="{col}{n}"><v>{n}</v></c>' for col in columns[n])
        + "</row>"
        for n in stored_order
    )
    workbook = mail.xlsx_from_xml("".join(rows))
    trailing_rows = [[], [], [None, None, "5"]]
    assert parse_records(workbook, "xlsx") == [
        ["1", "Unnamed: 1", "Unnamed: 2"],
        ["2", "2"],
        *trailing_rows,
    ]
    assert parse_records(workbook, "xlsx", banner_rows=1) == [
        ["2", "2.1", "Unnamed: 2"],
        *trailing_rows,
    ]
    assert parse_records(workbook, "xlsx", banner_rows=2)[1:] == trailing_rows[1:]


def test_xlsx_1904_date_system():
    workbook = mail.xlsx_from_xml(
        '<row><c s="1"><v>0</v></c></row>', "", '<workbookPr date1904="1"/>'
    )
    assert parse_records(workbook, "xlsx") == [["1904-01-01 00:00:00"]]


def test_xlsb_cells():
    cases = [
        ((7, struct.pack("<I", 0)), "shared 😀" * 20),
        ((2, struct.pack("<i", -7 << 2 | 2)), "-7"),
        ((2, struct.pack("<i", 1234 << 2 | 3)), "12.34"),
        ((2, struct.pack("<d", -1.5)[4:]), "-1.5"),
        ((5, struct.pack("<d", 45323.1)), "45323.1"),
        ((9, struct.pack("<d", 3.0) + b"formula"), "3"),
        ((1, b""), None),
        ((3, b"\x07"), None),
        ((4, b"\x01"), "True"),
        ((62, b"\x00" + mail.encode_wide_string("rich")), "rich"),
    ]
    workbook = mail.xlsb_from_cells(
        [[], [cell for cell, _ in cases]], ["shared 😀" * 20]
    )
    assert parse_records(workbook, "xlsb")[1] == [text for _, text in cases]


def test_serial_dates_are_converted_only_in_xlsb_date_columns():
    table = [
        ["InstrDt", "Other"],
        ["45323.5", "45323"],
        ["60", "1"],
        ["0", "1"],
        ["NA", "1"],
    ]
    assert [
        row[0] for row in parse_records(mail.xlsb_file(*table), "xlsb", banner_rows=1)
    ] == [
        "InstrDt",
        "2024-02-01 12:00:00",
        "1900-02-28 00:00:00",
        "1899-12-30 00:00:00",
        "NA",
    ]
    assert parse_records(mail.csv_file(*table), "csv") == table
    assert parse_records(mail.xlsb_file(*table, ["soon", "1"]), "xlsb") is None
