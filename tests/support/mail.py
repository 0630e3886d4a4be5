"""Email and attachment builders for tests. All senders, subjects and contents are synthetic."""

import base64
import binascii
import csv
import datetime as dt
import io
import random
import struct
import zipfile
from dataclasses import dataclass
from xml.sax.saxutils import escape

SETTLEMENT_SUBJECT = "Custom Settlement Recon Report"
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def search(search_id, subject, path="inbound"):
    return {
        "search_id": search_id,
        "subject_to_search": subject,
        "output_path": path,
        "output_file_name": f"{search_id}.csv",
    }


_SEARCH_SUBJECTS = [
    SETTLEMENT_SUBJECT,
    f"{SETTLEMENT_SUBJECT} - North",
    "SFL Claims",
    "Claims",
    "Fees (100%_net)",
    "Relevé",
]
_SEARCH_SUBJECTS += ["DIGEST", "Notice", "Never sent", "Archives"]
SEARCHES = [
    search(search_id, subject)
    for search_id, subject in enumerate(_SEARCH_SUBJECTS, start=1)
]


def csv_file(*records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    return buffer.getvalue().encode()


def zip_file(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members.items():
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def _build_workbook_package(suffix, workbook, sheet, **extra_parts):
    """Build a workbook archive whose first sheet is stored in the sheet2 part."""

    def build_relationships(*targets):
        elements = "".join(
            f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}.{suffix}"/>'
            for n, (rel_type, target) in enumerate(targets, start=1)
        )
        return f"<Relationships>{elements}</Relationships>"

    sheets = ("worksheet", "worksheets/sheet1"), ("worksheet", "/xl/worksheets/sheet2")
    return zip_file(
        {
            "_rels/.rels": build_relationships(("officeDocument", "xl/workbook")),
            f"xl/_rels/workbook.{suffix}.rels": build_relationships(
                *sheets, *((name, name) for name in extra_parts)
            ),
            f"xl/workbook.{suffix}": workbook,
            f"xl/worksheets/sheet1.{suffix}": b"",
            f"xl/worksheets/sheet2.{suffix}": sheet,
            **{f"xl/{name}.{suffix}": content for name, content in extra_parts.items()},
        }
    )


def xlsx_from_xml(rows, shared_strings="", properties=""):
    """Build an XLSX file from XML fragments.

    Style 1 is a built-in date format, style 2 is a custom date format, and style 3 is a
    number format that only resembles a date format.
    """
    sheets = '<sheet name="Data" r:id="rId2"/><sheet name="About" r:id="rId1"/>'
    formats = (
        '<numFmt numFmtId="164" formatCode="yyyy\\-mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/>'
    )
    styles = "".join(f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 164, 165))
    return _build_workbook_package(
        "xml",
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">{properties}<sheets>{sheets}</sheets>'
        "</workbook>",
        f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{rows}</sheetData></worksheet>',
        sharedStrings=f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings}</sst>',
        styles=f'<styleSheet xmlns="{_SPREADSHEET_NS}"><numFmts>{formats}</numFmts>'
        f"<cellXfs>{styles}</cellXfs></styleSheet>",
    )


def xlsx_file(*records):
    def build_cell(text):
        return f'<c t="inlineStr"><is><t>{escape(text, {"\r": "&#13;"})}</t></is></c>'

    return xlsx_from_xml(
        "".join(f"<row>{''.join(map(build_cell, record))}</row>" for record in records)
    )


def xlsb_record(record_type, body=b""):
    def encode_varint(number):
        high, low = divmod(number, 128)
        return bytes([low | 128]) + encode_varint(high) if high else bytes([low])

    return encode_varint(record_type) + encode_varint(len(body)) + body


def encode_wide_string(text):
    encoded = text.encode("utf-16-le")
    return struct.pack("<I", len(encoded) // 2) + encoded


def xlsb_from_cells(rows, shared_strings=()):
    """Build an XLSB file from rows of (record type, value bytes) cells."""
    sheet = b"".join(
        xlsb_record(0, struct.pack("<I", row_index))
        + b"".join(
            xlsb_record(record_type, struct.pack("<II", n, 0) + v)
            for n, (record_type, v) in enumerate(cells)
        )
        for row_index, cells in enumerate(rows)
    )
    sheets = (
        xlsb_record(
            156, bytes(8) + encode_wide_string(rel_id) + encode_wide_string("Sheet")
        )
        for rel_id in ("rId2", "rId1")
    )
    string_records = b"".join(
        xlsb_record(19, b"\0" + encode_wide_string(text)) for text in shared_strings
    )
    return _build_workbook_package(
        "bin", b"".join(sheets), sheet, sharedStrings=string_records
    )


def xlsb_file(*records):
    return xlsb_from_cells(
        [[(6, encode_wide_string(text)) for text in record] for record in records]
    )


def mime_part(filename, content, disposition="attachment", encoding="base64"):
    encoded = {
        "base64": base64.encodebytes(content),
        "quoted-printable": binascii.b2a_qp(content, istext=False),
        "8bit": content,
    }[encoding]
    filename_param = f'; filename="{filename}"' if filename else ""
    headers = f"Content-Disposition: {disposition}{filename_param}\r\nContent-Transfer-Encoding: {encoding}"
    return f"{headers}\r\n\r\n".encode() + encoded


def mime_message(subject, *parts, sender="desk@north.example", boundary="outer"):
    headers = "".join(
        f"{k}: {v}\r\n" for k, v in (("From", sender), ("Subject", subject)) if v
    )
    headers += f'Content-Type: multipart/mixed; boundary="{boundary}"\r\n\r\n'
    parts = parts or [b"\r\nNothing today."]
    body = b"".join(f"--{boundary}\r\n".encode() + part + b"\r\n" for part in parts)
    return headers.encode() + body + f"--{boundary}--\r\n".encode()


def forwarded_part(*parts):
    inner_message = mime_message(
        "inner subject", *parts, sender="inner@else.example", boundary="inner"
    )
    return b"Content-Type: message/rfc822\r\n\r\n" + inner_message


def message_row(message_seq, raw_message, received_at=dt.datetime(2024, 2, 1)):
    return {
        "message_seq": message_seq,
        "received_at": received_at,
        "raw_message": raw_message,
    }


@dataclass
class MockAttachment:
    """An attachment and the expected records of each table. `tables` is None for a corrupt file."""

    file_format: str
    content: bytes
    tables: list[list[list[str]]] | None


@dataclass
class MockEmail:
    number: int
    received_at: dt.datetime
    subject: str | None
    sender: str | None
    files: list[MockAttachment]

    def row(self):
        encodings = ("base64", "quoted-printable")
        parts = [
            mime_part(
                f"data.{attachment.file_format}",
                attachment.content,
                encoding=encodings[n % 2],
            )
            for n, attachment in enumerate(self.files)
        ]
        parts = [forwarded_part(*parts)] if self.number % 4 == 0 else parts
        raw_message = mime_message(self.subject, *parts, sender=self.sender)
        return message_row(self.number, raw_message, self.received_at)


def generate_edge_case_mailbox(seed, size=90):
    """Generate emails with known contents, covering schema drift and duplicate or corrupt files."""
    rng = random.Random(seed)
    column_values = {
        "Transaction ID": [f"{n:04}" for n in range(40)]
        + ["0007"] * 20
        + ["NA", "000"],
        "Amount": ["10", "20.00", "30", "1,200.50", "", "#N/A"],
        "AMOUNT": ["1"],
        "Reference": ["R1", "R2", "null"],
        "Outlet ": ["01"],
        "Narration": [
            " padded ",
            'say "hi", ok',
            "two\r\nlines",
            "c:\\new\\",
            "ईंधन 😀",
            "",
            "#1",
        ],
    }

    def make_table():
        header = (
            rng.sample(list(column_values), rng.randint(3, 6))
            if rng.random() < 0.6
            else list(column_values)
        )
        rows = [
            [rng.choice(column_values[name]) for name in header]
            for _ in range(rng.randrange(6))
        ]
        return [header, *(row for row in rows if any(row))]

    def make_attachment(subject):
        file_format = (
            "zip"
            if subject == "Archives"
            else rng.choice(["csv", "zip", "xlsx", "xlsb"])
        )
        if (
            subject in ("Archives", f"{SETTLEMENT_SUBJECT} - South")
            and rng.random() < 0.8
        ):
            return MockAttachment(file_format, b"\xff damaged on purpose", None)
        if file_format == "zip":
            tables = [make_table() for _ in range(rng.randrange(3))]
            members = {
                f"in/{n}.CSV": csv_file(*table) for n, table in enumerate(tables)
            }
            return MockAttachment(
                file_format, zip_file({"readme.txt": "", **members}), tables
            )
        if subject == "SFL Claims":
            table = make_table()
            table.insert(0, [f"Title {n}" for n in range(len(table[0]))])
            return MockAttachment("xlsx", xlsx_file(*table), [table])
        table = make_table()
        serialize = {"csv": csv_file, "xlsx": xlsx_file, "xlsb": xlsb_file}[file_format]
        return MockAttachment(file_format, serialize(*table), [table])

    subjects = [f"{SETTLEMENT_SUBJECT} - North"] * 4 + [
        f"{SETTLEMENT_SUBJECT} - South",
        SETTLEMENT_SUBJECT.lower(),
        None,
    ]
    subjects += [
        "SFL Claims",
        "Fees (100%_net)",
        "Fees (100 x net)",
        "Relevé",
        "RELEVÉ",
        "Digest",
    ]
    duplicate_attachment = make_attachment(None)
    emails = []
    for message_seq in sorted(rng.sample(range(1000), size)):
        subject = rng.choice([*subjects, "Notice", "Archives"])
        attachments = (
            []
            if subject == "Notice"
            else [make_attachment(subject) for _ in range(rng.randint(1, 3))]
        )
        attachments += [duplicate_attachment] * (
            subject != "Notice" and rng.random() < 0.4
        )
        received_at = dt.datetime(2024, 2, 1) + dt.timedelta(
            hours=rng.randrange(24 * 12)
        )
        sender = rng.choice(["desk@north.example"] * 3 + ["desk@south.example", None])
        emails.append(MockEmail(message_seq, received_at, subject, sender, attachments))
    return emails
