"""Read the cells of a workbook's first sheet as strings (ECMA-376 for XLSX, MS-XLSB for XLSB)."""

from __future__ import annotations

import datetime as dt
import io
import math
import posixpath
import re
import struct
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from zipfile import ZipFile

# Row index, column index (both zero-based) and text.
Cell = tuple[int, int, str | None]

_EPOCH = dt.datetime(1899, 12, 30)
_DAYS_TO_1904 = 1462
# IDs of the built-in date and time number formats.
_DATE_FORMAT_IDS = {*range(14, 23), *range(45, 48)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')

# XLSB record types. Pairs hold the types for a literal value and a cached formula result.
_ROW = 0
_PACKED_NUMBER = 2
_SHARED_TEXT = 7
_SHARED_ITEM = 19
_RICH_TEXT = 62
_SHEET = 156
_ERROR = (3, 11)
_BOOLEAN = (4, 10)
_NUMBER = (5, 9)
_TEXT = (6, 8)


def format_serial_date(days: float) -> str:
    """A spreadsheet day serial as ``2024-02-01 12:00:00``, to the nearest second."""
    return (_EPOCH + dt.timedelta(seconds=math.floor(days * 86_400 + 0.5))).isoformat(
        " "
    )


def _format_number(number: float) -> str:
    return format(Decimal(repr(number + 0.0)), "f").removesuffix(".0")


def _read_relationships(archive: ZipFile, part: str) -> dict[str, str]:
    """Return a part's relationship target paths, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    targets = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join("/", folder, rel.get("Target")))[1:]
        targets[rel.get("Id")] = targets[posixpath.basename(rel.get("Type"))] = path
    return targets


def _iter_elements(
    archive: ZipFile, part: str | None, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream ``tag`` elements from an optional XML part, clearing each after use to save memory."""
    if part:
        for _, element in ElementTree.iterparse(archive.open(part)):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _join_text_runs(item: ElementTree.Element) -> str:
    return "".join(
        run.text or "" for run in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )


def _read_date_styles(archive: ZipFile, part: str | None) -> set[int]:
    if not part:
        return set()
    styles = ElementTree.fromstring(archive.read(part))
    is_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for num_fmt in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _FORMAT_LITERALS.sub("", num_fmt.get("formatCode", ""))
        is_date[int(num_fmt.get("numFmtId"))] = bool(
            re.search("[dmyhs]", code, re.IGNORECASE)
        )
    format_ids = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        style_idx
        for style_idx, format_id in enumerate(format_ids)
        if is_date.get(format_id)
    }


def _parse_column_index(address: str) -> int:
    letters = reversed(address.rstrip("0123456789").upper())
    return (
        sum((ord(letter) - 64) * 26**power for power, letter in enumerate(letters)) - 1
    )


def xlsx_cells(content: bytes) -> Iterator[Cell]:
    """Yield XLSX cells. Date-formatted numbers become timestamp strings and errors become None."""
    archive = ZipFile(io.BytesIO(content))
    main_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, main_part)
    workbook = ElementTree.fromstring(archive.read(main_part))
    sheet = workbook.find("{*}sheets/{*}sheet")
    sheet_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    shared_strings = [
        _join_text_runs(item)
        for item in _iter_elements(archive, parts.get("sharedStrings"), "si")
    ]
    date_styles = _read_date_styles(archive, parts.get("styles"))
    uses_1904 = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )

    def format_cell(cell: ElementTree.Element) -> str | None:
        cell_type = cell.get("t", "n")
        raw_value = cell.findtext(cell.tag[:-1] + "v", "")
        if cell_type == "inlineStr":
            return "".join(map(_join_text_runs, cell.iterfind("{*}is")))
        if cell_type == "str" or not raw_value:
            return raw_value
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            return dt.datetime.fromisoformat(raw_value).strftime("%Y-%m-%d %H:%M:%S")
        if cell_type == "e":
            return None
        if int(cell.get("s", 0)) not in date_styles:
            return _format_number(float(raw_value))
        try:
            return format_serial_date(float(raw_value) + uses_1904 * _DAYS_TO_1904)
        except OverflowError:
            return _format_number(float(raw_value))

    row_idx = -1
    for row in _iter_elements(archive, parts[sheet_id], "row"):
        row_idx = int(row.get("r", row_idx + 2)) - 1
        column_idx = -1
        for cell in row.iterfind("{*}c"):
            column_idx = (
                _parse_column_index(cell.get("r")) if cell.get("r") else column_idx + 1
            )
            yield row_idx, column_idx, format_cell(cell)


def _iter_binary_records(
    archive: ZipFile, part: str | None
) -> Iterator[tuple[int, bytes]]:
    """Yield the type and body of each record in an optional binary part."""
    data = archive.read(part) if part else b""
    offset = 0
    while offset < len(data):
        record_type, offset = _read_varint(data, offset)
        size, offset = _read_varint(data, offset)
        if offset + size > len(data):
            raise ValueError(f"{part} is cut off")
        yield record_type, data[offset : offset + size]
        offset += size


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    if data[offset] < 0x80:
        return data[offset], offset + 1
    high_bits, end = _read_varint(data, offset + 1)
    return high_bits << 7 | data[offset] & 0x7F, end


def _read_wide_string(body: bytes, offset: int) -> str:
    (length,) = struct.unpack_from("<I", body, offset)
    return body[offset + 4 : offset + 4 + 2 * length].decode("utf-16-le", "replace")


def _decode_rk_number(bits: int) -> float:
    """Decode an RK number: 30 bits of an integer or a double, plus a divide-by-100 flag."""
    value = (
        bits >> 2
        if bits & 2
        else struct.unpack("<d", struct.pack("<ii", 0, bits & ~3))[0]
    )
    return value / 100 if bits & 1 else value


def xlsb_cells(content: bytes) -> Iterator[Cell]:
    """Yield XLSB cells. Number formats are ignored and errors become None."""
    archive = ZipFile(io.BytesIO(content))
    main_part = _read_relationships(archive, "")["officeDocument"]
    parts = _read_relationships(archive, main_part)
    sheet_ids = [
        _read_wide_string(body, 8)
        for record_type, body in _iter_binary_records(archive, main_part)
        if record_type == _SHEET
    ]
    string_records = _iter_binary_records(archive, parts.get("sharedStrings"))
    shared_strings = [
        _read_wide_string(body, 1)
        for record_type, body in string_records
        if record_type == _SHARED_ITEM
    ]

    row_idx = 0
    for record_type, body in _iter_binary_records(archive, parts[sheet_ids[0]]):
        # Row records start with the row index. Cell records hold column index, style, then value.
        index = int.from_bytes(body[:4], "little")
        value = body[8:]
        if record_type == _ROW:
            row_idx = index
        elif record_type == _SHARED_TEXT:
            yield row_idx, index, shared_strings[struct.unpack_from("<I", value)[0]]
        elif record_type == _PACKED_NUMBER:
            yield row_idx, index, _format_number(
                _decode_rk_number(*struct.unpack_from("<i", value))
            )
        elif record_type in _NUMBER:
            yield row_idx, index, _format_number(*struct.unpack_from("<d", value))
        elif record_type in _BOOLEAN:
            yield row_idx, index, str(bool(value[0]))
        elif record_type in _TEXT or record_type == _RICH_TEXT:
            yield row_idx, index, _read_wide_string(
                value, int(record_type == _RICH_TEXT)
            )
        elif record_type in _ERROR:
            yield row_idx, index, None
