"""Parse an attachment's bytes into chunks of records for further processing in Spark."""

from __future__ import annotations

import csv
import io
import marshal
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from itertools import count, groupby, islice
from operator import itemgetter
from typing import BinaryIO, NamedTuple
from zipfile import BadZipFile, ZipFile

from crossfoot.sources.formats.workbooks import (
    Cell,
    format_serial_date,
    xlsb_cells,
    xlsx_cells,
)

# Keep chunks small, because Spark's readers and caches hold thousands of them at a time.
CHUNK_ROWS = 100
# Max chunks to buffer. Larger attachments are read twice: once to validate and once to emit.
HELD_CHUNKS = 2_000
# Max cells to buffer. Larger sheets are read twice: once for the width and once for the rows.
HELD_CELLS = 500_000
# Max sheet dimensions in both workbook formats. An out-of-range address indicates corruption.
SHEET_ROWS, SHEET_COLUMNS = 1_048_576, 16_384
# File format assigned to a message that could not be parsed and may still contain attachments.
WHOLE_MESSAGE = "eml"

# Cell values that senders use to represent null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
    "None",
)
# Columns that hold Excel serial dates in XLSB workbooks.
SERIAL_DATE_COLUMNS = ("InstrDt", "Transaction Date", "Settlement Date")

Record = list[str | None]


class Chunk(NamedTuple):
    """Consecutive data rows of one table. Rows may be shorter than the header."""

    error: str | None = None
    member_idx: int | None = None
    member_name: str | None = None
    header: list[str] | None = None
    first_row: int | None = None
    row_count: int = 0
    rows: list[Record] | None = None


def read_chunks(
    content: bytes, file_format: str, banner_rows: int, with_rows: bool = True
) -> Iterable[Chunk]:
    """Parse an attachment into chunks, or return a single ``error`` chunk if any part fails.

    Every table yields a chunk with ``first_row`` 0, and an archive with no tables yields one empty
    chunk. If ``with_rows`` is false, rows are omitted but still validated and counted.
    """

    def parse_chunks() -> Iterator[Chunk]:
        for chunk in _iter_chunks(content, file_format, banner_rows):
            yield chunk if with_rows else chunk._replace(rows=None)

    try:
        chunks = parse_chunks()
        # Serialized chunks use far less memory than their many short string objects.
        buffer = [marshal.dumps(tuple(chunk)) for chunk in islice(chunks, HELD_CHUNKS)]
        has_more = deque(chunks, maxlen=1)
    except MemoryError:
        raise
    except Exception as exc:
        # Decompressors and parsers can raise almost any exception on corrupt input.
        return [Chunk(error=f"{type(exc).__name__}: {exc}")]
    if has_more:
        return parse_chunks()
    return (
        (Chunk(*marshal.loads(serialized)) for serialized in buffer)
        if buffer
        else [Chunk()]
    )


def _iter_chunks(content: bytes, file_format: str, banner_rows: int) -> Iterator[Chunk]:
    for member_idx, (member_name, records) in enumerate(
        _iter_tables(content, file_format, banner_rows)
    ):
        header = column_names(next(records, []))
        for first_row in count(0, CHUNK_ROWS):
            rows = list(islice(records, CHUNK_ROWS))
            if first_row and not rows:
                break
            if max(map(len, rows), default=0) > len(header):
                raise ValueError("a row has more cells than the header")
            if file_format == "xlsb":
                _convert_serials(header, rows)
            yield Chunk(
                None, member_idx, member_name, header, first_row, len(rows), rows
            )


def _iter_tables(
    content: bytes, file_format: str, banner_rows: int
) -> Iterator[tuple[str | None, Iterator[Record]]]:
    if file_format == "csv":
        yield None, _iter_csv_records(io.BytesIO(content))
    elif file_format == "xlsx":
        yield None, _iter_sheet_records(xlsx_cells, content, header_row=banner_rows)
    elif file_format == "xlsb":
        yield None, _iter_sheet_records(xlsb_cells, content)
    elif file_format == WHOLE_MESSAGE:
        raise ValueError(
            "the message is nested too deeply, or its boundaries cannot be read"
        )
    else:
        archive = ZipFile(io.BytesIO(content))
        members = archive.infolist()
        # ZIPs are read from the end, so a truncated one may resolve to a nested ZIP's directory.
        if content.startswith(b"PK\x03\x04") and all(
            member.header_offset for member in members
        ):
            raise BadZipFile("the archive is cut off")
        for member in members:
            if member.filename.lower().endswith(".csv"):
                yield member.filename, _iter_csv_records(archive.open(member))


def _iter_csv_records(stream: BinaryIO) -> Iterator[Record]:
    csv.field_size_limit(2**31 - 1)
    reached_eof = has_header = False

    def iter_lines() -> Iterator[str]:
        nonlocal reached_eof
        yield from io.TextIOWrapper(stream, encoding="utf-8-sig", newline="")
        reached_eof = True

    for record in filter(None, csv.reader(iter_lines())):
        # The reader only reaches EOF before returning a record if a quoted field is still open.
        if reached_eof:
            raise ValueError("a quote is never closed")
        has_header = True
        yield record
    if not has_header:
        raise ValueError("there is no header")


def _iter_sheet_records(
    read_cells: Callable[[bytes], Iterable[Cell]], content: bytes, header_row: int = 0
) -> Iterator[Record]:
    """Yield rows from the header to the last used row, padding the header to the widest row."""
    buffer = []
    last_row = 0
    max_column = -1
    is_sorted = True
    for cell in _iter_used_cells(read_cells(content)):
        is_sorted &= cell[0] >= last_row
        last_row = cell[0]
        max_column = max(max_column, cell[1])
        if len(buffer) < HELD_CELLS:
            buffer.append(cell)
    cells = (
        buffer if len(buffer) < HELD_CELLS else _iter_used_cells(read_cells(content))
    )
    # Both formats require ascending rows. Only out-of-order sheets must be fully loaded to sort.
    cells = cells if is_sorted else sorted(cells, key=itemgetter(0))

    next_row = header_row
    for used_row, row_cells in groupby(cells, itemgetter(0)):
        text_by_column = {column_idx: text for _, column_idx, text in row_cells}
        for row_idx in range(next_row, used_row + 1):
            row = text_by_column if row_idx == used_row else {}
            end_column = max_column if row_idx == header_row else max(row, default=-1)
            yield list(map(row.get, range(end_column + 1)))
        next_row = max(next_row, used_row + 1)


def _iter_used_cells(cells: Iterable[Cell]) -> Iterator[Cell]:
    for row_idx, column_idx, text in cells:
        if not (0 <= row_idx < SHEET_ROWS and 0 <= column_idx < SHEET_COLUMNS):
            raise ValueError("a cell lies outside the sheet")
        if text != "":
            yield row_idx, column_idx, text


def _convert_serials(header: list[str], rows: list[Record]) -> None:
    for column_idx, name in enumerate(header):
        if name in SERIAL_DATE_COLUMNS:
            for row in rows:
                if (
                    column_idx < len(row)
                    and (row[column_idx] or "") not in NULL_MARKERS
                ):
                    row[column_idx] = format_serial_date(float(row[column_idx]))


def column_names(header: Record) -> list[str]:
    """Return unique column names, e.g. ``Unnamed: 3`` if empty and ``X.1``, ``X.2`` if repeated."""
    base_names = [
        name or f"Unnamed: {position}" for position, name in enumerate(header)
    ]
    reserved = set(base_names)
    suffixes = {}
    names = []
    for name in base_names:
        unique = name
        if name in suffixes:
            unique = next(
                f"{name}.{n}" for n in suffixes[name] if f"{name}.{n}" not in reserved
            )
        suffixes.setdefault(name, count(1))
        names.append(unique)
    return names
