"""Parse attachments into tables whose schemas are unknown until read time.

``decode`` converts attachments to *chunks*: a table's header plus a bounded batch of its rows.
Chunks share one schema across all files, from which the other functions derive cells, aligned rows
or a file audit without leaving the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from crossfoot.functions.text import to_sql_literals
from crossfoot.operators.columns import quoted
from crossfoot.sizing import batch_by_weight
from crossfoot.sources.formats.chunks import NULL_MARKERS, Chunk, read_chunks
from crossfoot.sources.mailbox import ATTACHMENT_KEY

_BATCH_CELLS = 20_000
_CHUNK = pa.struct(
    {
        "error": pa.string(),
        "member_idx": pa.int32(),
        "member_name": pa.string(),
        "header": pa.list_(pa.string()),
        "first_row": pa.int64(),
        "row_count": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)


def decode(
    attachments: DataFrame, banner_rows: Column | int = 0, include_rows: bool = True
) -> DataFrame:
    """Decode ``content`` by ``file_format`` into chunks that keep the attachment's other columns.

    ``banner_rows`` is the number of rows above an XLSX sheet's header. An unreadable file yields
    one chunk with an ``error``. Set ``include_rows`` to False to return only headers and counts.
    """

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            metadata = batch.drop_columns(["content", "_banner_rows"])
            files = zip(
                batch["content"],
                batch["file_format"],
                batch["_banner_rows"],
                strict=True,
            )
            indexed_chunks = (
                (file_idx, chunk)
                for file_idx, file in enumerate(files)
                for chunk in read_chunks(
                    *(value.as_py() for value in file), include_rows
                )
            )
            for chunk_batch in batch_by_weight(
                indexed_chunks, lambda pair: _cell_count(pair[1]), _BATCH_CELLS
            ):
                file_indices, chunks = map(list, zip(*chunk_batch, strict=True))
                yield _to_record_batch(metadata.take(file_indices), chunks)

    schema = StructType([*attachments.drop("content").schema, *from_arrow_type(_CHUNK)])
    return attachments.withColumn("_banner_rows", lit(banner_rows)).mapInArrow(
        decode_batches, schema
    )


def _cell_count(chunk: Chunk) -> int:
    return len(chunk.header or ()) * (1 + len(chunk.rows or ()))


def _to_record_batch(metadata: pa.RecordBatch, chunks: list[Chunk]) -> pa.RecordBatch:
    columns = [*metadata.columns, *pa.array(chunks, _CHUNK).flatten()]
    return pa.record_batch(columns, names=[*metadata.schema.names, *Chunk._fields])


def get_table_headers(chunks: DataFrame) -> DataFrame:
    """Return the first chunk of each readable table, including header-only tables."""
    return chunks.where("first_row = 0")


def _explode_records(chunks: DataFrame) -> DataFrame:
    return (
        chunks.selectExpr("*", "posexplode(rows) AS (_offset, _record)")
        .withColumn("row_idx", expr("first_row + _offset"))
        .drop("rows", "_offset")
    )


def _cell_sql(position: str, null_markers: Sequence[str]) -> str:
    """Return SQL for a cell of ``_record``: null if out of bounds, empty or a null marker."""
    value_sql = f"get(_record, {position})"
    return f"IF({value_sql} IN ({to_sql_literals(['', *null_markers])}), NULL, {value_sql})"


def explode_cells(
    chunks: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Explode chunks into one row per cell: ``row_idx, column_no, column_name, cell``."""
    return (
        _explode_records(chunks)
        .selectExpr("*", "posexplode(header) AS (column_no, column_name)")
        .withColumn("cell", expr(_cell_sql("column_no", null_markers)))
        .drop("header", "_record")
    )


def align_to_combined_header(
    chunks: DataFrame, null_markers: Sequence[str] = NULL_MARKERS
) -> DataFrame:
    """Return each row's ``cells`` as an array aligned to its chunk's ``combined_header``.

    The array avoids creating a Spark column per header name. Sorting both headers together makes
    matching names adjacent, which avoids a quadratic comparison.
    """
    target_header_sql, source_header_sql = (
        f"transform({header}, (name, place) -> struct(name, {is_source} AS is_own, place))"
        for header, is_source in (("combined_header", "false"), ("header", "true"))
    )
    match_sql = (
        "IF(get(_names, n + 1).name = it.name, get(_names, n + 1).place, -1) AS twin"
    )
    positions_sql = f"sort_array(transform(_names, (it, n) -> struct(it.is_own, it.place, {match_sql}))).twin"
    indexed_df = (
        chunks.withColumn(
            "_names",
            expr(f"sort_array(concat({target_header_sql}, {source_header_sql}))"),
        )
        .withColumn(
            "_positions", expr(f"slice({positions_sql}, 1, size(combined_header))")
        )
        .drop("_names")
    )
    aligned_cells_sql = (
        f"transform(_positions, position -> {_cell_sql('position', null_markers)})"
    )
    return (
        _explode_records(indexed_df)
        .withColumn("cells", expr(aligned_cells_sql))
        .drop("_record", "_positions")
    )


def non_null_counts(null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Return an expression counting the non-null cells in each column of a chunk."""
    non_null_rows_sql = (
        f"filter(rows, _record -> {_cell_sql('position', null_markers)} IS NOT NULL)"
    )
    return expr(f"transform(header, (name, position) -> size({non_null_rows_sql}))")


def union_by_header(
    chunks: DataFrame,
    columns: Mapping[str, str],
    null_markers: Sequence[str] = NULL_MARKERS,
    leading: Sequence[str] = (),
) -> DataFrame:
    """Union all tables by exact header name. ``columns`` maps output columns to header names.

    Each row keeps its lineage columns, and ``other_cells`` counts its non-null values under
    unmapped headers. The ``leading`` expressions are selected first.
    """
    indexed_df = chunks.withColumn("_wanted", lit(list(columns.values()))).selectExpr(
        "*",
        "transform(_wanted, name -> INT(array_position(header, name)) - 1) AS _positions",
        "array_except(transform(header, (name, position) -> position), _positions) AS _others",
    )
    unmapped_cells_sql = (
        f"filter(_others, other -> {_cell_sql('other', null_markers)} IS NOT NULL)"
    )
    return _explode_records(indexed_df).selectExpr(
        *leading,
        *ATTACHMENT_KEY,
        "member_idx",
        "row_idx",
        *(
            f"{_cell_sql(f'_positions[{n}]', null_markers)} AS {quoted(name)}"
            for n, name in enumerate(columns)
        ),
        f"size({unmapped_cells_sql}) AS other_cells",
    )


def file_audit(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per attachment with its table and row counts, or its read error."""
    return (
        chunks.groupBy(*extra_cols, *ATTACHMENT_KEY, "filename", "file_format", "error")
        .agg(
            expr("error IS NULL AS readable"),
            expr(
                "IF(error IS NULL, INT(count_if(first_row = 0)), NULL) AS table_count"
            ),
            expr("IF(error IS NULL, sum(row_count), NULL) AS row_count"),
        )
        .withColumnRenamed("error", "reason")
    )


def get_unreadable_files(chunks: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the attachments that could not be read, with the failure reason."""
    return chunks.where("error IS NOT NULL").selectExpr(
        *extra_cols, *ATTACHMENT_KEY, "filename", "file_format", "error AS reason"
    )
