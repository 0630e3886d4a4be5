"""Union tables from multiple files into one combined feed, matching columns by exact name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number, struct

from crossfoot.functions.text import text_array
from crossfoot.operators.ordering import add_running_sums
from crossfoot.operators.skew import find_heavy_keys, join_lookup
from crossfoot.sinks.files import overwrite_csv_records
from crossfoot.sources.attachments import (
    non_null_counts,
    get_table_headers,
    align_to_combined_header,
)

# Row number within the combined feed. Requires the offsets added by ``with_chunk_offsets``.
ROW_NO = "rows_so_far - row_count + row_idx - first_row AS row_no"

_CHUNK_KEY = ["search_id", "message_seq", "part_idx", "member_idx", "first_row"]


def _union_order() -> list[Column]:
    """Return the sort keys: direct attachments before archive members, then newest first."""
    sort_keys = (
        "file_format = 'zip'",
        "~message_seq",
        "part_idx",
        "member_idx",
        "first_row",
    )
    return [expr(key) for key in sort_keys]


def _aggregate_by_column(
    chunks: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    first_seen = F.min(struct(*_union_order(), "position")).alias("first_seen")
    exploded = chunks.selectExpr("*", "posexplode(header) AS (position, column_name)")
    return exploded.groupBy(*keys, "column_name").agg(first_seen, *aggregates)


def build_combined_headers(chunks: DataFrame, *keys: str) -> DataFrame:
    """Build each feed's ``combined_header``: all its column names in order of first appearance."""
    header_expr = (
        "sort_array(collect_list(struct(first_seen, column_name))).column_name"
    )
    columns_df = _aggregate_by_column(get_table_headers(chunks), keys)
    return columns_df.groupBy(*keys).agg(expr(header_expr).alias("combined_header"))


def compute_column_usage(chunks: DataFrame) -> DataFrame:
    """Return the position, table count and non-null cell count of each column, per search."""
    first_seen_window = Window.partitionBy("search_id").orderBy("first_seen")
    return _aggregate_by_column(
        chunks.withColumn("filled", non_null_counts()),
        ["search_id"],
        expr("count_if(first_row = 0) AS table_count"),
        expr("sum(filled[position]) AS filled_count"),
    ).select(
        "search_id",
        "column_name",
        (row_number().over(first_seen_window) - 1).alias("column_no"),
        "table_count",
        "filled_count",
    )


def _compute_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's running row count within its search, sorting only chunk metadata."""
    counts = chunks.select(*_CHUNK_KEY, "file_format", "row_count")
    running_sums = {"rows_so_far": col("row_count")}
    offsets = add_running_sums(counts, ["search_id"], _union_order(), running_sums)
    return offsets.select(*_CHUNK_KEY, "rows_so_far")


def with_chunk_offsets(chunks: DataFrame) -> DataFrame:
    """Add ``rows_so_far``, the per-search running row count that ``ROW_NO`` requires."""
    return chunks.join(_compute_chunk_offsets(chunks), _CHUNK_KEY)


def get_combined_cells(chunks: DataFrame) -> DataFrame:
    """Return one row per cell of each search's combined feed, including missing values."""
    headers = build_combined_headers(chunks, "search_id")
    heavy_keys = find_heavy_keys(chunks, ["search_id"])
    offsets = join_lookup(
        _compute_chunk_offsets(chunks), headers, ["search_id"], heavy=heavy_keys
    )
    return (
        align_to_combined_header(chunks.join(offsets.hint("shuffle_hash"), _CHUNK_KEY))
        .selectExpr(
            "*", "posexplode(arrays_zip(combined_header, cells)) AS (column_no, it)"
        )
        .selectExpr(
            "search_id",
            "message_seq",
            ROW_NO,
            "column_no",
            "it.combined_header AS column_name",
            "it.cells AS cell",
        )
    )


def write_combined_csv(chunks: DataFrame, header: Sequence[str], path: str) -> None:
    """Overwrite the CSV files at ``path``. Each has a header, and file names sort in row order."""
    non_empty_chunks = chunks.filter("row_count > 0")
    if header and non_empty_chunks.isEmpty():
        records = chunks.sparkSession.sql("SELECT CAST(NULL AS array<string>) AS cells")
    else:
        sorted_chunks = non_empty_chunks.orderBy(*_union_order())
        records = align_to_combined_header(
            sorted_chunks.withColumn("combined_header", text_array(header))
        )
    overwrite_csv_records(records.select("cells"), header, path)
