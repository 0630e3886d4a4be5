"""Read and overwrite file-based output tables."""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
)
from pyspark.sql.functions import (
    array_join,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    replace,
    transform,
    when,
)

from crossfoot import folders
from crossfoot.errors import UnwritableOutputError
from crossfoot.functions.text import text_array
from crossfoot.workspace import run_concurrently

# RFC 4180. By default, Spark trims values, escapes with backslashes and rewrites line breaks.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so cap their size.
    "maxRecordsPerFile": 2_000_000,
}
FORMAT_OPTIONS = {"parquet": {}, "csv": _CSV_DIALECT}
_ONE_FILE_PER_TASK = {"maxRecordsPerFile": 0}


def create_reader(spark: SparkSession, file_format: str = "parquet") -> DataFrameReader:
    """Create a reader with the same format options as this module's writers."""
    return spark.read.format(file_format).options(**FORMAT_OPTIONS[file_format])


def read_grouped_by_schema(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> list[DataFrame]:
    """Read a date-partitioned table as one DataFrame per distinct schema."""

    def read_schema_json(folder: str) -> str:
        return create_reader(spark, file_format).load(folder).schema.json()

    partition_paths = [
        f"{path}/{folder}" for folder in sorted(folders.find(spark, path, "*=*"))
    ]
    schemas = run_concurrently(
        spark, *(partial(read_schema_json, folder) for folder in partition_paths)
    )
    paths_by_schema: dict[str, list[str]] = {}
    for schema, folder in zip(schemas, partition_paths, strict=True):
        paths_by_schema.setdefault(schema, []).append(folder)
    return [
        create_reader(spark, file_format).option("basePath", path).load(paths)
        for paths in paths_by_schema.values()
    ]


def _create_writer(rows: DataFrame, file_format: str) -> DataFrameWriter:
    options = (
        _ONE_FILE_PER_TASK if file_format == "text" else FORMAT_OPTIONS[file_format]
    )
    writer = rows.write.format(file_format).options(**options)
    if file_format == "csv" and len(rows.columns) == 1:
        # In a single-column CSV, a null would become a blank line and be dropped on read.
        writer = writer.option("nullValue", '""')
    # _SUCCESS commits loads and micro-batches, so write it regardless of the cluster default.
    return writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).mode(
        "overwrite"
    )


def replace_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: str | None = None,
    catalog_name: str | None = None,
) -> None:
    """Overwrite a table. Raise if the path contains anything other than previous table output."""
    spark = rows.sparkSession
    data_glob = f"{partition_by}=*" if partition_by else "part-*"
    table_entry_count = folders.count(spark, path, f"{{{data_glob},_*}}")
    if (
        folders.is_file(spark, path)
        or folders.count(spark, path, "*") > table_entry_count
    ):
        raise UnwritableOutputError(
            f"{path} holds something other than an earlier output"
        )
    writer = _create_writer(rows, file_format).option("path", path)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(
            partition_by
        )
    if catalog_name:
        writer.saveAsTable(catalog_name)
    else:
        writer.save()


def overwrite_csv_records(
    records_df: DataFrame, header: Sequence[str], path: str
) -> None:
    """Write an array column as CSV of any width in this module's dialect, preserving row order.

    Spark's CSV writer needs one column per field, so this passes preformatted lines to the text
    writer, which produces ``.txt`` files. The header is prepended to the first line of each file.
    An input consisting of a single null record produces a header-only file.
    """

    def format_line(cells: Column) -> Column:
        def escape_field(cell: Column) -> Column:
            quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
            return when(cell.rlike(r'[",\r\n]'), quoted_cell).otherwise(cell)

        # In a single-column CSV, a null would become a blank line and be dropped on read.
        return array_join(
            transform(cells, escape_field), ",", '""' if len(header) == 1 else ""
        )

    is_first_in_partition = monotonically_increasing_id() % (1 << 33) == 0
    lines = when(is_first_in_partition, format_line(text_array(header))), format_line(
        records_df[0]
    )
    replace_table(
        records_df.select(concat_ws("\n", *lines).alias("line")), path, "text"
    )


def list_completed_writes(
    spark: SparkSession, path: str, partition_col: str
) -> list[int]:
    """Return the IDs of committed ``<path>/<partition_col>=<id>`` writes in ascending order."""
    markers = folders.find(spark, path, f"{partition_col}=*/_SUCCESS")
    return sorted(int(re.search(r"=(\d+)/", marker)[1]) for marker in markers)


def read_writes(
    spark: SparkSession,
    path: str,
    partition_col: str,
    write_ids: Sequence[int],
    schema: str,
) -> DataFrame:
    """Read the partitions for ``write_ids``, returning an empty DataFrame if none are given."""
    reader = spark.read.schema(schema)
    if write_ids:
        reader = reader.option("basePath", path)
    return reader.parquet(
        *(f"{path}/{partition_col}={write_id}" for write_id in write_ids)
    ).drop(partition_col)


def replace_dates(
    rows: DataFrame,
    path: str,
    date_column: str,
    dates: Iterable[dt.date],
    file_format: str = "parquet",
    file_empty_dates: bool = False,
) -> None:
    """Overwrite the given date partitions with ``rows``.

    Other partitions are unchanged. A listed date with no new rows is truncated. With
    ``file_empty_dates``, an empty partition is written for it even if none existed before.
    """
    spark = rows.sparkSession

    def find_first_file(folder: str) -> str | None:
        return folders.find_first(spark, f"{path}/{folder}", "part-*")

    target_partitions = {f"{date_column}={day}" for day in dates}
    existing_partitions = target_partitions.intersection(
        folders.find(spark, path, f"{date_column}=*")
    )
    previous_files = {folder: find_first_file(folder) for folder in existing_partitions}
    writer = _create_writer(rows, file_format).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(date_column).save(path)

    # File names are unique per write, so a partition with an unchanged first file received no rows.
    empty_partitions = {
        folder
        for folder, name in previous_files.items()
        if find_first_file(folder) == name
    }
    if file_empty_dates:
        empty_partitions |= target_partitions.difference(
            folders.find(spark, path, f"{date_column}=*")
        )
    empty_df = rows.drop(date_column).limit(0)
    writes = (
        partial(replace_table, empty_df, f"{path}/{folder}", file_format)
        for folder in empty_partitions
    )
    run_concurrently(spark, *writes)
