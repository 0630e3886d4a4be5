"""Helpers for writing input tables and comparing results regardless of row order."""

import uuid
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from crossfoot.catalog import QUERIES
from crossfoot.plain_sql import load_statement
from tests.support.feeds import SOURCE_NAMES, ledger, loyalty, partner


def _feed_schema(row):
    return pa.schema({**dict.fromkeys(row, pa.string()), "statement_date": pa.date32()})


TABLES = {
    "ledger": ("ledger_postings", _feed_schema(ledger())),
    "loyalty": ("loyalty_transactions", _feed_schema(loyalty())),
    "partner": ("partner_bills", _feed_schema(partner())),
    "sources": (
        "source_names",
        pa.schema({"source_id": "string", "source_name": "string"}),
    ),
    "messages": (
        "mail_messages",
        pa.schema(
            {
                "message_seq": "int64",
                "received_at": "timestamp[us]",
                "raw_message": "binary",
            }
        ),
    ),
    "searches": (
        "mail_searches",
        pa.schema(
            {
                "search_id": "int64",
                "subject_to_search": "string",
                "output_path": "string",
                "output_file_name": "string",
            }
        ),
    ),
}


def append_to_tables(folder, **tables):
    """Append one Parquet file to each of the given tables."""
    for alias, rows in tables.items():
        name, schema = TABLES[alias]
        table_path = Path(folder) / f"{name}.parquet"
        table_path.mkdir(exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, schema),
            table_path / f"{uuid.uuid4().hex}.parquet",
        )


def write_tables(folder, **tables):
    """Write all input tables, splitting those with more than 40 rows into two files."""
    for alias, rows in (
        dict.fromkeys(TABLES, []) | {"sources": SOURCE_NAMES} | tables
    ).items():
        for part in (rows[::2], rows[1::2]) if len(rows) > 40 else (rows,):
            append_to_tables(folder, **{alias: part})
    return str(folder)


def _as_arrow(result):
    return result if isinstance(result, pa.Table) else result.toArrow()


def to_row_multiset(result, *columns):
    """Convert a DataFrame or Arrow table to a multiset of row tuples."""
    table = _as_arrow(result.select(list(columns)) if columns else result)
    return Counter(
        tuple(
            float(f"{value:.13g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def run_sql(sql, folder):
    """Run DuckDB SQL over a folder of tables."""
    with duckdb.connect() as connection:
        for name, _ in TABLES.values():
            path = Path(folder) / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def fetch_sql_records(name, folder):
    """Run the named SQL statement and return its rows as dictionaries."""
    return run_sql(load_statement(name), folder).to_pylist()


def run_queries(spark, folder, names):
    """Run the queries and return their completed futures, keyed by name.

    Queries run concurrently because a single small query leaves most cores idle.
    """

    def run_query(name):
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(5) as pool:
        return {name: pool.submit(run_query, name) for name in names}


def assert_matches_sql(result, name, folder):
    actual = _as_arrow(result)
    expected = run_sql(load_statement(name), folder)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(to_row_multiset(actual), to_row_multiset(expected))


def assert_same_rows(actual, expected):
    actual = Counter(actual)
    expected = Counter(expected)
    unexpected = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not unexpected and not missing, f"surplus: {unexpected}\nmissing: {missing}"
