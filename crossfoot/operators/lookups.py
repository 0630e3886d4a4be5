"""Lookups optimized for small tables, with a fallback for larger ones."""

from __future__ import annotations

import json

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, from_json, lit, try_element_at

from crossfoot.operators.skew import join_lookup

# Lookups in a table inlined into the query plan use a linear scan, so keep this limit low.
MAX_INLINE_ROWS = 128


def collect_if_small(table: DataFrame, max_rows: int | None = None) -> list[Row] | None:
    """Collect all rows to the driver, or return None if there are more than ``max_rows``."""
    max_rows = MAX_INLINE_ROWS if max_rows is None else max_rows
    rows = table.limit(max_rows + 1).collect()
    return rows if len(rows) <= max_rows else None


def inline_if_small(table: DataFrame) -> DataFrame:
    """Inline a small table into the plan so reads need no Spark job. Return others unchanged."""
    rows = collect_if_small(table)
    if not rows:
        return table
    # Use Arrow because a Python list would create an RDD that is evaluated on every read.
    arrow_table = pa.Table.from_pylist([row.asDict() for row in rows])
    return table.sparkSession.createDataFrame(arrow_table, table.schema)


def add_lookup_value(
    rows: DataFrame, lookup_df: DataFrame, key: str, value: str
) -> DataFrame:
    """Add the lookup's ``value`` column by matching on ``key``, with null for unmatched rows.

    Both columns must be strings. Small lookups are inlined as a map; larger ones are joined.
    """
    lookup_df = lookup_df.select(key, value).dropna()
    entries = collect_if_small(lookup_df)
    if not entries:
        return join_lookup(rows, lookup_df, [key])
    lookup_map = from_json(lit(json.dumps(dict(entries))), "map<string, string>")
    return rows.withColumn(value, try_element_at(lookup_map, col(key)))
