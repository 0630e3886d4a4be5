"""Quarantine feed rows with a malformed amount or date, preserving their raw values for repair."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, map_from_arrays, when
from pyspark.sql.types import StructType

from crossfoot.functions.text import text_array
from crossfoot.operators.columns import union_all
from crossfoot.plans.feeds.normalize import INVALID, ParsedFeed, parse_with_all_columns
from crossfoot.sinks.files import replace_dates
from crossfoot.sources.feeds import FEEDS, Feeds

SCHEMA = """
    feed string, statement_date date, reference string, item_id string, amount_text string,
    date_text string, bad_amount boolean, bad_date boolean, reason string,
    raw_columns map<string, string>
"""


def with_evidence(feed: ParsedFeed) -> DataFrame:
    """Add ``item_id`` to all rows and a ``raw_columns`` map of raw values to invalid rows."""
    values = ", ".join(f"STRING({alias})" for alias in feed.handles.values())
    raw_value_map = map_from_arrays(text_array(feed.handles), expr(f"array({values})"))
    new_columns = {
        "item_id": expr(feed.column(feed.spec.item_id)),
        "raw_columns": when(expr(INVALID), raw_value_map),
    }
    return feed.rows.withColumns(new_columns).drop(
        *set(feed.handles.values()) - set(feed.spec.required)
    )


def parse_with_raw_values(feeds: Feeds) -> DataFrame:
    """Parse and union all feeds, adding ``item_id`` and the raw values of invalid rows."""
    return union_all(
        with_evidence(parse_with_all_columns(raw_df, FEEDS[name]))
        for name, raw_df in feeds.items()
    )


def get_rejected_rows(parsed: DataFrame) -> DataFrame:
    """Return the invalid rows from ``parse_with_raw_values``, each with a rejection reason."""
    reason = expr(
        "concat_ws(', ', IF(bad_amount, 'malformed amount', NULL),"
        " IF(bad_date, 'malformed date', NULL))"
    )
    return (
        parsed.filter(INVALID)
        .withColumn("reason", reason)
        .to(StructType.fromDDL(SCHEMA))
    )


def write_quarantine(parsed: DataFrame, path: str, dates: Iterable[dt.date]) -> None:
    """Overwrite the quarantine partitions for ``dates``, so that repaired rows are removed."""
    rejected = get_rejected_rows(parsed).hint("rebalance", "statement_date")
    replace_dates(rejected, path, "statement_date", dates)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantine table."""
    schema = StructType.fromDDL(SCHEMA)
    return spark.read.schema(schema).parquet(path).select(*schema.names)
