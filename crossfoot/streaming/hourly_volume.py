"""Aggregate transactions by hour and payment mode, deduplicating redelivered transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.dates import week_start
from crossfoot.functions.money import MONEY
from crossfoot.functions.text import is_usable_id
from crossfoot.plans.feeds.normalize import normalize_feed
from crossfoot.sinks.merged_table import MergedTable
from crossfoot.sources.feeds import Feeds
from crossfoot.streaming.batches import collect_distinct_dates, start_batches
from crossfoot.workspace import stage

_SEEN_SCHEMA = f"""
    item_time timestamp_ntz, item_id string, amount {MONEY}, paymentcode string, week date
"""
_TOTALS_SCHEMA = """
    hour_start timestamp_ntz, paymentcode string, transaction_count bigint, amount decimal(38, 4)
"""
# Avoid date_trunc: it converts through the session time zone, where DST may skip an hour.
_HOUR_START = "item_time - make_dt_interval(0, 0, minute(item_time), second(item_time))"


def _totals(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(
        spark, f"{output_dir}/totals", _TOTALS_SCHEMA, _aggregate_hourly_totals
    )


def _get_seen_table(spark: SparkSession, output_dir: str) -> MergedTable:
    # Each transaction is written only once, so the merge function is the identity.
    return MergedTable(
        spark, f"{output_dir}/seen", _SEEN_SCHEMA, lambda rows: rows, col("week")
    )


def start(feeds: Feeds, output_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start the query that records new loyalty transactions and adds them to the hourly totals."""
    week = week_start("item_date")
    transactions_df = (
        normalize_feed(feeds, "loyalty", "item_id", "paymentcode")
        .filter("item_time IS NOT NULL")
        .filter(is_usable_id("item_id"))
        .select("item_time", "item_id", "amount", "paymentcode", week.alias("week"))
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        seen_table = _get_seen_table(batch_df.sparkSession, output_dir)
        new_df = stage(batch_df.distinct())
        if batch_id:
            existing_df = seen_table.read(
                collect_distinct_dates(new_df, "week"), among=new_df
            )
            new_df = stage(new_df.join(existing_df, batch_df.columns, "left_anti"))
        increments_df = new_df.selectExpr(
            f"{_HOUR_START} AS hour_start",
            "paymentcode",
            "1L AS transaction_count",
            "amount",
        )
        # Merge totals first, so a replay after a stop between the merges finds the same new rows.
        _totals(batch_df.sparkSession, output_dir).merge(increments_df, batch_id)
        seen_table.merge(new_df, batch_id)

    return start_batches(transactions_df, upsert_batch, output_dir, interval)


def _aggregate_hourly_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "paymentcode").agg(
        F.sum("transaction_count").alias("transaction_count"),
        F.sum("amount").alias("amount"),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the hourly totals for all transactions processed so far."""
    return _totals(spark, output_dir).read()
