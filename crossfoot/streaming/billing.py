"""Match streaming transactions to bills and flag those still unbilled after a week.

A bill matches a transaction with the same ID and amount if their statement dates are at most a week
apart. Age is measured against the latest statement date seen, and a late-arriving bill still clears
the overdue flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    expr,
    isnull,
    least,
    lit,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from crossfoot.functions.money import MONEY
from crossfoot.functions.text import is_usable_id
from crossfoot.operators.columns import union_all
from crossfoot.plans.feeds.normalize import FIRST_DELIVERY, normalize
from crossfoot.sinks.merged_table import MergedTable
from crossfoot.sources.feeds import Feeds
from crossfoot.streaming.batches import collect_distinct_dates, start_batches
from crossfoot.workspace import stage

GRACE_DAYS = 7

_SCHEMA = f"""
    statement_date date, transaction_id string, amount {MONEY}, billed_on date, outcome string,
    is_transaction boolean, is_bill boolean
"""


def _table(spark: SparkSession, output_dir: str) -> MergedTable:
    return MergedTable(
        spark,
        f"{output_dir}/billing",
        _SCHEMA,
        _merge_billing_events,
        col("statement_date"),
    )


def start(feeds: Feeds, output_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start the query that matches loyalty transactions to partner bills."""
    events_df = (
        normalize(feeds, "item_id", only=("loyalty", "partner"))
        .filter(FIRST_DELIVERY)
        .filter(is_usable_id("item_id"))
        .selectExpr(
            "statement_date",
            "item_id AS transaction_id",
            "amount",
            "feed = 'loyalty' AS is_transaction",
            "feed = 'partner' AS is_bill",
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = _table(batch_df.sparkSession, output_dir)
        incoming_df = stage(batch_df.distinct())
        offsets = [dt.timedelta(days) for days in range(-GRACE_DAYS, GRACE_DAYS + 1)]
        window_dates = {
            day + offset
            for day in collect_distinct_dates(incoming_df, "statement_date")
            for offset in offsets
        }
        existing_df = table.read(
            window_dates, among=incoming_df.select("transaction_id", "amount")
        )
        table.merge(
            _with_earliest_bill_date(union_all([existing_df, incoming_df])), batch_id
        )

    return start_batches(events_df, upsert_batch, output_dir, interval)


def _with_earliest_bill_date(sightings: DataFrame) -> DataFrame:
    grace_window = (
        Window.partitionBy("transaction_id", "amount")
        .orderBy(unix_date("statement_date"))
        .rangeBetween(-GRACE_DAYS, GRACE_DAYS)
    )
    earliest_bill_date = expr("min(IF(is_bill, statement_date, NULL))").over(
        grace_window
    )
    # Include the existing billed_on, which may come from a bill outside the partitions read.
    return sightings.withColumn("billed_on", least("billed_on", earliest_bill_date))


def _merge_billing_events(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("statement_date", "transaction_id", "amount").agg(
        bool_or("is_transaction").alias("is_transaction"),
        bool_or("is_bill").alias("is_bill"),
        F.min("billed_on").alias("billed_on"),
        expr("IF(count(billed_on) > 0, 'billed', 'waiting') AS outcome"),
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return every processed transaction with its outcome: billed, waiting or overdue.

    The overdue status is derived at read time, so it requires no write.
    """
    table = _table(spark, output_dir)
    as_of_date = lit(max(table.partitions(), default=None)).cast("date")
    is_overdue = isnull("billed_on") & (
        datediff(as_of_date, "statement_date") > GRACE_DAYS
    )
    return (
        table.read()
        .filter("is_transaction")
        .withColumn("outcome", when(is_overdue, "overdue").otherwise(col("outcome")))
        .drop("is_transaction", "is_bill")
    )
