"""Entry points that load the current-state tables from a data directory.

Backfills are split into batches so that a failure loses only the batch in progress.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.current.cases import CaseTable
from crossfoot.plans.current.history import StatusHistory
from crossfoot.plans.current.transactions import (
    SettlementTable,
    TransactionTable,
    compare_settlements,
)
from crossfoot.sources.feeds import Feeds, on_dates, read_feeds, collect_statement_dates
from crossfoot.sources.mailbox import read_messages
from crossfoot.workspace import new_output_folder

BACKFILL_LOADS = 3


def _iter_statement_batches(feeds: Feeds, loads: int) -> Iterator[Feeds]:
    dates = collect_statement_dates(feeds)
    for batch_dates in batched(dates, math.ceil(len(dates) / loads) or 1):
        yield on_dates(feeds, batch_dates)


def _iter_message_batches(messages: DataFrame, loads: int) -> Iterator[DataFrame]:
    min_seq, max_seq = messages.agg(F.min("message_seq"), F.max("message_seq")).first()
    if min_seq is not None:
        step = (max_seq - min_seq) // loads + 1
        for start in range(min_seq, max_seq + 1, step):
            yield messages.filter(
                f"message_seq BETWEEN {start} AND {min(start + step - 1, max_seq)}"
            )


def upsert_current_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = BACKFILL_LOADS,
) -> DataFrame:
    """Upsert all statements into the current transactions table and return it."""
    table = TransactionTable(
        spark, output_dir or new_output_folder(spark, "transactions")
    )
    for statements in _iter_statement_batches(
        read_feeds(spark, data_dir, "loyalty"), loads
    ):
        table.load(statements)
    return cast_decimals_to_double(table.read())


def upsert_settlements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = BACKFILL_LOADS,
) -> DataFrame:
    """Upsert all emailed settlements into the current settlements table and return it."""
    table = SettlementTable(
        spark, output_dir or new_output_folder(spark, "settlements")
    )
    for messages in _iter_message_batches(read_messages(spark, data_dir), loads):
        table.load(messages)
    return cast_decimals_to_double(table.read())


def reference_status_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = BACKFILL_LOADS,
) -> DataFrame:
    """Load all statements into the reference status history and return it."""
    history = StatusHistory(spark, output_dir or new_output_folder(spark, "history"))
    for statements in _iter_statement_batches(read_feeds(spark, data_dir), loads):
        history.load(statements)
    return history.read()


def clear_open_items(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads: int = BACKFILL_LOADS,
) -> DataFrame:
    """Carry each reference forward until its three feeds reconcile, and return all cases."""
    cases = CaseTable(spark, output_dir or new_output_folder(spark, "cases"))
    for statements in _iter_statement_batches(read_feeds(spark, data_dir), loads):
        cases.load(statements)
    return cast_decimals_to_double(cases.read())


def mailed_settlement_recon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile emailed wallet settlements with loyalty transactions by transaction ID."""
    feeds = read_feeds(spark, data_dir, "loyalty")
    return cast_decimals_to_double(
        compare_settlements(read_messages(spark, data_dir), feeds)
    )
