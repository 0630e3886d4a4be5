"""Current-state tables with the latest statement record and emailed settlement per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from crossfoot.functions.money import MONEY, absolute_difference, parse_amount
from crossfoot.functions.text import is_usable_id
from crossfoot.operators.columns import union_all
from crossfoot.plans.feeds.normalize import normalize_feed
from crossfoot.plans.mail.settlements import (
    decode_settlement_attachments,
    extract_settlement_rows,
)
from crossfoot.sinks.merged_table import MergedTable
from crossfoot.sizing import limit_arrow_batch_size
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize


class TransactionTable:
    """The state of each loyalty transaction as of the latest statement containing it."""

    SCHEMA = f"""
        transaction_id string, reference string, amount {MONEY}, matching_status string,
        paymentcode string, statement_dates array<date>
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(spark, path, self.SCHEMA, _get_latest_transactions)

    def load(self, feeds: Feeds) -> None:
        """Upsert statements in any order; older records never overwrite newer ones."""
        self._table.merge(_extract_transactions(feeds))

    def read(self) -> DataFrame:
        """Return transactions with their first and last statement dates and statement count."""
        return self._table.read().selectExpr(
            "* EXCEPT (statement_dates)",
            "array_min(statement_dates) AS first_statement",
            "array_max(statement_dates) AS last_statement",
            "BIGINT(size(statement_dates)) AS statement_count",
        )


def _extract_transactions(feeds: Feeds) -> DataFrame:
    return (
        normalize_feed(feeds, "loyalty", "item_id", "paymentcode")
        .filter(is_usable_id("item_id"))
        .selectExpr(
            "item_id AS transaction_id",
            "reference",
            "amount",
            "matching_status",
            "paymentcode",
            "array(statement_date) AS statement_dates",
        )
    )


def _get_latest_transactions(versions: DataFrame) -> DataFrame:
    # Min and set union are order-independent and idempotent, so replayed rows have no effect.
    age_expr = "-unix_date(array_max(statement_dates)) AS age"
    tie_breakers = "matching_status, reference, amount, paymentcode"
    return (
        versions.groupBy("transaction_id")
        .agg(
            expr(f"min(struct({age_expr}, {tie_breakers})) AS latest"),
            expr(
                "array_distinct(flatten(collect_set(statement_dates))) AS statement_dates"
            ),
        )
        .select("transaction_id", "latest.*", "statement_dates")
        .drop("age")
    )


class SettlementTable:
    """The latest emailed settlement per transaction; later messages supersede earlier ones."""

    SCHEMA = f"""
        transaction_id string, reference string, amount {MONEY},
        first_message_seq bigint, last_message_seq bigint, message_count bigint
    """

    def __init__(self, spark: SparkSession, path: str):
        # Rows with a null transaction_id track processed messages. Storing them in the same table
        # commits them atomically with the settlements.
        record_type = expr("IF(transaction_id IS NULL, 'messages', 'settlements')")
        self._table = MergedTable(
            spark, path, self.SCHEMA, _get_latest_settlements, record_type
        )

    def load(self, messages: DataFrame) -> None:
        """Upsert complete messages in any order, skipping those already processed."""
        processed = self._table.read(["messages"]).select("last_message_seq")
        with limit_arrow_batch_size(messages.sparkSession):
            updates = materialize(
                _extract_settlements(messages).join(
                    processed, "last_message_seq", "left_anti"
                )
            )
        self._table.merge(union_all([updates, updates.select("last_message_seq")]))

    def read(self) -> DataFrame:
        """Return the current settlements. ``amount`` is null if the latest value was malformed."""
        return self._table.read(["settlements"])


def _extract_settlements(messages: DataFrame) -> DataFrame:
    """Extract the last settlement row per transaction from each message."""
    return (
        extract_settlement_rows(decode_settlement_attachments(messages))
        .filter(is_usable_id("transaction_id"))
        .groupBy("transaction_id", "message_seq")
        .agg(
            expr(
                "max(struct(part_idx, member_idx, row_idx, reference, amount)) AS last"
            )
        )
        .select(
            "transaction_id",
            "last.reference",
            parse_amount("last.amount").alias("amount"),
            expr("message_seq AS first_message_seq"),
            expr("message_seq AS last_message_seq"),
            expr("1L AS message_count"),
        )
    )


def _get_latest_settlements(versions: DataFrame) -> DataFrame:
    processed_message_seq = expr(
        "IF(transaction_id IS NULL, last_message_seq, NULL) AS listed"
    )
    return versions.groupBy("transaction_id", processed_message_seq).agg(
        max_by("reference", "last_message_seq").alias("reference"),
        max_by("amount", "last_message_seq").alias("amount"),
        F.min("first_message_seq").alias("first_message_seq"),
        F.max("last_message_seq").alias("last_message_seq"),
        F.sum("message_count").alias("message_count"),
    )


def compare_settlements(messages: DataFrame, feeds: Feeds) -> DataFrame:
    """Reconcile the latest emailed settlement with the latest transaction record for each ID.

    Every settlement should have a transaction, but only wallet transactions need a settlement.
    """
    with limit_arrow_batch_size(messages.sparkSession):
        settlement_versions = materialize(_extract_settlements(messages))
    settlements = _get_latest_settlements(settlement_versions).selectExpr(
        "transaction_id", "amount AS settled_amount", "true AS is_settled"
    )
    transactions = _get_latest_transactions(_extract_transactions(feeds)).selectExpr(
        "transaction_id", "amount AS transaction_amount", "paymentcode"
    )
    outcome_expr = """
        CASE
            WHEN is_settled IS NULL THEN 'unsettled'
            WHEN transaction_amount IS NULL THEN 'unknown'
            WHEN settled_amount IS NULL THEN 'bad_amount'
            WHEN settled_amount = transaction_amount THEN 'agreed'
            ELSE 'differs'
        END AS outcome
    """
    return (
        settlements.join(transactions, "transaction_id", "full")
        .filter("is_settled OR paymentcode = 'WALLET'")
        .select(
            "transaction_id",
            "settled_amount",
            "transaction_amount",
            absolute_difference("settled_amount", "transaction_amount").alias(
                "difference"
            ),
            expr(outcome_expr),
        )
    )
