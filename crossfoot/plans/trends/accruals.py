"""Posting lag between the loyalty system and the ledger.

Rows are pre-aggregated by day, so window partitions are bounded by the number of dates regardless
of how many rows an outlet or reference has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, desc, expr

from crossfoot.functions.dates import month_label, parse_iso_date
from crossfoot.functions.text import null_to_empty
from crossfoot.operators.columns import union_all
from crossfoot.plans.feeds.normalize import (
    FIRST_DELIVERY,
    HAS_REFERENCE,
    normalize,
    normalize_feed,
)
from crossfoot.sources.feeds import Feeds


def compute_unposted_balances(feeds: Feeds) -> DataFrame:
    """Compute accruals, postings and the running unposted balance per outlet and statement date."""
    cumulative_window = Window.partitionBy("outlet_code").orderBy("statement_date")
    return (
        normalize(feeds, "outlet_code", only=("ledger", "loyalty"))
        .filter(FIRST_DELIVERY)
        .groupBy("outlet_code", "statement_date")
        .agg(
            expr("sum(IF(feed = 'loyalty', amount, 0)) AS accrued"),
            expr("sum(IF(feed = 'ledger', amount, 0)) AS posted"),
        )
        .withColumn("balance", expr("sum(accrued - posted)").over(cumulative_window))
    )


def summarize_by_posting_month(feeds: Feeds) -> DataFrame:
    """Aggregate transactions by transaction month and the month their reference was next posted."""
    transactions_df = (
        normalize_feed(feeds, "loyalty")
        .filter(FIRST_DELIVERY)
        .selectExpr("reference", "item_date AS day", "amount", "false AS is_posting")
    )
    postings_df = (
        normalize_feed(feeds, "ledger", "post_date")
        .filter(HAS_REFERENCE)
        .withColumn("day", parse_iso_date("post_date"))
        .selectExpr("reference", "day", "true AS is_posting")
    )
    # Forward as-of join, implemented as a union and a window in descending date order.
    next_posting_window = Window.partitionBy("reference").orderBy(desc("day"))
    return (
        union_all([transactions_df, postings_df])
        .filter("day IS NOT NULL")
        .groupBy("reference", "day")
        .agg(
            count("amount").alias("rows"),
            F.sum("amount").alias("amount"),
            bool_or("is_posting").alias("is_posting"),
        )
        .withColumn(
            "posted_on",
            expr("min(IF(is_posting, day, NULL))").over(next_posting_window),
        )
        .filter("rows > 0")
        .groupBy(
            month_label("day").alias("transaction_month"),
            null_to_empty(month_label("posted_on")).alias("posting_month"),
        )
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("amount").alias("amount"),
            expr("sum(rows * datediff(posted_on, day)) / sum(rows) AS mean_lag_days"),
        )
    )
