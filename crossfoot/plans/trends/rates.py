"""Match rates over time and by cause. Only first deliveries are included; otherwise an open row
would be counted again on every day it is carried forward.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, grouping_id, unix_date

from crossfoot.operators.columns import union_all
from crossfoot.plans.feeds.normalize import (
    FIRST_DELIVERY,
    MATCHED,
    UNMATCHED,
    normalize,
    normalize_feed,
    with_source_name,
)
from crossfoot.sources.feeds import Feeds


def compute_daily_match_rates(feeds: Feeds) -> DataFrame:
    """Compute each feed's daily and rolling seven-day match rates on first delivery."""
    rolling_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("statement_date"))
        .rangeBetween(-6, 0)
    )
    return (
        normalize(feeds)
        .filter(FIRST_DELIVERY)
        .groupBy("feed", "statement_date")
        .agg(
            count("*").alias("row_count"),
            expr(f"count_if({MATCHED}) AS matched_count"),
            expr(f"count_if({UNMATCHED}) AS unmatched_count"),
        )
        .withColumns(
            {
                "match_rate": expr("matched_count / row_count"),
                "match_rate_7d": F.sum("matched_count").over(rolling_window)
                / F.sum("row_count").over(rolling_window),
            }
        )
    )


def summarize_unmatched_by_cause(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Aggregate unmatched transactions in a cube over source, payment mode and terminal status.

    A null dimension marks a subtotal over all of its values.
    """
    dimensions = ("source_name", "paymentcode", "statuscode")
    measures = ("row_count", "unmatched_count", "unmatched_amount")
    loyalty_df = normalize_feed(feeds, "loyalty", "paymentcode", "statuscode").filter(
        FIRST_DELIVERY
    )
    # Pre-aggregate at the finest grain, because the cube expands each input row eightfold.
    aggregated_df = (
        with_source_name(loyalty_df, source_names)
        .groupBy(*dimensions)
        .agg(
            count("*").alias("row_count"),
            expr(f"count_if({UNMATCHED}) AS unmatched_count"),
            expr(f"sum(IF({UNMATCHED}, amount, 0)) AS unmatched_amount"),
        )
    )
    # A row of zeros guarantees a grand total even when there are no transactions.
    zero_row_df = loyalty_df.sparkSession.sql(
        f"SELECT {', '.join(f'0 AS {name}' for name in measures)}"
    )
    return (
        union_all([aggregated_df, zero_row_df])
        .cube(*dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            grouping_id().alias("summed_over"),
        )
        .filter(f"row_count > 0 OR bit_count(summed_over) = {len(dimensions)}")
        .drop("summed_over")
    )
