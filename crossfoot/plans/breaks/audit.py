"""Audits of the upstream matcher: status-to-amount consistency and open-item carry-forward."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lag, lead

from crossfoot.functions.text import is_usable_id
from crossfoot.plans.feeds.normalize import (
    BATCH_KEY,
    HAS_REFERENCE,
    MATCHED,
    UNMATCHED,
    normalize,
)
from crossfoot.sources.feeds import FEEDS, Feeds

# Differences up to this amount are attributed to rounding.
ROUNDING_TOLERANCE = Decimal("1.00")


def daily_positions(rows: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate normalized rows into one position per reference and statement date.

    Returns each feed's amount (null if it has no rows), the ``gap`` between the largest and
    smallest amounts, the ``is_open`` and ``all_matched`` flags, and any ``extra_aggs``.
    """
    amounts = ", ".join(f"coalesce({feed}_amount, 0)" for feed in FEEDS)
    return (
        rows.filter(HAS_REFERENCE)
        .groupBy(*BATCH_KEY)
        .agg(
            *(
                expr(f"sum(IF(feed = '{feed}', amount, NULL)) AS {feed}_amount")
                for feed in FEEDS
            ),
            expr(f"bool_or({UNMATCHED}) AS is_open"),
            expr(f"bool_and({MATCHED}) AS all_matched"),
            *extra_aggs,
        )
        .selectExpr("*", f"greatest({amounts}) - least({amounts}) AS gap")
    )


def audit_matches(feeds: Feeds, tolerance: Decimal = ROUNDING_TOLERANCE) -> DataFrame:
    """Classify each position by its amounts and flag it ``disputed`` if its statuses disagree."""
    amount_cols = [f"{feed}_amount" for feed in FEEDS]
    verdict_expr = f"""
        CASE
            WHEN {" OR ".join(f"{column} IS NULL" for column in amount_cols)} THEN 'incomplete'
            WHEN gap = 0 THEN 'equal'
            WHEN gap <= {tolerance:f} THEN 'rounding'
            ELSE 'differs'
        END AS verdict
    """
    disputed_expr = """
        is_open AND verdict = 'equal'
        OR all_matched AND verdict IN ('incomplete', 'differs') AS disputed
    """
    return (
        daily_positions(normalize(feeds))
        .selectExpr(
            *BATCH_KEY, *amount_cols, "gap", verdict_expr, "is_open", "all_matched"
        )
        .selectExpr("*", disputed_expr)
    )


def find_carry_forward_errors(feeds: Feeds) -> DataFrame:
    """Find unmatched items missing the next day and carried items missing the previous day.

    The first day is exempt from the previous-day check and the last day from the next-day check,
    because there is no statement to compare with.
    """
    rows = normalize(feeds, "item_id").filter(is_usable_id("item_id"))
    period = rows.selectExpr(
        "struct(min(statement_date) AS start, max(statement_date) AS end)"
    )
    item_keys = ("feed", "item_id", "reference")
    date_window = Window.partitionBy(*item_keys).orderBy("statement_date")
    findings_expr = """
        explode(array(
            IF(is_open AND statement_date < period.end AND NOT next_day <=> statement_date + 1,
               'not_carried', NULL),
            IF(carried AND statement_date > period.start AND NOT last_day <=> statement_date - 1,
               'no_origin', NULL)
        )) AS finding
    """
    return (
        rows.groupBy(*item_keys, "statement_date")
        .agg(
            F.sum("amount").alias("amount"),
            expr(f"bool_or({UNMATCHED}) AS is_open"),
            expr("bool_or(carry_forward = 'Y') AS carried"),
        )
        .withColumns(
            {
                "last_day": lag("statement_date").over(date_window),
                "next_day": lead("statement_date").over(date_window),
            }
        )
        .filter("is_open OR carried")
        .withColumn("period", period.scalar())
        .selectExpr(*item_keys, "statement_date", findings_expr, "amount")
        .filter("finding IS NOT NULL")
    )
