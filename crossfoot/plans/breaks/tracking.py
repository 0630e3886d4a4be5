"""Break aging, rollforward and worklists.

Time-ordered windows run over a reference's daily positions, so their partition size is bounded by
the number of days, regardless of the reference's row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lag, row_number

from crossfoot.plans.breaks.audit import daily_positions
from crossfoot.plans.feeds.normalize import normalize
from crossfoot.plans.report.summary import build_total_summary
from crossfoot.plans.report.wording import NO_ACTION
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

_AGE_BAND = """
    CASE WHEN age_days = 0 THEN '0' WHEN age_days <= 7 THEN '1-7' WHEN age_days <= 30 THEN '8-30'
    ELSE '31+' END AS age_band
"""


def age_open_positions(positions: DataFrame) -> DataFrame:
    """Return open positions with the start date and age of their run of consecutive open days."""
    date_window = Window.partitionBy("reference").orderBy("statement_date")
    run_start = expr("IF(day_before <=> statement_date - 1, NULL, statement_date)")
    return (
        positions.filter("is_open")
        .withColumn("day_before", lag("statement_date").over(date_window))
        .withColumn("open_since", F.max(run_start).over(date_window))
        .withColumn("age_days", datediff("statement_date", "open_since"))
        .drop("day_before")
    )


def compute_aging(feeds: Feeds) -> DataFrame:
    """Return the age, age band and gap of each open reference on each statement."""
    return age_open_positions(daily_positions(normalize(feeds))).selectExpr(
        "statement_date", "reference", "open_since", "age_days", _AGE_BAND, "gap"
    )


def compute_rollforward(feeds: Feeds) -> DataFrame:
    """Compute opening, new, cleared, dropped and closing break counts for each calendar day.

    A cleared reference is still in the feeds but no longer open; a dropped one no longer appears.
    """
    open_date = expr("IF(is_open, statement_date, NULL)")
    date_window = Window.partitionBy("reference").orderBy("statement_date")
    daily_counts = materialize(
        daily_positions(normalize(feeds))
        .withColumn("open_before", lag(open_date).over(date_window))
        .selectExpr("*", "open_before <=> statement_date - 1 AS was_open")
        .groupBy("statement_date")
        .agg(
            expr("count_if(is_open AND NOT was_open) AS new_count"),
            expr("count_if(was_open AND NOT is_open) AS cleared_count"),
            expr("count_if(was_open) AS redelivered_count"),
            expr("count_if(is_open) AS closing_count"),
        )
    )
    calendar = daily_counts.selectExpr(
        "explode(sequence(min(unix_date(statement_date)), max(unix_date(statement_date)))) AS day"
    ).selectExpr("date_from_unix_date(day) AS statement_date")
    opening_counts = daily_counts.selectExpr(
        "statement_date + 1 AS statement_date", "closing_count AS opening_count"
    )
    return (
        calendar.join(daily_counts, "statement_date", "left")
        .join(opening_counts, "statement_date", "left")
        .fillna(0)
        .selectExpr(
            "statement_date",
            "opening_count",
            "new_count",
            "cleared_count",
            "opening_count - redelivered_count AS dropped_count",
            "closing_count",
        )
    )


def build_worklist(feeds: Feeds, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` breaks by exposure per statement and action.

    Each row also includes the break count and total exposure of its entire group.
    """
    group_keys = ("statement_date", "action")
    breaks = materialize(
        build_total_summary(feeds)
        .filter(col("action") != NO_ACTION)
        .selectExpr(
            *group_keys,
            "reference",
            "matching_status",
            "greatest(alp_vs_capillary_diff, alp_vs_sap_diff) AS exposure",
        )
    )
    action_totals = breaks.groupBy(*group_keys).agg(
        count("*").alias("action_breaks"), F.sum("exposure").alias("action_exposure")
    )
    # Spark also applies the row_number limit before the shuffle, so no task gets an entire group.
    rank_window = Window.partitionBy(*group_keys).orderBy(
        desc("exposure"), "reference", "matching_status"
    )
    rank = row_number().over(rank_window).alias("place")
    return (
        breaks.select(*group_keys, rank, "reference", "matching_status", "exposure")
        .filter(f"place <= {top_n}")
        .join(action_totals, list(group_keys))
    )
