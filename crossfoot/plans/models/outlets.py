"""Detect days that are anomalous against an outlet's own baseline, as candidates for audit."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    desc,
    expr,
    greatest,
    lead,
    lit,
    nullif,
    percentile,
    sqrt,
    struct,
)

from crossfoot.operators.ordering import add_row_numbers
from crossfoot.plans.feeds.normalize import FIRST_DELIVERY, UNMATCHED, normalize
from crossfoot.sources.feeds import Feeds, collect_statement_dates
from crossfoot.workspace import materialize

# Daily measures to monitor. Breaks are counted across all three feeds.
MEASURES = {
    "transactions": "count_if(feed = 'loyalty')",
    "turnover": "sum(IF(feed = 'loyalty', abs(amount), 0))",
    "refunds": "count_if(feed = 'loyalty' AND amount < 0)",
    "breaks": f"count_if({UNMATCHED})",
}
ANOMALY_THRESHOLD = 4.0


def rank_outlet_days(
    feeds: Feeds, anomaly_threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Rank all outlet-days from 1 by the largest deviation of any measure from its outlet baseline.

    ``score`` is that deviation as an absolute robust z-score and ``reason`` names the measure.
    ``expected`` is its baseline, adjusted for that day's network-wide volume. Missing days between
    an outlet's first day and the last statement are filled with zeros. No volume adjustment applies
    on days when the whole network had no transactions, so outlets can still be flagged.
    """
    daily_measures = materialize(
        normalize(feeds, "outlet_code")
        .filter(f"{FIRST_DELIVERY} AND outlet_code <> ''")
        .groupBy("outlet_code", "statement_date")
        .agg(*(expr(sql).alias(name) for name, sql in MEASURES.items()))
    )
    transaction_count, total_turnover, date_count = daily_measures.selectExpr(
        "sum(transactions)", "DOUBLE(sum(turnover))", "count(DISTINCT statement_date)"
    ).first()
    last_date = max(collect_statement_dates(feeds), default=None)
    avg_daily_volume = (transaction_count or 0) / (date_count or 1)
    avg_amount = total_turnover / transaction_count if total_turnover else 1.0
    # The "tide" column is the ratio of the day's network-wide volume to the daily average. With one
    # row per statement date, this table is small enough to broadcast.
    volume_factors = daily_measures.groupBy("statement_date").agg(
        ((nullif(F.sum("transactions"), lit(0)) + 1) / (avg_daily_volume + 1)).alias(
            "tide"
        )
    )
    # Measures are compared on a square-root scale, where a Poisson count has a standard deviation
    # of about 0.5. That is the floor, raised for measures whose rows arrive or fail in batches.
    min_stddev = {"transactions": 0.75, "refunds": 0.5, "breaks": 1.5}
    min_stddev["turnover"] = avg_amount**0.5
    max_deviation = greatest(
        *(_robust_z_score(name, min_stddev[name]) for name in MEASURES)
    )
    scored = (
        _fill_missing_days(daily_measures, last_date)
        .join(broadcast(volume_factors), "statement_date", "left")
        .fillna({"tide": 1.0})
        .withColumn("worst", max_deviation)
        .select("outlet_code", "statement_date", *MEASURES, "worst.*")
        .withColumn("unusual", col("score") >= anomaly_threshold)
    )
    order_by = [desc("score"), "outlet_code", "statement_date"]
    return add_row_numbers(materialize(scored), order_by, "place").select(
        "place", *scored.columns
    )


def _fill_missing_days(
    daily_measures: DataFrame, last_date: dt.date | None
) -> DataFrame:
    next_date = lead("statement_date").over(
        Window.partitionBy("outlet_code").orderBy("statement_date")
    )
    end_exclusive = coalesce(next_date, date_add(lit(last_date), 1))
    return (
        daily_measures.withColumn("span", datediff(end_exclusive, "statement_date"))
        .selectExpr("*", "explode(sequence(0, span - 1)) AS later")
        .selectExpr(
            "outlet_code",
            "statement_date + later AS statement_date",
            *(f"IF(later = 0, {name}, 0) AS {name}" for name in MEASURES),
        )
    )


def _robust_z_score(measure: str, min_stddev: float) -> Column:
    """Score a daily measure against the outlet's quartiles, which are robust to outliers."""
    value = expr(f"sqrt({measure} / tide)")
    quartiles = percentile(value, [0.25, 0.5, 0.75]).over(
        Window.partitionBy("outlet_code")
    )
    trimean = (quartiles[0] + 2 * quartiles[1] + quartiles[2]) / 4
    # The interquartile range of a normal distribution is 1.349 standard deviations.
    stddev = greatest((quartiles[2] - quartiles[0]) / 1.349, min_stddev / sqrt("tide"))
    return struct(
        (F.abs(value - trimean) / stddev).alias("score"),
        lit(measure).alias("reason"),
        (F.pow(trimean, 2) * col("tide")).alias("expected"),
    )
