"""Forecast row counts per source to help detect incomplete or duplicate deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    datediff,
    expr,
    greatest,
    lit,
    try_divide,
)

from crossfoot.plans.feeds.normalize import FIRST_DELIVERY, normalize, with_source_name
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

FORECAST_DAYS = 7
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 56
# Ridge penalty, since a trend fitted on a short history is mostly noise. Added to the variance of
# the day index, it halves the slope for two weeks of data and barely affects it for two months.
TREND_DAMPING = 16


def forecast_volume(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Forecast the last week's first-delivery counts per feed and source from earlier days.

    The forecast is a linear trend times a weekday factor, both weighted towards recent days.
    """
    series_keys = ("feed", "source_name")
    first_deliveries = with_source_name(
        normalize(feeds).filter(FIRST_DELIVERY), source_names
    )
    counts = materialize(
        first_deliveries.groupBy(*series_keys, "statement_date").count()
    )
    min_date, max_date = counts.selectExpr(
        "min(statement_date)", "max(statement_date)"
    ).first()
    training_days = (max_date - min_date).days + 1 - FORECAST_DAYS if max_date else 0

    # Day 0 is the first forecast day. Missing days in each series are filled with a count of 0.
    counts = counts.withColumn(
        "day", datediff("statement_date", lit(min_date)) - training_days
    )
    dense_counts = (
        counts.filter("day < 0")
        .select(*series_keys)
        .distinct()
        .selectExpr(
            "*", f"explode(sequence({-training_days}, {FORECAST_DAYS - 1})) AS day"
        )
        .join(counts, [*series_keys, "day"], "left")
        .selectExpr(
            *series_keys,
            "day",
            "coalesce(count, 0) AS actual_count",
            f"IF(day < 0, pow(2, day / {HALF_LIFE_DAYS}), 0) AS weight",
        )
    )
    series_window = _full_series_window(*series_keys)

    def weighted_mean(value_sql: str, window: WindowSpec = series_window) -> Column:
        weighted_sum = expr(f"sum(weight * {value_sql})")
        return try_divide(weighted_sum.over(window), F.sum("weight").over(window))

    weekday_mean = weighted_mean(
        "actual_count", _full_series_window(*series_keys, expr("pmod(day, 7)"))
    )
    slope = weighted_mean("offset * adjusted") / (
        weighted_mean("offset * offset") + TREND_DAMPING
    )
    trend = weighted_mean("adjusted") + col("offset") * slope
    return (
        dense_counts.withColumn(
            "factor",
            coalesce(try_divide(weekday_mean, weighted_mean("actual_count")), lit(1)),
        )
        # Downweight low-volume weekdays, which give noisier estimates of the series level.
        .withColumn("weight", expr("weight * factor"))
        .withColumn("adjusted", expr("try_divide(actual_count, factor)"))
        .withColumn("offset", col("day") - weighted_mean("day"))
        .withColumn("forecast_count", greatest(trend * col("factor"), lit(0.0)))
        .filter("day >= 0")
        .withColumn(
            "statement_date", date_add(lit(min_date), col("day") + training_days)
        )
        .select(*series_keys, "statement_date", "actual_count", "forecast_count")
    )


def _full_series_window(*keys: Column | str) -> WindowSpec:
    """Return an unbounded window, ordered by day to keep floating-point sums deterministic."""
    unbounded = (Window.unboundedPreceding, Window.unboundedFollowing)
    return Window.partitionBy(*keys).orderBy("day").rowsBetween(*unbounded)
