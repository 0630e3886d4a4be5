"""Approximate quantiles of break amounts and frequent keys (heavy hitters) per feed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    inline,
    lit,
    percentile_approx,
)

from crossfoot.functions.dates import month_label
from crossfoot.operators.skew import merge_bucket
from crossfoot.plans.breaks.audit import daily_positions
from crossfoot.plans.feeds.normalize import normalize
from crossfoot.sources.feeds import Feeds

_KEY_NAMES = ("reference", "outlet_code")


def estimate_gap_quantiles(
    feeds: Feeds, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate monthly percentiles of the nonzero gaps in open positions.

    Each estimate is an observed gap, with a relative rank error of at most 0.01%.
    """
    estimates = percentile_approx(
        col("gap").cast("double"), [pct / 100 for pct in percentiles]
    )
    return (
        daily_positions(normalize(feeds))
        .filter("is_open AND gap > 0")
        .groupBy(month_label("statement_date").alias("statement_month"))
        .agg(count("*").alias("break_count"), estimates.alias("gap_estimate"))
        .withColumn("pct", lit(list(percentiles)))
        .select(
            "statement_month", "break_count", inline(arrays_zip("pct", "gap_estimate"))
        )
        .select("statement_month", "pct", "break_count", "gap_estimate")
    )


def find_frequent_keys(feeds: Feeds, support: float = 0.01) -> DataFrame:
    """Find references and outlets whose fraction of a feed's rows exceeds ``support``.

    Keys below ``support / 2`` are never returned. The frequent-items sketch is sized for an error
    under ``support / 5``, so a threshold midway between the two bounds meets both guarantees.
    """
    threshold = 0.75 * support
    sketch_size = math.ceil(20 / support)
    k = math.ceil(2 / support)
    top_k_entries = ", ".join(
        f"'{key}', approx_top_k_estimate({key}, {k})" for key in _KEY_NAMES
    )
    return (
        normalize(feeds, "outlet_code")
        .select("feed", *_KEY_NAMES, merge_bucket())
        .groupBy("feed", "lane")
        .agg(
            count("*").alias("feed_rows"),
            *(
                expr(f"approx_top_k_accumulate({key}, {sketch_size}) AS {key}")
                for key in _KEY_NAMES
            ),
        )
        .groupBy("feed")
        .agg(
            F.sum("feed_rows").alias("feed_rows"),
            *(
                expr(f"approx_top_k_combine({key}, {sketch_size}) AS {key}")
                for key in _KEY_NAMES
            ),
        )
        .selectExpr(
            "feed",
            "feed_rows",
            f"explode(map({top_k_entries})) AS (key_name, frequent)",
        )
        .selectExpr("*", "inline(frequent) AS (key_value, row_estimate)")
        .filter(f"row_estimate > {threshold} * feed_rows")
        .select("feed", "key_name", "key_value", "feed_rows", "row_estimate")
    )
