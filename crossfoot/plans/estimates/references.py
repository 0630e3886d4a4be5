"""Reference metrics: distinct counts, overlap between feeds, and unposted references."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
)

from crossfoot.functions.dates import month_label, week_start
from crossfoot.operators.skew import merge_bucket
from crossfoot.plans.feeds.normalize import HAS_REFERENCE, normalize
from crossfoot.sinks.merged_table import MergedTable, make_latest_load_combiner
from crossfoot.sources.feeds import FEEDS, Feeds

# Log2 of the sketch sizes. The standard errors are 0.8% and 0.4% respectively.
COUNT_SKETCH_BITS = 14
OVERLAP_SKETCH_BITS = 16


class DailySketches:
    """Persisted HyperLogLog sketches of references, one per feed and statement date.

    Sketches can be merged without double-counting, so distinct counts can be estimated for any
    date range without rereading the feeds.
    """

    SCHEMA = (
        "feed string, statement_date date, row_count bigint, sketch binary, load_no int"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergedTable(
            spark,
            path,
            self.SCHEMA,
            make_latest_load_combiner("feed", "statement_date"),
        )

    def load(self, feeds: Feeds) -> None:
        """Build sketches from complete statements and upsert them by feed and statement date."""
        sketches = (
            normalize(feeds)
            .filter(HAS_REFERENCE)
            .groupBy("feed", "statement_date")
            .agg(
                count("*").alias("row_count"),
                hll_sketch_agg("reference", COUNT_SKETCH_BITS).alias("sketch"),
                lit(self._table.next_load()).alias("load_no"),
            )
        )
        self._table.merge(sketches)

    def between(self, start_date: dt.date, end_date: dt.date) -> DataFrame:
        """Count rows and estimate distinct references in a date range, per feed and for ``all``."""
        sketches = self._table.read().filter(
            col("statement_date").between(start_date, end_date)
        )
        return _estimate_distinct_counts(sketches, lit([f"{start_date}/{end_date}"]))

    def by_week(self) -> DataFrame:
        """Return the ``between`` metrics per week (labeled by its Monday) and for ``all`` time."""
        periods = array(week_start("statement_date").cast("string"), lit("all"))
        return _estimate_distinct_counts(self._table.read(), periods)


def _estimate_distinct_counts(sketches: DataFrame, periods: Column) -> DataFrame:
    return (
        sketches.withColumn("feed", expr("explode(array(feed, 'all'))"))
        .withColumn("period_label", explode(periods))
        .groupBy("feed", "period_label")
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("reference_estimate"),
        )
    )


def estimate_monthly_overlap(feeds: Feeds) -> DataFrame:
    """Estimate shared and exclusive references per month and feed pair using theta sketches."""

    def build_feed_sketch(feed: str) -> Column:
        feed_reference = expr(f"IF(feed = '{feed}', reference, NULL)")
        return theta_sketch_agg(feed_reference, OVERLAP_SKETCH_BITS).alias(feed)

    def estimate_overlap(a: str, b: str) -> Column:
        return struct(
            lit(a).alias("feed_a"),
            lit(b).alias("feed_b"),
            theta_sketch_estimate(theta_intersection(a, b)).alias("shared_estimate"),
            theta_sketch_estimate(theta_difference(a, b)).alias("only_a_estimate"),
            theta_sketch_estimate(theta_difference(b, a)).alias("only_b_estimate"),
        )

    return (
        normalize(feeds)
        .filter(HAS_REFERENCE)
        .select("*", trunc("statement_date", "month").alias("month"), merge_bucket())
        .groupBy("month", "lane")
        .agg(*map(build_feed_sketch, FEEDS))
        .groupBy("month")
        .agg(
            *(theta_union_agg(feed, OVERLAP_SKETCH_BITS).alias(feed) for feed in FEEDS)
        )
        .select(
            month_label("month").alias("statement_month"),
            inline(array(*(estimate_overlap(a, b) for a, b in combinations(FEEDS, 2)))),
        )
    )


def find_unposted_references(feeds: Feeds) -> DataFrame:
    """Return the loyalty references that never appear in the ledger.

    The result is exact and needs one shuffle of distinct references. Using a filter too large to
    broadcast would need more.
    """
    return (
        normalize(feeds, only=("ledger", "loyalty"))
        .filter(HAS_REFERENCE)
        .groupBy("reference")
        .agg(
            count("*").alias("row_count"),
            F.min("statement_date").alias("first_seen"),
            expr("bool_or(feed = 'ledger') AS is_posted"),
        )
        .filter("NOT is_posted")
        .drop("is_posted")
    )
