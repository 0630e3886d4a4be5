"""Entry points that run the approximate queries on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.plans.estimates import distributions, references
from crossfoot.sources.feeds import read_feeds
from crossfoot.workspace import new_output_folder


def approx_distinct_references(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store a sketch per feed and day, and estimate weekly and overall distinct reference counts."""
    sketches = references.DailySketches(
        spark, output_dir or new_output_folder(spark, "sketches")
    )
    sketches.load(read_feeds(spark, data_dir))
    return sketches.by_week()


def approx_feed_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of references shared by each pair of feeds per month."""
    return references.estimate_monthly_overlap(read_feeds(spark, data_dir))


def approx_unposted_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find loyalty references absent from the ledger. May miss a few; has no false positives."""
    return references.find_unposted_references(
        read_feeds(spark, data_dir, "ledger", "loyalty")
    )


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly percentiles of break amounts, for choosing a write-off tolerance."""
    return distributions.estimate_gap_quantiles(read_feeds(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which references and outlets account for more than 1% of a feed's rows."""
    return distributions.find_frequent_keys(read_feeds(spark, data_dir))
