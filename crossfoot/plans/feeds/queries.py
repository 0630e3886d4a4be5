"""Entry points that run the feed jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.feeds import normalize, quality, quarantine
from crossfoot.sources.feeds import (
    read_feeds,
    read_source_names,
    collect_statement_dates,
)
from crossfoot.workspace import new_output_folder


def normalize_feeds(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the valid rows of all feeds in the common typed schema."""
    feeds = read_feeds(spark, data_dir)
    source_names = read_source_names(spark, data_dir)
    return cast_decimals_to_double(
        normalize.build_normalized_table(feeds, source_names, strict)
    )


def quarantine_feed_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the invalid rows of all feeds and return quarantined rows with error flags."""
    output_dir = output_dir or new_output_folder(spark, "quarantine")
    feeds = read_feeds(spark, data_dir)
    parsed = quarantine.parse_with_raw_values(feeds)
    quarantine.write_quarantine(parsed, output_dir, collect_statement_dates(feeds))
    return quarantine.read_quarantine(spark, output_dir).drop("reason", "raw_columns")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column."""
    return quality.profile_columns(read_feeds(spark, data_dir))


def feed_file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals per delivered file, for comparison with the sender's totals."""
    return cast_decimals_to_double(
        quality.compute_control_totals(read_feeds(spark, data_dir))
    )


def unmapped_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the source ids that have no name in the lookup table."""
    return quality.find_unmapped_sources(
        read_feeds(spark, data_dir), read_source_names(spark, data_dir)
    )


def reference_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reference's first seen date per feed and the feeds it is missing from."""
    return quality.get_first_seen_dates(read_feeds(spark, data_dir))


def status_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return references with more than one matching status on a statement."""
    return quality.find_conflicting_statuses(read_feeds(spark, data_dir))
