"""Entry points that run the trend jobs on a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.trends import accruals, rates
from crossfoot.sources.feeds import read_feeds, read_source_names


def match_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily and rolling seven-day match rates for each feed."""
    return rates.compute_daily_match_rates(read_feeds(spark, data_dir))


def unmatched_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate unmatched transactions in a cube over source, payment mode and terminal status."""
    feeds = read_feeds(spark, data_dir, "loyalty")
    return cast_decimals_to_double(
        rates.summarize_unmatched_by_cause(feeds, read_source_names(spark, data_dir))
    )


def accrual_running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each outlet's running balance of amounts accrued but not posted."""
    feeds = read_feeds(spark, data_dir, "ledger", "loyalty")
    return cast_decimals_to_double(accruals.compute_unposted_balances(feeds))


def month_end_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's amounts posted in the same month, in a later month, or not at all."""
    return cast_decimals_to_double(
        accruals.summarize_by_posting_month(
            read_feeds(spark, data_dir, "ledger", "loyalty")
        )
    )
