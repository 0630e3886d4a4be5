"""Entry points that run the break jobs on a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.breaks import audit, tracking
from crossfoot.sources.feeds import read_feeds


def three_way_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each reference's amounts in the three feeds against its upstream statuses."""
    return cast_decimals_to_double(audit.audit_matches(read_feeds(spark, data_dir)))


def carry_forward_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find items dropped while unmatched or carried forward without a previous-day record."""
    return cast_decimals_to_double(
        audit.find_carry_forward_errors(read_feeds(spark, data_dir))
    )


def open_break_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the age of each open reference."""
    return cast_decimals_to_double(tracking.compute_aging(read_feeds(spark, data_dir)))


def break_rollforward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rollforward of open reference counts."""
    return tracking.compute_rollforward(read_feeds(spark, data_dir))


def action_worklist(spark: SparkSession, data_dir: str, places: int = 20) -> DataFrame:
    """Return the largest breaks per statement and action, up to ``places`` for each."""
    return cast_decimals_to_double(
        tracking.build_worklist(read_feeds(spark, data_dir), places)
    )
