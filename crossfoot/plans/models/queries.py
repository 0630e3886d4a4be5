"""Entry points that train and apply the models on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.models import linkage, outlets, risks, volumes
from crossfoot.sources.feeds import read_feeds, read_source_names


def predict_unmatched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent transaction fails to match."""
    return cast_decimals_to_double(
        risks.score_unmatched_risk(read_feeds(spark, data_dir, "loyalty"))
    )


def predict_break_clearance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent break clears on its own within three days."""
    return risks.score_clearance_probability(read_feeds(spark, data_dir))


def learned_bill_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each recent bill to its transaction without using the bill number."""
    return cast_decimals_to_double(
        linkage.link_bills(read_feeds(spark, data_dir, "loyalty", "partner"))
    )


def forecast_feed_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and forecast row counts per source for the last seven days."""
    return volumes.forecast_volume(
        read_feeds(spark, data_dir), read_source_names(spark, data_dir)
    )


def unusual_outlet_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all outlet-days, most anomalous first."""
    return cast_decimals_to_double(
        outlets.rank_outlet_days(read_feeds(spark, data_dir))
    )
