"""Entry points for the matching jobs, which read their input tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.matching import bills, explanations, lineage
from crossfoot.sources.feeds import read_feeds


def pairwise_bill_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions to bills by id and validate the upstream pair statuses."""
    return cast_decimals_to_double(
        bills.match_by_id(read_feeds(spark, data_dir, *bills.SIDES))
    )


def waterfall_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match transactions to bills one-to-one using progressively looser rules."""
    return cast_decimals_to_double(
        bills.match_in_passes(read_feeds(spark, data_dir, *bills.SIDES))
    )


def blank_reference_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest references for transactions and bills with a blank reference."""
    return cast_decimals_to_double(
        bills.suggest_references(read_feeds(spark, data_dir, *bills.SIDES))
    )


def duplicate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate transactions booked within five minutes of each other."""
    return cast_decimals_to_double(
        bills.find_duplicate_transactions(read_feeds(spark, data_dir, "loyalty"))
    )


def mistyped_reference_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger references that are likely misspellings of loyalty references."""
    feeds = read_feeds(spark, data_dir, "ledger", "loyalty")
    return cast_decimals_to_double(explanations.find_misspelled_references(feeds))


def split_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched postings and any small set of unreferenced transactions summing to each."""
    feeds = read_feeds(spark, data_dir, "ledger", "loyalty")
    return cast_decimals_to_double(explanations.match_split_payments(feeds))


def offsetting_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of open references whose billing differences offset each other."""
    return cast_decimals_to_double(
        explanations.find_offsetting_breaks(read_feeds(spark, data_dir))
    )


def settlement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group references that must be reconciled together."""
    return lineage.group_linked_references(read_feeds(spark, data_dir))


def correction_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace every ledger document to its original posting."""
    return lineage.trace_document_origins(
        read_feeds(spark, data_dir, "ledger")["ledger"]
    )
