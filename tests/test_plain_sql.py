"""Test that every job with a plain SQL equivalent returns exactly the same results as that SQL."""

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.operators.skew import GROUP_ROWS_SETTING
from crossfoot.plain_sql import list_statement_names
from tests.support.tables import assert_matches_sql, run_queries

QUERIES_WITH_SQL = [name for name in QUERIES if name in list_statement_names()]
# Jobs that use separate code paths for large and small groups.
SIZE_AWARE_QUERIES = [
    "recon_summary",
    "feed_totals",
    "three_way_remarks",
    "recon_transaction_detail",
    "reference_count_pages",
    "waterfall_match",
    "blank_reference_repair",
    "duplicate_transactions",
    "mistyped_reference_candidates",
    "settlement_groups",
    "correction_chains",
]


@pytest.fixture(scope="module")
def on_supplied(spark, supplied):
    return run_queries(spark, supplied(0.01), QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def on_awkward(spark, awkward):
    return run_queries(spark, awkward, QUERIES_WITH_SQL)


@pytest.fixture(scope="module")
def with_groups_split(spark, awkward):
    session = spark.newSession()
    session.conf.set(GROUP_ROWS_SETTING, "8")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return run_queries(session, awkward, SIZE_AWARE_QUERIES)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_supplied_tables(on_supplied, supplied, name):
    assert_matches_sql(on_supplied[name].result(), name, supplied(0.01))


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(on_awkward, awkward, name):
    assert_matches_sql(on_awkward[name].result(), name, awkward)


@pytest.mark.parametrize("name", SIZE_AWARE_QUERIES)
def test_matches_sql_when_skewed_groups_are_split(with_groups_split, awkward, name):
    assert_matches_sql(with_groups_split[name].result(), name, awkward)
