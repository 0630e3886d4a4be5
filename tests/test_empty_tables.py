"""Test that every query runs on empty input tables."""

import pytest

from crossfoot.catalog import QUERIES
from tests.support.tables import run_queries, write_tables

# Queries that return rows even for empty input: grand totals, and one profile row per column.
EMPTY_INPUT_ROW_COUNTS = {
    "total_amount": 1,
    "sample_row_with_count": 1,
    "unmatched_cube": 1,
    "feed_column_profile": 46,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    return run_queries(
        spark, write_tables(tmp_path_factory.mktemp("empty"), sources=[]), QUERIES
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_input(results, name):
    assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
