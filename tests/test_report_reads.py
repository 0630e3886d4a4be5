"""Test that each report step scans only the rows it needs. All test data is synthetic."""

import pytest

from crossfoot.operators.lookups import MAX_INLINE_ROWS
from crossfoot.plans.report import summary
from crossfoot.plans.report.prepared import prepare_feeds
from crossfoot.plans.report.summary import totals_of
from crossfoot.sizing import WRITERS_SETTING
from crossfoot.sources.feeds import read_feeds, read_source_names
from tests.support.feeds import BASE_DATE, date_at_offset, ledger
from tests.support.tables import to_row_multiset
from tests.support.worked import M, U

EDGE_CASE_LEDGER = [
    *[ledger("OPEN", status=U)] * 3,
    *[ledger("BAD", "1,2", status=U)] * 2,
    ledger(None, "tbc", status=None, statement_date=date_at_offset(1)),
    ledger("DONE", status=M),
    ledger("OPEN", status=None),
    ledger(None, status=U),
    ledger("", status=U),
]


def read_and_prepare_feeds(spark, data_dir):
    return prepare_feeds(
        read_feeds(spark, data_dir), read_source_names(spark, data_dir)
    )


def count_scanned_rows(df):
    """Execute a shuffle-free plan and return the total output row count of its scan nodes."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(n).longMetric("numOutputRows").value() for n in range(scans.size())
    )


def test_staged_open_and_invalid_rows_are_scanned_separately(spark, tables):
    prepared = read_and_prepare_feeds(spark, tables(ledger=EDGE_CASE_LEDGER))
    assert count_scanned_rows(prepared.invalid_rows()) == 3
    assert (
        count_scanned_rows(prepared.feeds["ledger"].rows.filter("kind = 'open'")) == 3
    )
    assert spark.conf.get(WRITERS_SETTING, None) is None


def test_preserves_null_blank_and_duplicate_rows(spark, tables):
    prepared = read_and_prepare_feeds(spark, tables(ledger=EDGE_CASE_LEDGER))
    assert to_row_multiset(
        prepared.detail("ledger"), "reference", "matching_status"
    ) == {
        ("OPEN", U): 3,
        ("DONE", M): 1,
        ("OPEN", ""): 1,
        ("", U): 2,
    }
    assert to_row_multiset(prepared.invalid_rows(), "reference") == {
        ("BAD",): 2,
        (None,): 1,
    }
    assert prepared.dates == {BASE_DATE: 7, date_at_offset(1): 0}
    assert prepared.detail("partner").isEmpty()


def test_totals_scan_staged_open_rows_but_not_staged_invalid_rows(
    spark, tables, monkeypatch
):
    data_dir = tables(ledger=EDGE_CASE_LEDGER)
    captured_dfs = []

    def spy_totals_of(df):
        captured_dfs.append(df)
        return totals_of(df)

    monkeypatch.setattr(summary, "totals_of", spy_totals_of)
    totals_df = read_and_prepare_feeds(spark, data_dir).totals
    assert [count_scanned_rows(df) for df in captured_dfs] == [
        len(EDGE_CASE_LEDGER) + 3
    ]
    assert to_row_multiset(
        totals_df, "reference", "matching_status", "rows", "amount"
    ) == {
        ("OPEN", U, 3, 30): 1,
        ("DONE", M, 1, 10): 1,
        ("OPEN", "", 1, 10): 1,
        ("", U, 2, 20): 1,
    }


def test_small_lookup_is_not_rescanned_for_details(spark, tables):
    prepared = read_and_prepare_feeds(spark, tables(ledger=[ledger()]))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "naming-sources")
    try:
        detail_df = prepared.detail("ledger")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert to_row_multiset(detail_df, "source_name") == {("Ledger",): 1}
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("naming-sources")


@pytest.mark.parametrize(
    ("entries", "name"),
    [
        ([], ""),
        ([("s1", None)], ""),
        ([(None, "Nobody"), ("s1", "Old"), ("s1", "New"), ("s1", None)], "New"),
        ([(f"s{n}", f"Name {n}") for n in range(MAX_INLINE_ROWS + 1)], "Name 1"),
    ],
)
def test_totals_and_details_resolve_same_source_names_for_edge_case_lookups(
    spark, tables, entries, name
):
    sources = [{"source_id": key, "source_name": value} for key, value in entries]
    data_dir = tables(ledger=[ledger(), ledger(source_id=None)], sources=sources)
    prepared = read_and_prepare_feeds(spark, data_dir)
    assert sorted(row.source_name for row in prepared.detail("ledger").collect()) == [
        "",
        name,
    ]
    assert {row.source_name for row in prepared.totals.collect()} == {"", name}
