"""Stored tables must give the same result however loads are batched, replayed or interrupted."""

from itertools import groupby
from operator import itemgetter

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crossfoot.errors import UnwritableOutputError
from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.current.cases import CaseTable
from crossfoot.plans.current.history import StatusHistory
from crossfoot.plans.current.queries import upsert_settlements
from crossfoot.plans.current.transactions import SettlementTable, TransactionTable
from crossfoot.sinks.merged_table import MergedTable, list_superseded_folders
from crossfoot.sources.feeds import FEEDS, on_dates, read_feeds, collect_statement_dates
from crossfoot.sources.mailbox import read_messages
from tests.support.feeds import date_at_offset
from tests.support.tables import (
    assert_matches_sql,
    assert_same_rows,
    to_row_multiset,
    fetch_sql_records,
)


def make_sums_table(spark, folder):
    def sum_by_key(df):
        return df.groupBy("k").agg(F.sum("n").alias("n"))

    return MergedTable(
        spark, str(folder), "k bigint, n bigint", sum_by_key, col("k") % 3
    )


def count_written_rows(spark, folder, load_id):
    return spark.read.parquet(f"{folder}/load={load_id}").count()


def test_merge_is_atomic_and_writes_only_changed_rows(spark, tmp_path):
    table = make_sums_table(spark, tmp_path)

    def merge_range(key_range, value_expr="1L", load_id=None):
        table.merge(
            spark.range(*key_range).selectExpr("id AS k", f"{value_expr} AS n"), load_id
        )

    merge_range((0, 6))
    with pytest.raises((Py4JJavaError, PySparkException)):
        merge_range((0, 6), value_expr="BIGINT(raise_error('stopped on purpose'))")
    # Simulate a writer that crashed after moving its files but before writing the success marker.
    uncommitted_dir = tmp_path / "load=1" / "part=0"
    uncommitted_dir.mkdir(parents=True)
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert to_row_multiset(table.read()) == {(k, 1): 1 for k in range(6)}

    merge_range((4, 5), load_id=1)
    merge_range((4, 5), load_id=1)
    assert to_row_multiset(table.read()) == {(k, 1 + (k == 4)): 1 for k in range(6)}
    assert to_row_multiset(table.read([1, 7])) == {(1, 1): 1, (4, 2): 1}
    assert count_written_rows(spark, tmp_path, 1) == 1
    with pytest.raises(UnwritableOutputError, match="lost"):
        merge_range((4, 5), load_id=3)


def test_every_tenth_load_compacts_earlier_loads(spark, tmp_path):
    table = make_sums_table(spark, tmp_path)
    for _ in range(12):
        table.merge(spark.sql("SELECT 0L AS k, 1L AS n"))
    assert to_row_multiset(table.read()) == {(0, 12): 1}
    assert len(table.read().inputFiles()) == 3
    superseded_folders = [f"{tmp_path}/load={load_id}/part=0" for load_id in range(9)]
    assert sorted(list_superseded_folders(spark, table.path)) == superseded_folders


@pytest.mark.parametrize("stored", [TransactionTable, StatusHistory])
def test_incremental_load_writes_only_the_new_day(spark, supplied, tmp_path, stored):
    feeds = read_feeds(spark, supplied(0.01))
    *earlier_dates, last_date = collect_statement_dates(feeds)
    table = stored(spark, str(tmp_path))
    for batch_dates in (earlier_dates, [last_date]):
        table.load(on_dates(feeds, batch_dates))
    assert (
        0
        < count_written_rows(spark, tmp_path, 1)
        < 0.05 * count_written_rows(spark, tmp_path, 0)
    )


def compute_cases_sequentially(rows):
    """Yield the expected cases by applying each reference's statements in date order."""
    rows = [row for row in rows if row["reference"] and row["carry_forward"] != "Y"]
    rows.sort(key=itemgetter("reference", "statement_date"))
    for reference, reference_rows in groupby(rows, itemgetter("reference")):
        case_rows = []
        for date, daily_rows in groupby(reference_rows, itemgetter("statement_date")):
            case_rows += daily_rows
            feed_amounts = [
                [row["amount"] for row in case_rows if row["feed"] == feed]
                for feed in FEEDS
            ]
            sums = [
                round(sum(amounts), 4) if amounts else None for amounts in feed_amounts
            ]
            if None not in sums and round(max(sums) - min(sums), 4) <= 1:
                yield reference, case_rows[0]["statement_date"], date, len(
                    case_rows
                ), *sums
                case_rows = []
        if case_rows:
            yield reference, case_rows[0]["statement_date"], None, len(case_rows), *sums


def test_case_table_handles_uneven_and_replayed_loads(spark, supplied, tmp_path):
    feeds = read_feeds(spark, supplied(0.01))
    dates = collect_statement_dates(feeds)
    cases = CaseTable(spark, str(tmp_path))
    for batch_dates in (dates[:30], dates[30:31], dates[30:31], dates[20:], dates[:3]):
        cases.load(on_dates(feeds, batch_dates))
    expected = compute_cases_sequentially(
        fetch_sql_records("normalize_feeds", supplied(0.01))
    )
    assert_same_rows(to_row_multiset(cast_decimals_to_double(cases.read())), expected)


def test_transaction_upsert_is_idempotent_and_order_independent(
    spark, awkward, tmp_path
):
    feeds = read_feeds(spark, awkward, "loyalty")
    dates = collect_statement_dates(feeds)
    table = TransactionTable(spark, str(tmp_path))
    for batch_dates in (dates[6:], dates[:2], dates[1:7], dates[:2]):
        table.load(on_dates(feeds, batch_dates))
    assert_matches_sql(
        cast_decimals_to_double(table.read()), "upsert_current_transactions", awkward
    )


def test_settlement_upsert_handles_overlapping_and_failed_loads(
    spark, awkward, tmp_path, monkeypatch
):
    messages = read_messages(spark, awkward)
    table = SettlementTable(spark, str(tmp_path))
    table.load(messages.filter("message_seq > 600"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "merge", lambda *_: 1 / 0)
        table.load(messages)
    for predicate in ("message_seq % 2 = 0", "true", "message_seq > 600"):
        table.load(messages.filter(predicate))
    single_load_df = upsert_settlements(spark, awkward, loads=1)
    assert_same_rows(
        to_row_multiset(cast_decimals_to_double(table.read())),
        to_row_multiset(single_load_df),
    )


def test_status_history_handles_uneven_and_replayed_loads(spark, awkward, tmp_path):
    feeds = read_feeds(spark, awkward)
    dates = collect_statement_dates(feeds)
    history = StatusHistory(spark, str(tmp_path))
    for batch_dates in (
        dates[:3],
        dates[3:4],
        dates[3:4],
        dates[2:8],
        dates[8:],
        dates[:3],
    ):
        history.load(on_dates(feeds, batch_dates))
    assert_matches_sql(history.read(), "reference_status_history", awkward)

    positions = fetch_sql_records("daily_positions", awkward)
    positions.sort(key=lambda row: row["statement_date"])
    last_known = {
        r["reference"]: r["is_open"]
        for r in positions
        if r["statement_date"] <= date_at_offset(3)
    }
    as_of_df = history.as_of(date_at_offset(3)).selectExpr(
        "reference", "state = 'open'"
    )
    assert_same_rows(to_row_multiset(as_of_df), last_known.items())
