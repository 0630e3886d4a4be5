"""Test the physical plan properties that scalability depends on."""

import re

import pytest

from crossfoot.catalog import QUERIES
from crossfoot.operators.range_sort import compute_balanced_ranges
from crossfoot.operators.skew import find_heavy_keys_from_totals, sample_totals
from crossfoot.plans.report.prepared import prepare_feeds
from crossfoot.plans.report.summary import build_total_summary
from crossfoot.sources.feeds import on_dates, read_feeds, read_source_names
from tests.support.feeds import BASE_DATE, ledger
from tests.support.tables import to_row_multiset


@pytest.fixture
def plan(spark, awkward, capsys):
    def explain(query):
        spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
        (QUERIES[query](spark, awkward) if isinstance(query, str) else query).explain()
        spark.conf.unset("spark.sql.maxMetadataStringLength")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "recon_summary",
        "recon_summary_total",
        "recon_transaction_detail",
        "month_end_cutoff",
    ],
)
def test_reconciliation_stays_distributed_and_in_the_jvm(plan, name):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan(name)
    )


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("normalize_feeds", 0),
        ("three_way_match_audit", 1),
        ("pairwise_bill_match", 1),
        ("duplicate_transactions", 1),
        ("recon_summary_total", 2),
    ],
)
def test_shuffle_count(plan, name, shuffles):
    assert plan(name).count("Exchange ") == shuffles


def test_columns_are_pruned_and_parsed_once(plan):
    plan_text = plan("total_amount")
    assert (
        "ReadSchema: struct<p_transactiondate:string,dc_net_amount:string>" in plan_text
    )
    assert plan_text.count("as timestamp_ntz") == 1


def test_date_filter_is_pushed_down_to_all_three_scans(spark, awkward, plan):
    plan_text = plan(
        build_total_summary(on_dates(read_feeds(spark, awkward), [BASE_DATE]))
    )
    assert plan_text.count("EqualTo(statement_date,2024-02-01)") == 3


def test_message_bodies_are_parsed_once_after_headers_without_a_join(plan):
    plan_text = plan("missed_deliveries")
    assert re.findall(r"parse_batch\((raw_message|cast)", plan_text) == [
        "raw_message",
        "cast",
    ]
    assert "Join" not in plan_text


def test_worklist_applies_window_group_limit_before_shuffle(plan):
    assert re.search(r"WindowGroupLimit .* Partial", plan("action_worklist"))


def test_summary_windows_share_one_shuffle_and_one_sort(plan):
    plan_text = plan("recon_summary")
    assert (plan_text.count("Exchange "), plan_text.count("Sort [")) == (2, 1)


def test_report_stages_only_open_and_invalid_rows(spark, tables):
    data_dir = tables(
        ledger=[ledger("R1"), ledger("R2", status="UNMATCHED"), ledger("R3", "1,2")]
    )
    feeds = read_feeds(spark, data_dir)
    ledger_df = (
        prepare_feeds(feeds, read_source_names(spark, data_dir)).feeds["ledger"].rows
    )
    assert to_row_multiset(ledger_df, "kind") == {
        ("other",): 1,
        ("open",): 1,
        ("invalid",): 1,
    }
    staged_files = set(ledger_df.inputFiles()) - set(feeds["ledger"].inputFiles())
    assert to_row_multiset(spark.read.parquet(*staged_files), "reference") == {
        ("R2",): 1,
        ("R3",): 1,
    }
    assert set(ledger_df.filter("kind = 'open'").inputFiles()) == staged_files


def test_range_partitioning_avoids_interpreted_lambdas(spark, plan, group_limit):
    group_limit(100)
    df = spark.range(700).selectExpr(
        "IF(id % 2 = 0, 9, id * 37 % 101) AS key", "1 AS weight"
    )
    sorted_df = compute_balanced_ranges(df, ["key"], "weight", 700).sort(df, ["key"])
    assert (
        "lambdafunction" not in plan(sorted_df) and sorted_df.rdd.getNumPartitions() > 1
    )
    assert sorted_df.collect() == sorted(df.collect())


def test_skewed_keys_are_detected_from_sampled_totals(spark):
    totals_df = spark.range(300_000).selectExpr(
        "IF(id % 2 = 1, 1, id) AS key", "IF(id = 0, 250000, 2) AS rows"
    )
    sample_df = sample_totals(totals_df, "rows")
    assert sample_df.count() < 1_000
    estimated, exact = (
        find_heavy_keys_from_totals(df, ["key"], "rows")
        for df in (sample_df, totals_df)
    )
    assert len(estimated) == 2 and estimated.keys() == exact.keys()
