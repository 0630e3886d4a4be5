"""Test model accuracy on holdout data and check for target leakage."""

import random

import pytest
from pyspark.sql import functions as F

from crossfoot.plain_sql import load_statement
from crossfoot.plans.models import linkage, queries, risks, volumes
from crossfoot.sources.feeds import read_feeds, read_source_names
from tests.support.brute_force import area_under_roc
from tests.support.feeds import date_at_offset, loyalty, partner
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    run_sql,
    fetch_sql_records,
)

# The last days of the supplied tables are in every model's holdout set.
HOLDOUT_CONDITION = "statement_date > DATE '2024-03-01'"


@pytest.fixture
def feeds(spark, supplied):
    return read_feeds(spark, supplied(0.01))


def with_feed_columns(feeds, feed_name, **overrides):
    columns = {
        column: F.expr(f"IF({HOLDOUT_CONDITION}, {expr}, {column})")
        for column, expr in overrides.items()
    }
    return feeds | {feed_name: feeds[feed_name].withColumns(columns)}


SWAP_STATUS_EXPR = "decode(matching_status, 'MATCHED', 'UNMATCHED', 'UNMATCHED', 'MATCHED', matching_status)"


def test_unmatched_risk(feeds):
    scored_df = risks.score_unmatched_risk(feeds)
    assert (
        area_under_roc(
            *zip(*scored_df.select("unmatched", "risk").collect(), strict=True)
        )
        > 0.75
    )

    perturbed_feeds = with_feed_columns(
        feeds,
        "loyalty",
        matching_status=SWAP_STATUS_EXPR,
        partner_level_1_status="NULL",
    )
    rescored_df = risks.score_unmatched_risk(perturbed_feeds)
    assert_same_rows(
        to_row_multiset(rescored_df.drop("unmatched")),
        to_row_multiset(scored_df.drop("unmatched")),
    )


def test_clearance_probability(feeds, supplied):
    scored_df = risks.score_clearance_probability(feeds)
    labeled_rows = (
        scored_df.where("cleared IS NOT NULL")
        .select("cleared", "probability")
        .collect()
    )
    assert area_under_roc(*zip(*labeled_rows, strict=True)) > 0.75

    positions = fetch_sql_records("daily_positions", supplied(0.01))
    positions_by_key = {
        (row["statement_date"].toordinal(), row["reference"]): row for row in positions
    }
    last_day = max(positions_by_key)[0]
    matched_keys = {key for key, row in positions_by_key.items() if row["all_matched"]}

    def get_clearance_label(day, reference):
        return (
            any((day + k, reference) in matched_keys for k in (1, 2, 3))
            if day <= last_day - 3
            else None
        )

    expected = (
        (row["statement_date"], reference, get_clearance_label(day, reference))
        for (day, reference), row in positions_by_key.items()
        if row["is_open"] and day >= last_day - 13
    )
    assert_same_rows(to_row_multiset(scored_df.drop("probability")), expected)

    perturbed_feeds = with_feed_columns(
        feeds, "ledger", matching_status=SWAP_STATUS_EXPR, amount="'1'"
    )
    rescored_df = risks.score_clearance_probability(perturbed_feeds)
    before_df, after_df = (
        df.where(f"NOT {HOLDOUT_CONDITION}").drop("cleared")
        for df in (scored_df, rescored_df)
    )
    assert_same_rows(to_row_multiset(after_df), to_row_multiset(before_df))


def test_bill_linkage(feeds, supplied):
    rows = fetch_sql_records("normalize_feeds", supplied(0.01))
    loyalty_ids = {row["item_id"] for row in rows if row["feed"] == "loyalty"}
    linked_df = linkage.link_bills(feeds)
    labeled_rows = [
        r
        for r in linked_df.collect()
        if r.bill_number in loyalty_ids and r.bill_number.strip("0")
    ]
    is_correct = [row.transaction_id == row.bill_number for row in labeled_rows]
    assert sum(is_correct) > 0.95 * len(is_correct) > 2000

    perturbed_feeds = with_feed_columns(
        feeds, "partner", bill_number="'1'", matching_status="NULL"
    )
    relinked_df = linkage.link_bills(perturbed_feeds)
    assert_same_rows(
        to_row_multiset(relinked_df.drop("bill_number")),
        to_row_multiset(linked_df.drop("bill_number")),
    )


def test_volume_forecast(spark, supplied):
    feeds = read_feeds(spark, supplied(0.1))
    source_names = read_source_names(spark, supplied(0.1))
    forecast_df = volumes.forecast_volume(feeds, source_names)
    baseline = run_sql(
        f"SELECT feed, source_name, count(*) / 57 AS mean FROM ({load_statement('valid_rows')})"
        " WHERE carry_forward <> 'Y' AND statement_date < DATE '2024-02-28' GROUP BY ALL",
        supplied(0.1),
    )
    comparison_pdf = forecast_df.toPandas().merge(baseline.to_pandas())
    assert len(comparison_pdf) == forecast_df.count() == 7 * len(baseline)
    errors = (
        comparison_pdf[["forecast_count", "mean"]]
        .sub(comparison_pdf.actual_count, axis=0)
        .abs()
        .sum()
    )
    assert errors["forecast_count"] < 0.45 * errors["mean"]

    reforecast_df = volumes.forecast_volume(
        with_feed_columns(feeds, "ledger", carry_forward="'Y'"), source_names
    )
    assert_same_rows(
        to_row_multiset(reforecast_df.drop("actual_count")),
        to_row_multiset(forecast_df.drop("actual_count")),
    )


def test_forecast_matches_weekly_seasonality_with_zero_volume_days(spark, tables):
    rows = [
        loyalty(statement_date=date_at_offset(n))
        for n in range(36)
        for _ in range((6 - n) % 7)
    ]
    forecast = queries.forecast_feed_volume(spark, tables(loyalty=rows)).collect()
    assert sorted(row.actual_count for row in forecast) == list(range(7))
    assert all(
        row.forecast_count == pytest.approx(row.actual_count) for row in forecast
    )


def test_forecast_captures_trend_with_short_history(spark, tables):
    rows = [
        loyalty(statement_date=date_at_offset(n))
        for n in range(25)
        for _ in range(20 + n)
    ]
    forecast = queries.forecast_feed_volume(spark, tables(loyalty=rows)).collect()
    training_mean, holdout_mean = 20 + 17 / 2, 20 + 21
    assert (
        training_mean + 3
        < sum(row.forecast_count for row in forecast) / 7
        < holdout_mean
    )


def test_flags_trailing_and_network_wide_outages(spark, tables):
    outlet_days = {
        (f"{outlet:02}", date_at_offset(n)) for outlet in range(6) for n in range(21)
    }
    outages = {
        key
        for key in outlet_days
        if key[1] == date_at_offset(8)
        or (key[0] == "00" and key[1] > date_at_offset(17))
    }
    rows = [
        loyalty(outlet_code=code, statement_date=date)
        for code, date in outlet_days - outages
    ]
    ranked = queries.unusual_outlet_days(spark, tables(loyalty=rows * 40)).collect()
    assert len(ranked) == len(outlet_days)
    assert {
        (row.outlet_code, row.statement_date) for row in ranked if row.unusual
    } == outages


@pytest.mark.parametrize("limit", [None, 50])
def test_injected_anomalies_rank_first(spark, tables, group_limit, limit):
    rng = random.Random(19)
    anomalies = {
        ("00", 5): ("transactions", [{"amount": "15"}] * 150),
        ("01", 9): ("turnover", [{"amount": "3000"}] * 25),
        ("02", 11): ("refunds", [{"amount": "-100"}] * 25),
        ("03", 14): ("breaks", [{"status": "UNMATCHED"}] * 25),
        ("04", 17): ("transactions", []),
    }
    transactions, bills = [], []
    for outlet in (f"{n:02}" for n in range(12)):
        for n in range(21):
            _, row_overrides = anomalies.get(
                (outlet, n), (None, [{}] * rng.randint(22, 28))
            )
            for overrides in row_overrides:
                row = {
                    "amount": str(rng.randint(50, 150)),
                    "outlet_code": outlet,
                    **overrides,
                }
                transactions.append(loyalty(statement_date=date_at_offset(n), **row))
                bills.append(partner(statement_date=date_at_offset(n), **row))

    group_limit(limit)
    ranked = queries.unusual_outlet_days(
        spark, tables(loyalty=transactions, partner=bills)
    )
    ranked = sorted(ranked.collect())
    assert [row.place for row in ranked] == list(range(1, 12 * 21 + 1))
    assert [row.unusual for row in ranked] == [True] * 5 + [False] * (12 * 21 - 5)
    assert {
        (row.outlet_code, row.statement_date): row.reason for row in ranked[:5]
    } == {
        (outlet, date_at_offset(n)): reason
        for (outlet, n), (reason, _) in anomalies.items()
    }


@pytest.mark.parametrize("limit", [None, 8])
def test_every_edge_case_row_gets_a_prediction(spark, awkward, group_limit, limit):
    group_limit(limit)
    rows = fetch_sql_records("normalize_feeds", awkward)
    holdout_rows = [
        row
        for row in rows
        if row["statement_date"] > date_at_offset(6) and row["carry_forward"] != "Y"
    ]

    risk_df = queries.predict_unmatched(spark, awkward).where("risk BETWEEN 0 AND 1")
    output_columns = ("statement_date", "item_id", "amount")
    expected_transactions = (
        (*(row[name] for name in output_columns), row["matching_status"] == "UNMATCHED")
        for row in holdout_rows
        if row["feed"] == "loyalty"
        and row["matching_status"] in ("MATCHED", "UNMATCHED")
    )
    assert_same_rows(to_row_multiset(risk_df.drop("risk")), expected_transactions)

    links_df = queries.learned_bill_linkage(spark, awkward).where(
        "IF(transaction_id IS NULL, confidence IS NULL, confidence BETWEEN 0 AND 1)"
    )
    expected_bills = (
        (row["statement_date"], row["item_id"], row["reference"], row["amount"])
        for row in holdout_rows
        if row["feed"] == "partner"
    )
    assert_same_rows(
        to_row_multiset(links_df.drop("transaction_id", "confidence")), expected_bills
    )


def test_risk_defaults_to_one_half_without_history(spark, tables):
    scored_df = queries.predict_unmatched(
        spark, tables(loyalty=[loyalty(paymentcode=None)])
    )
    assert to_row_multiset(scored_df, "risk") == {(0.5,): 1}
