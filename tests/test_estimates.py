"""Test that each estimate is within its error bound of the exact result."""

import datetime as dt
from collections import Counter, defaultdict

import pytest

from crossfoot.plans.estimates import distributions, queries, references
from crossfoot.sources.feeds import FEEDS, on_dates, read_feeds
from tests.support.feeds import date_at_offset
from tests.support.tables import fetch_sql_records


@pytest.fixture(scope="module", params=["supplied", "awkward"])
def folder(request, supplied, awkward):
    return supplied(0.01) if request.param == "supplied" else awkward


@pytest.fixture(scope="module")
def rows(folder):
    return fetch_sql_records("normalize_feeds", folder)


def test_distinct_references(spark, folder, rows):
    refs_by_group = defaultdict(list)
    for row in filter(lambda row: row["reference"], rows):
        week_start = row["statement_date"] - dt.timedelta(
            row["statement_date"].weekday()
        )
        for feed in (row["feed"], "all"):
            for period in (str(week_start), "all"):
                refs_by_group[feed, period].append(row["reference"])
    estimated = queries.approx_distinct_references(spark, folder).collect()
    assert sorted(row[:3] for row in estimated) == sorted(
        (*k, len(v)) for k, v in refs_by_group.items()
    )
    for row in estimated:
        assert row.reference_estimate == pytest.approx(
            len(set(refs_by_group[row[:2]])), rel=0.05, abs=2
        )


def test_stored_sketches_support_date_range_queries_after_reloading_a_day(
    spark, awkward, tmp_path
):
    feeds = read_feeds(spark, awkward)
    sketches = references.DailySketches(spark, str(tmp_path))
    sketches.load(feeds)
    sketches.load(on_dates(feeds, [date_at_offset(0)]))
    rows = fetch_sql_records("normalize_feeds", awkward)
    rows_in_range = (
        row
        for row in rows
        if date_at_offset(-1) <= row["statement_date"] <= date_at_offset(2)
    )
    refs_in_range = [row["reference"] for row in rows_in_range if row["reference"]]
    total_row = (
        sketches.between(date_at_offset(-1), date_at_offset(2))
        .filter("feed = 'all'")
        .first()
    )
    assert (total_row.row_count, total_row.reference_estimate) == (
        len(refs_in_range),
        len(set(refs_in_range)),
    )


def test_feed_overlap(spark, folder, rows):
    refs_by_group = defaultdict(set)
    for row in filter(lambda row: row["reference"], rows):
        refs_by_group[f"{row['statement_date']:%Y-%m}", row["feed"]].add(
            row["reference"]
        )
    estimated = queries.approx_feed_overlap(spark, folder).collect()
    assert (
        len({row[:3] for row in estimated})
        == len(estimated)
        == 3 * len({m for m, _ in refs_by_group})
    )
    for month, feed_a, feed_b, *estimates in estimated:
        refs_a = refs_by_group[month, feed_a]
        refs_b = refs_by_group[month, feed_b]
        exact = [len(refs_a & refs_b), len(refs_a - refs_b), len(refs_b - refs_a)]
        assert estimates == pytest.approx(
            exact, abs=max(2, 0.02 * len(refs_a | refs_b))
        )


def test_unposted_references(spark, folder, rows):
    posted_refs = {row["reference"] for row in rows if row["feed"] == "ledger"} | {""}
    dates_by_ref = defaultdict(list)
    for row in rows:
        if row["feed"] == "loyalty" and row["reference"] not in posted_refs:
            dates_by_ref[row["reference"]].append(row["statement_date"])
    exact = {
        (reference, len(dates), min(dates)) for reference, dates in dates_by_ref.items()
    }
    assert sorted(
        references.find_unposted_references(read_feeds(spark, folder)).collect()
    ) == sorted(exact)


def test_gap_quantiles(spark, folder):
    gaps_by_month = defaultdict(list)
    for row in fetch_sql_records("three_way_match_audit", folder):
        if row["is_open"] and row["gap"] > 0:
            gaps_by_month[f"{row['statement_date']:%Y-%m}"].append(row["gap"])
    estimated = queries.approx_gap_quantiles(spark, folder).collect()
    expected = [
        (month, pct, len(gaps_by_month[month]))
        for month in gaps_by_month
        for pct in (10, 50, 90, 99)
    ]
    assert sorted(row[:3] for row in estimated) == sorted(expected)
    for month, pct, count, estimate in estimated:
        ranks = [
            rank
            for rank, gap in enumerate(sorted(gaps_by_month[month]), start=1)
            if gap == estimate
        ]
        assert min(abs(rank - count * pct / 100) for rank in ranks) <= 1 + count / 200


def test_heavy_hitters(spark, folder, rows):
    feed_counts = Counter(row["feed"] for row in rows)
    key_counts = Counter(
        (r["feed"], key, r[key]) for r in rows for key in ("reference", "outlet_code")
    )
    estimated = {
        row[:3]: row[3:] for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in key_counts.items() if count > 0.01 * feed_counts[key[0]]
    } <= estimated.keys()
    for key, (feed_rows, estimate) in estimated.items():
        assert feed_rows == feed_counts[key[0]] and key_counts[key] >= 0.005 * feed_rows
        assert abs(estimate - key_counts[key]) <= 0.005 * feed_rows


def test_error_bounds_hold_at_high_cardinality(spark):
    """Use enough distinct references that no sketch remains in exact mode."""

    def build_feed_df(name, start_id):
        spec = FEEDS[name]
        reference_expr = (
            "IF(id % 90 = 0, 'HEAVY', IF(id % 210 = 1, 'LIGHT', 'R' || id))"
        )
        column_exprs = {
            "statement_date": "DATE '2024-02-01'",
            spec.reference: reference_expr,
        }
        columns = [*spec.required.values(), "outlet_code"]
        df = spark.range(start_id, start_id + 600_000)
        return df.selectExpr(
            *(f"{column_exprs.get(column, repr(''))} AS {column}" for column in columns)
        )

    feeds = {
        "ledger": build_feed_df("ledger", 0),
        "loyalty": build_feed_df("loyalty", 200_000),
    }
    feeds["partner"] = build_feed_df("partner", 0)
    unique_fraction = 1 - 1 / 90 - 1 / 210

    overlap = (
        references.estimate_monthly_overlap(feeds).filter("feed_b = 'loyalty'").first()
    )
    exact = [
        400_000 * unique_fraction,
        200_000 * unique_fraction,
        200_000 * unique_fraction,
    ]
    assert list(overlap[3:]) == pytest.approx(
        exact, abs=0.02 * 800_000 * unique_fraction
    )
    unposted_count = sum(n % 90 != 0 and n % 210 != 1 for n in range(600_000, 800_000))
    assert references.find_unposted_references(feeds).count() == unposted_count
    heavy_hitters = (
        distributions.find_frequent_keys(feeds)
        .filter("key_name = 'reference'")
        .collect()
    )
    assert [row.key_value for row in heavy_hitters] == ["HEAVY"] * 3
    assert all(abs(row.row_estimate - 600_000 / 90) <= 3000 for row in heavy_hitters)
