"""Test the two matching jobs that have no SQL equivalent against brute-force results."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from crossfoot.plans.matching.queries import offsetting_breaks, split_payment_match
from tests.support.brute_force import greedy_offset_pairs, min_subset_size
from tests.support.feeds import date_at_offset, ledger, loyalty, partner
from tests.support.tables import (
    assert_same_rows,
    to_row_multiset,
    fetch_sql_records,
    write_tables,
)


@pytest.fixture(scope="module")
def built(tmp_path_factory):
    rng = random.Random(17)

    def make_common_fields():
        return {
            "status": rng.choice(["UNMATCHED"] * 8 + ["MATCHED", None]),
            "outlet_code": rng.choice(["01"] * 6 + ["02", "", None]),
            "statement_date": date_at_offset(rng.randrange(2)),
        }

    def make_amount(max_half_units):
        return rng.choice(
            [str(rng.randint(-max_half_units // 4, max_half_units) / 2)] * 12
            + [None, "tbc"]
        )

    def make_unreferenced_payment():
        item_id = rng.choice([f"{rng.randrange(60):03}"] * 9 + [None])
        return loyalty(
            rng.choice(["", None]),
            make_amount(150),
            p_transactionid=item_id,
            **make_common_fields(),
        )

    rows_by_feed = {
        "ledger": [
            ledger(f"R{rng.randrange(200)}", make_amount(400), **make_common_fields())
            for _ in range(250)
        ],
        "loyalty": [
            loyalty(f"R{rng.randrange(90)}", make_amount(20), **make_common_fields())
            for _ in range(120)
        ],
        "partner": [
            partner(f"R{rng.randrange(90)}", make_amount(20), **make_common_fields())
            for _ in range(120)
        ],
    }
    rows_by_feed["loyalty"] += [make_unreferenced_payment() for _ in range(50)] * 2
    return write_tables(tmp_path_factory.mktemp("explanations"), **rows_by_feed)


@pytest.fixture(params=["supplied", "built", "built, split"])
def folder(request, supplied, built, group_limit):
    group_limit(25 if "split" in request.param else None)
    return supplied(0.01) if request.param == "supplied" else built


def test_offsetting_breaks(spark, folder):
    groups = defaultdict(dict)
    for row in fetch_sql_records("daily_positions", folder):
        if row["is_open"] and row["outlet_code"]:
            difference = (row["loyalty_amount"] or 0) - (row["partner_amount"] or 0)
            groups[row["statement_date"], row["outlet_code"]][
                row["reference"]
            ] = difference
    expected = [
        (
            date,
            positive_ref,
            negative_ref,
            outlet,
            float(group[positive_ref]),
            float(abs(group[positive_ref] + group[negative_ref])),
        )
        for (date, outlet), group in groups.items()
        for positive_ref, negative_ref in greedy_offset_pairs(group)
    ]
    assert expected
    assert_same_rows(to_row_multiset(offsetting_breaks(spark, folder)), expected)


def test_split_payments(spark, folder):
    rows = fetch_sql_records("valid_rows", folder)
    loyalty_keys = {
        (row["statement_date"], row["reference"])
        for row in rows
        if row["feed"] == "loyalty"
    }
    ledger_totals = defaultdict(int)
    unreferenced_payments = defaultdict(set)
    for row in rows:
        date = row["statement_date"]
        outlet = row["outlet_code"]
        reference = row["reference"]
        if row["matching_status"] != "UNMATCHED" or not outlet:
            continue
        if (
            row["feed"] == "ledger"
            and reference
            and (date, reference) not in loyalty_keys
        ):
            ledger_totals[date, outlet, reference] += row["amount"]
        if row["feed"] == "loyalty" and not reference and row["item_id"].strip("0"):
            unreferenced_payments[date, outlet].add((row["item_id"], row["amount"]))
    expected = [
        (
            *key,
            float(total),
            min_subset_size(
                [amount for _, amount in unreferenced_payments[key[:2]]], total
            ),
        )
        for key, total in ledger_totals.items()
    ]
    assert {row[-1] for row in expected} >= {None, 1, 2}

    actual = split_payment_match(spark, folder).collect()
    assert_same_rows((row[:5] for row in actual), expected)
    for row in actual:
        solutions = {
            ",".join(item_id for item_id, _ in subset)
            for subset in combinations(
                sorted(unreferenced_payments[row[:2]]), row.set_size or 1
            )
            if sum(amount for _, amount in subset) == ledger_totals[row[:3]]
        }
        assert row.transaction_ids in (solutions or {None})
