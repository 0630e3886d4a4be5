"""Small test cases with hand-computed results, covering the boundary conditions of every rule."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from crossfoot.catalog import QUERIES
from tests.support.feeds import BASE_DATE, date_at_offset, ledger, loyalty, partner
from tests.support.tables import assert_same_rows, to_row_multiset, write_tables
from tests.support.worked import OPEN, WORKED_EXAMPLE, M, U


class QueryCase(NamedTuple):
    """A query, its input tables, and the expected rows after filtering and column selection."""

    query: str
    tables: dict
    columns: str
    expected: list
    where: str = "true"


def on_day(offset, row):
    return row | {"statement_date": date_at_offset(offset)}


def three_way_rows(reference, amounts, status=M, **overrides):
    factory_amounts = zip((ledger, loyalty, partner), amounts, strict=True)
    return [
        [make_row(reference, amount, status, **overrides)] if amount else []
        for make_row, amount in factory_amounts
    ]


def feeds(*reference_rows):
    rows_per_feed = (
        sum(row_lists, []) for row_lists in zip(*reference_rows, strict=True)
    )
    return dict(zip(("ledger", "loyalty", "partner"), rows_per_feed, strict=True))


_ = None
LEDGER_MATCHED_REMARK = (
    "SAP Posting done - SAP , ALP and CAPILLARY Settlement File Matched correctly",
    "No Action Required",
)
DONE = (
    "SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly",
    "No Action Required",
)
AMOUNT_MISMATCH = (
    "SAP, ALP and CAPILLARY Amount Mismatched",
    "SAP, ALP and CAPILLARY need to check",
)
MISSING_IN_PARTNER = (
    "REFERENCE missing in CAPILLARY_TRANSACTION_REPORT",
    "CAPILLARY_TRANSACTION_REPORT need to check",
)
MISSING_IN_LOYALTY = (
    "REFERENCE missing in ALP_TRANSACTION_DETAILS",
    "ALP_TRANSACTION_DETAILS need to check",
)
MISSING_IN_LEDGER = ("REFERENCE missing in SAP", "SAP need to check")
ONLY_IN_LEDGER = (
    "REFERENCE missing in ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT",
    "ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT need to check",
)
ONLY_IN_LOYALTY = (
    "REFERENCE missing in CAPILLARY_TRANSACTION_REPORT & SAP",
    "CAPILLARY_TRANSACTION_REPORT & SAP need to check",
)
ONLY_IN_PARTNER = (
    "REFERENCE missing in ALP_TRANSACTION_DETAILS & SAP",
    "ALP_TRANSACTION_DETAILS & SAP need to check",
)
REMARKS_BY_FEED = {
    "ledger": [
        *(
            (reference, *LEDGER_MATCHED_REMARK)
            for reference in ("R01", "R09", "R10", "R10")
        ),
        ("R02", *AMOUNT_MISMATCH),
        ("R11", *AMOUNT_MISMATCH),
        ("R03", *MISSING_IN_PARTNER),
        ("R04", *MISSING_IN_LOYALTY),
        ("R06", *ONLY_IN_LEDGER),
        ("", "REFERENCE number is missing", "SAP need to check"),
        ("R12", "", ""),
    ],
    "loyalty": [
        *(
            (reference, *DONE)
            for reference in ("R01", "R01", "R09", "R09", "R10", "R11")
        ),
        ("R02", *AMOUNT_MISMATCH),
        ("R03", *MISSING_IN_PARTNER),
        ("R05", *MISSING_IN_LEDGER),
        ("R07", *ONLY_IN_LOYALTY),
        ("", "REFERENCE number is missing", "ALP need to check"),
    ],
    "partner": [
        *((reference, *DONE) for reference in ("R01", "", "R09", "R10", "R11")),
        ("R02", *AMOUNT_MISMATCH),
        ("R04", *MISSING_IN_LOYALTY),
        ("R05", *MISSING_IN_LEDGER),
        ("R08", *ONLY_IN_PARTNER),
        ("", "REFERENCE number is missing", "CAPILLARY need to check"),
    ],
}
EXPECTED_REMARK_ROWS = [
    (feed, *row) for feed, rows in REMARKS_BY_FEED.items() for row in rows
]
PAIR_STATUS_FEEDS = {
    "loyalty": [
        loyalty(status or "null", partner_level_1_status=status)
        for status in (M, U, "matched", _)
    ],
    "partner": [
        partner(status or "null", loyalty_level_1_status=status) for status in (M, U, _)
    ],
}
REPORT_CASES = [
    QueryCase(
        "three_way_remarks",
        WORKED_EXAMPLE,
        "feed reference three_way_remarks action",
        EXPECTED_REMARK_ROWS,
    ),
    QueryCase(
        "recon_ledger_detail",
        WORKED_EXAMPLE,
        "reference three_way_remarks action",
        REMARKS_BY_FEED["ledger"],
    ),
    QueryCase(
        "recon_partner_detail",
        WORKED_EXAMPLE,
        "reference three_way_remarks action",
        REMARKS_BY_FEED["partner"],
    ),
    QueryCase(
        "recon_transaction_detail",
        WORKED_EXAMPLE,
        "date_text dc_amount source_name doc_no three_way_remarks",
        [
            ("31-01-2024", 10, "Terminals", _, DONE[0]),
            ("01-02-2024", 20, "Terminals", _, DONE[0]),
        ],
        "reference = 'R09'",
    ),
    QueryCase(
        "recon_transaction_detail",
        PAIR_STATUS_FEEDS,
        "reference two_way_remarks",
        [
            (M, "P_TRANSACTIONID Matched with CAPILLARY_TRANSACTION_REPORT"),
            (U, "P_TRANSACTIONID Not Matched with CAPILLARY_TRANSACTION_REPORT"),
            ("matched", ""),
            ("null", ""),
        ],
    ),
    QueryCase(
        "recon_partner_detail",
        PAIR_STATUS_FEEDS,
        "reference two_way_remarks",
        [
            (M, "P_TRANSACTIONID Matched with ALP_TRANSACTION_DETAILS"),
            (U, "P_TRANSACTIONID Not Matched with ALP_TRANSACTION_DETAILS"),
            ("null", ""),
        ],
    ),
    QueryCase(
        "recon_summary",
        WORKED_EXAMPLE,
        "reference matching_status three_way_remarks",
        [
            ("R01", M, LEDGER_MATCHED_REMARK[0]),
            ("R11", M, DONE[0]),
            ("R11", U, AMOUNT_MISMATCH[0]),
        ],
        "reference IN ('R01', 'R11')",
    ),
    QueryCase(
        "remark_counts",
        WORKED_EXAMPLE,
        "feed label row_count",
        [
            (*key, count)
            for key, count in Counter(
                (row[0], row[2]) for row in EXPECTED_REMARK_ROWS
            ).items()
        ],
        "kind = 'remark'",
    ),
    QueryCase(
        "remark_counts",
        WORKED_EXAMPLE,
        "place label row_count",
        [
            (1, "No Action Required", 4),
            (2, AMOUNT_MISMATCH[1], 2),
            (3, "", 1),
            (4, ONLY_IN_LEDGER[1], 1),
        ],
        "feed = 'ledger' AND kind = 'action' AND place <= 4",
    ),
    QueryCase(
        "missing_references",
        WORKED_EXAMPLE,
        "reference missing_from",
        [
            ("R03", "CAPILLARY_TRANSACTION_REPORT"),
            ("R04", "ALP_TRANSACTION_DETAILS"),
            ("R05", "SAP"),
            ("R06", "ALP_TRANSACTION_DETAILS & CAPILLARY_TRANSACTION_REPORT"),
            ("R07", "CAPILLARY_TRANSACTION_REPORT & SAP"),
            ("R08", "ALP_TRANSACTION_DETAILS & SAP"),
        ],
    ),
    QueryCase(
        "feed_totals",
        WORKED_EXAMPLE,
        "feed reference doc_no date_text carry_forward amount row_count",
        [
            ("ledger", "R01", "901", "01-02-2024", "N", 100, 1),
            ("loyalty", "R01", "", "01-02-2024", "N", 100, 2),
            ("partner", "R01", "", "01-02-2024", "N", 100, 1),
            ("partner", "R08", "", "01-02-1999", "Y", 80, 1),
            ("ledger", "R12", "912", "01-02-2024", "", 0, 0),
        ],
        "reference IN ('R01', 'R08', 'R12')",
    ),
    QueryCase(
        "summary_loss_audit",
        WORKED_EXAMPLE,
        "feed input_amount summary_amount dropped_groups dropped_amount repeated_amount",
        [
            ("ledger", 240, 240, 0, 0, 0),
            ("loyalty", 355, 375, 1, 10, 30),
            ("partner", 371, 401, 0, 0, 30),
        ],
    ),
    QueryCase(
        "dropped_totals",
        WORKED_EXAMPLE,
        "feed reference date_text amount shown_amount",
        [("loyalty", "R09", "31-01-2024", 10, 20)],
    ),
    QueryCase("total_amount", WORKED_EXAMPLE, "total_alp_amount", [(355,)]),
    QueryCase(
        "count_by_reference",
        WORKED_EXAMPLE,
        "reference reference_count",
        [(_, 0), ("R01", 2), ("R09", 2)]
        + [(f"R{n:02}", 1) for n in (2, 3, 5, 7, 10, 11)],
    ),
    QueryCase(
        "sample_row_with_count",
        {"loyalty": [loyalty(status=U)] * 3},
        "reference p_transactionid date_text alp_amount three_way_remarks action reference_count",
        [("R1", "007", "01-02-2024", 10, *ONLY_IN_LOYALTY, 3)],
    ),
    QueryCase(
        "release_quarantined_rows",
        {
            "ledger": [
                ledger("A", "5", U),
                ledger("B", "1"),
                *[ledger("B", "(2.5)")] * 2,
            ],
            "loyalty": [
                loyalty("A", "-1,200.50", p_transactiondate="1/2/2024 9:5:0"),
                *(
                    loyalty("C", invalid_amount)
                    for invalid_amount in ("1,200.50-", "12,00", " 5-", "(-5)", "tbc")
                ),
                loyalty("C", "100,000,000,000,000"),
                loyalty("C", "5-", p_transactiondate="30.2.2024"),
                loyalty("C", p_transactiondate="1/2/2024 24:00:00"),
            ],
            "partner": [
                partner("B", "1-", bill_date=date)
                for date in ("1.2.2024", "29/2/2024", "29-2-96")
            ],
        },
        "reference matching_status released_count ledger_change loyalty_change partner_change"
        " is_new old_action new_action",
        [
            ("A", M, 1, 0, -1200.5, 0, True, _, DONE[1]),
            ("A", U, 0, 0, 0, 0, False, ONLY_IN_LEDGER[1], MISSING_IN_PARTNER[1]),
            ("B", M, 5, -5, 0, -3, False, DONE[1], DONE[1]),
        ],
    ),
]

BREAK_LIFECYCLE_FEEDS = {
    "ledger": [
        *(
            on_day(0, ledger(reference, "4", U))
            for reference in ("CLEARS", "DROPS", "DROPS", "PAUSES")
        ),
        on_day(1, ledger("CLEARS", carry_forward="Y")),
        on_day(1, ledger("PAUSES", **OPEN)),
        on_day(3, ledger("PAUSES", "7", **OPEN)),
    ]
}
BREAK_CASES = [
    QueryCase(
        "three_way_match_audit",
        feeds(
            three_way_rows("EQUAL", ["10", "10.0", "1e1"], U),
            three_way_rows("ONE", ["10", "11.00", "10.5"]),
            three_way_rows("OVER", ["10", "11.0001", "10"]),
            three_way_rows("LACKS", ["0.5", "0.5", _]),
        ),
        "reference gap verdict is_open all_matched disputed",
        [
            ("EQUAL", 0, "equal", True, False, True),
            ("ONE", 1, "rounding", False, True, False),
            ("OVER", 1.0001, "differs", False, True, True),
            ("LACKS", 0.5, "incomplete", False, True, True),
        ],
    ),
    QueryCase(
        "clear_open_items",
        feeds(
            three_way_rows("A", ["10", "11", _], statement_date=date_at_offset(0)),
            three_way_rows(
                "A", [_, "11", _], statement_date=date_at_offset(1), carry_forward="Y"
            ),
            three_way_rows("A", [_, _, "10.5"], statement_date=date_at_offset(2)),
            three_way_rows("A", ["3", _, _], statement_date=date_at_offset(3)),
            three_way_rows(
                "B", ["10", "11.0001", "10"], statement_date=date_at_offset(3)
            ),
        ),
        "reference opened_on cleared_on row_count ledger_amount loyalty_amount partner_amount",
        [
            ("A", date_at_offset(0), date_at_offset(2), 3, 10, 11, 10.5),
            ("A", date_at_offset(3), _, 1, 3, _, _),
            ("B", date_at_offset(3), _, 3, 10, 11.0001, 10),
        ],
    ),
    QueryCase(
        "open_break_aging",
        {"ledger": [on_day(n, ledger(status=U)) for n in [*range(32), 33]]},
        "open_since age_days age_band",
        [
            *((BASE_DATE, age, "1-7") for age in (1, 7)),
            *((BASE_DATE, age, "8-30") for age in (8, 30)),
            (BASE_DATE, 0, "0"),
            (BASE_DATE, 31, "31+"),
            (date_at_offset(33), 0, "0"),
        ],
        "age_days IN (0, 1, 7, 8, 30, 31)",
    ),
    QueryCase(
        "break_rollforward",
        BREAK_LIFECYCLE_FEEDS,
        "statement_date opening_count new_count cleared_count dropped_count closing_count",
        [
            (date_at_offset(0), 0, 3, 0, 0, 3),
            (date_at_offset(1), 3, 0, 1, 1, 1),
            (date_at_offset(2), 1, 0, 0, 1, 0),
            (date_at_offset(3), 0, 1, 0, 0, 1),
        ],
    ),
    QueryCase(
        "carry_forward_audit",
        BREAK_LIFECYCLE_FEEDS,
        "reference statement_date finding amount",
        [
            ("DROPS", date_at_offset(0), "not_carried", 8),
            ("PAUSES", date_at_offset(1), "not_carried", 10),
            ("PAUSES", date_at_offset(3), "no_origin", 7),
        ],
    ),
    QueryCase(
        "action_worklist",
        {
            "ledger": [
                ledger(),
                *(ledger(f"R{n:02}", str(-(n // 2)), U) for n in range(22)),
            ]
        },
        "action place reference exposure action_breaks action_exposure",
        [
            (ONLY_IN_LEDGER[1], 1, "R20", 10, 22, 110),
            (ONLY_IN_LEDGER[1], 2, "R21", 10, 22, 110),
            (ONLY_IN_LEDGER[1], 20, "R03", 1, 22, 110),
        ],
        "place <= 2 OR place >= 20",
    ),
]

TREND_CASES = [
    QueryCase(
        "match_rate_trend",
        {
            "ledger": [
                *(on_day(0, ledger(status=status)) for status in (M, M, M, "PENDING")),
                on_day(6, ledger(status=U)),
                on_day(7, ledger()),
                on_day(7, ledger(**OPEN)),
            ]
        },
        "statement_date row_count matched_count unmatched_count match_rate match_rate_7d",
        [
            (date_at_offset(0), 4, 3, 0, 0.75, 0.75),
            (date_at_offset(6), 1, 0, 1, 0, 0.6),
            (date_at_offset(7), 1, 1, 0, 1, 0.5),
        ],
    ),
    QueryCase(
        "unmatched_cube",
        {
            "loyalty": [
                loyalty(amount="-4", status=U, paymentcode=_),
                loyalty(),
                loyalty(**OPEN),
            ]
        },
        "source_name paymentcode statuscode row_count unmatched_count unmatched_amount",
        [
            (source, payment_code, status, *metrics)
            for source in ("Terminals", _)
            for status in ("APPROVED", _)
            for payment_code, *metrics in (
                ("", 1, 1, -4),
                ("CARD", 1, 0, 0),
                (_, 2, 1, -4),
            )
        ],
    ),
    QueryCase(
        "accrual_running_balance",
        {
            "loyalty": [
                loyalty(amount="10.1"),
                on_day(2, loyalty(amount="0.2")),
                loyalty(**OPEN),
            ],
            "ledger": [
                on_day(2, ledger(amount="10")),
                ledger(amount="3", outlet_code=_),
            ],
        },
        "outlet_code statement_date accrued posted balance",
        [
            ("01", date_at_offset(0), 10.1, 0, 10.1),
            ("01", date_at_offset(2), 0.2, 10, 0.3),
            ("", date_at_offset(0), 0, 3, -3),
        ],
    ),
    QueryCase(
        "month_end_cutoff",
        {
            "loyalty": [
                loyalty(p_transactiondate=f"2024-{date} 23:59:59")
                for date in ("01-29", "01-30", "01-31", "02-03")
            ],
            "ledger": [
                ledger(post_date=date)
                for date in ("2024-01-29", "2024-2-2", "2024-02-30")
            ],
        },
        "transaction_month posting_month row_count amount mean_lag_days",
        [
            ("2024-01", "2024-01", 1, 10, 0),
            ("2024-01", "2024-02", 2, 20, 2.5),
            ("2024-02", "", 1, 10, _),
        ],
    ),
]

QUALITY_CASES = [
    QueryCase(
        "feed_column_profile",
        {
            "ledger": [
                ledger(reference, "tbc")
                for reference in (_, "", " ", "🙂é", "🙂É", "🙂É")
            ]
        },
        "column_name row_count null_count empty_count distinct_count max_length",
        [("reference", 6, 1, 1, 4, 2), ("item_text", 6, 6, 0, 0, _)],
        "column_name IN ('reference', 'item_text')",
    ),
    QueryCase(
        "feed_file_control_totals",
        {
            "ledger": [
                *(ledger(amount=amount) for amount in ("10", "10", "10.0", "-4")),
                ledger(amount="5-", carry_forward="Y"),
                *(ledger(feed_file_name=name) for name in (_, "")),
            ]
        },
        "feed_file_name row_count invalid_count repeat_count carried_count debit credit",
        [("f.csv", 5, 1, 1, 1, 30, -4), ("", 2, 0, 0, 0, 20, 0)],
    ),
    QueryCase(
        "unmapped_sources",
        {
            "ledger": [
                on_day(n, ledger(source_id=source_id))
                for n, source_id in enumerate([_, "s1", "S1", "s5", ""])
            ]
        },
        "source_id row_count first_seen last_seen",
        [
            ("", 2, date_at_offset(0), date_at_offset(4)),
            ("S1", 1, date_at_offset(2), date_at_offset(2)),
            ("s5", 1, date_at_offset(3), date_at_offset(3)),
        ],
    ),
    QueryCase(
        "reference_presence",
        {
            "ledger": [
                on_day(5, ledger()),
                on_day(9, ledger()),
                ledger(""),
                ledger(" ", "tbc"),
            ],
            "loyalty": [loyalty(), loyalty(" ")],
            "partner": [on_day(2, partner())],
        },
        "reference ledger_first loyalty_first partner_first missing_in lag_days",
        [
            ("R1", date_at_offset(5), BASE_DATE, date_at_offset(2), "", 5),
            (" ", _, BASE_DATE, _, "ledger,partner", _),
        ],
    ),
    QueryCase(
        "status_conflicts",
        {
            "ledger": [ledger(status=status) for status in (M, "matched", _)],
            "loyalty": [loyalty("CALM")],
        },
        "reference status_count ledger_statuses loyalty_statuses",
        [("R1", 3, "|MATCHED|matched", _)],
    ),
]


def loyalty_transaction_at(transaction_id, day_and_time, **overrides):
    return loyalty(
        p_transactionid=transaction_id,
        p_transactiondate=f"2024-02-0{day_and_time}",
        **overrides,
    )


MATCHING_CASES = [
    QueryCase(
        "pairwise_bill_match",
        {
            "loyalty": [
                *[loyalty(amount="5", status=U)] * 2,
                *(
                    loyalty(p_transactionid=transaction_id)
                    for transaction_id in ("08", "09", "000")
                ),
            ],
            "partner": [partner(), partner(amount="10.01", bill_number="08")]
            + [partner(status=U, bill_number="9")],
        },
        "transaction_id loyalty_count partner_count loyalty_amount outcome disputed_count",
        [
            ("007", 2, 1, 10, "equal", 2),
            ("08", 1, 1, 10, "differs", 2),
            ("09", 1, 0, 10, "loyalty_only", 1),
            ("9", 0, 1, _, "partner_only", 0),
        ],
    ),
    QueryCase(
        "waterfall_match",
        {
            "loyalty": [
                loyalty(p_transactionid=transaction_id)
                for transaction_id in ("007", "1", "2", "3")
            ],
            "partner": [
                partner("OTHER", bill_number="7"),
                partner(bill_number="a"),
                partner("", bill_number="b"),
                partner("", bill_number="c", bill_date="2/2/24"),
            ],
        },
        "outcome pass_no transaction_id bill_number",
        [
            ("paired", 1, "007", "7"),
            ("paired", 2, "1", "a"),
            ("paired", 3, "2", "b"),
            ("loyalty_only", _, "3", _),
            ("partner_only", _, _, "c"),
        ],
    ),
    QueryCase(
        "blank_reference_repair",
        {
            "loyalty": [
                loyalty("", p_transactionid=transaction_id)
                for transaction_id in ("1", "2", "3", "00")
            ],
            "partner": [
                on_day(4, partner(reference, bill_number=bill_number))
                for reference, bill_number in zip(
                    "AAA A", ["1", "1", "2", "2", "00"], strict=True
                )
            ],
        },
        "item_id candidate_count suggested_reference",
        [("1", 1, "A"), ("2", 2, _), ("3", 0, _), ("00", 0, _)],
    ),
    QueryCase(
        "duplicate_transactions",
        {
            "loyalty": [
                *[loyalty_transaction_at("1", "1 23:58:00")] * 2,
                loyalty_transaction_at("2", "2 00:03:00"),
                loyalty_transaction_at("3", "2 00:08:01"),
                loyalty_transaction_at("4", "2 00:08:01"),
                loyalty_transaction_at("5", "2 00:08:02", card_no="another"),
            ]
        },
        "transaction_id previous_id gap_seconds",
        [("2", "1", 300), ("4", "3", 0)],
    ),
    QueryCase(
        "stream_hourly_volume",
        {
            "loyalty": [
                loyalty_transaction_at("1", "1 10:00:00"),
                on_day(9, loyalty_transaction_at("1", "1 10:0:0", amount="10.00")),
                loyalty_transaction_at("2", "1 10:59:59", amount="-4"),
                loyalty_transaction_at("3", "1 11:00:00", paymentcode=_),
                loyalty_transaction_at("00", "1 11:00:00"),
            ]
        },
        "hour_start paymentcode transaction_count amount",
        [
            (dt.datetime(2024, 2, 1, 10), "CARD", 2, 6),
            (dt.datetime(2024, 2, 1, 11), "", 1, 10),
        ],
    ),
]
CASES = REPORT_CASES + BREAK_CASES + TREND_CASES + QUALITY_CASES + MATCHING_CASES


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_case(case, folder):
        result_df = QUERIES[case.query](spark, write_tables(folder, **case.tables))
        return to_row_multiset(result_df.filter(case.where), *case.columns.split())

    with ThreadPoolExecutor(5) as pool:
        return [
            pool.submit(run_case, case, tmp_path_factory.mktemp("case"))
            for case in CASES
        ]


@pytest.mark.parametrize(
    "number", range(len(CASES)), ids=[case.query for case in CASES]
)
def test_query_returns_expected_rows(results, number):
    assert_same_rows(results[number].result(), CASES[number].expected)
