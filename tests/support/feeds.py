"""Feed row builders for tests. All references, IDs and card numbers are synthetic."""

import datetime as dt
import random

BASE_DATE = dt.date(2024, 2, 1)
SOURCE_NAMES = [
    {"source_id": "s1", "source_name": "Ledger"},
    {"source_id": "s2", "source_name": "Terminals"},
    {"source_id": "s3", "source_name": "Partner's Côte"},
    {"source_id": "s4", "source_name": "Ledger"},
    {"source_id": "s5", "source_name": None},
]


def date_at_offset(offset):
    return BASE_DATE + dt.timedelta(days=offset)


def _build_row(status, source_id, feed_fields, overrides):
    common_fields = {
        "matching_status": status,
        "carry_forward": "N",
        "source_id": source_id,
        "feed_file_name": "f.csv",
        "filename": "f.zip",
    }
    leading_fields, trailing_fields = feed_fields
    row = {
        "statement_date": BASE_DATE,
        **leading_fields,
        **common_fields,
        **trailing_fields,
    }
    assert overrides.keys() <= row.keys()
    return row | overrides


def ledger(reference="R1", amount="10", status="MATCHED", **overrides):
    leading_fields = {
        "reference": reference,
        "doc_no": "901",
        "doc_date": "2024-02-01",
        "amount": amount,
    }
    trailing_fields = {
        "post_date": "2024-02-01",
        "doc_type": "ACCRUAL",
        "doc_line": "001",
        "prior_doc_no": None,
        "outlet_code": "01",
        "item_text": None,
    }
    return _build_row(status, "s1", (leading_fields, trailing_fields), overrides)


def loyalty(reference="R1", amount="10", status="MATCHED", **overrides):
    leading_fields = {
        "p_xblnr": reference,
        "p_transactionid": "007",
        "p_transactiondate": "2024-02-01 10:15:00",
        "dc_net_amount": amount,
        "matching_status": status,
        "partner_level_1_status": status,
    }
    trailing_fields = {
        "pk_type": "11",
        "code": "ACCRUAL",
        "pk_status": "1",
        "statuscode": "APPROVED",
        "pk_mode": "01",
        "paymentcode": "CARD",
        "outlet_code": "01",
        "card_no": "LC1234",
        "narration": None,
    }
    return _build_row(status, "s2", (leading_fields, trailing_fields), overrides)


def partner(reference="R1", amount="10", status="MATCHED", **overrides):
    leading_fields = {
        "p_xblnr": reference,
        "bill_number": "007",
        "bill_date": "01/02/24",
        "dc_net_amount": amount,
        "matching_status": status,
        "loyalty_level_1_status": status,
    }
    return _build_row(
        status,
        "s3",
        (leading_fields, {"outlet_code": "01", "card_tail": "1234"}),
        overrides,
    )


def generate_edge_case_feeds(seed, size=600):
    """Generate low-cardinality rows that cover every kind of tie; a third share one reference."""
    rng = random.Random(seed)

    def sample_value(typical_values, *edge_cases):
        return (
            rng.choice(edge_cases)
            if rng.random() < 0.15
            else rng.choice(typical_values)
        )

    def make_common_fields():
        reference = "FLEET" if rng.random() < 0.4 else f"R{rng.randrange(25)}"
        return {
            "reference": sample_value(
                [reference], None, "", "", " ", "r1", "R1 ", "NA"
            ),
            "amount": sample_value(
                ["10", "20.00", "30", "-10", "10.01"],
                *(
                    None,
                    "",
                    "1e1",
                    " +020.0 ",
                    "0.00005",
                    "1,200.50",
                    "12-",
                    " ",
                    "NaN",
                ),
            ),
            "status": sample_value(
                ["MATCHED", "UNMATCHED"], None, "", "PENDING", "matched", "MATCHED "
            ),
            "statement_date": date_at_offset(
                rng.choice([-35, -2, -1, 0, 0, 0, 1, 2, 4, 9, 12, 20])
            ),
            "carry_forward": sample_value(["N", "N", "Y"], None, "", "y"),
            "source_id": sample_value(["s1", "s2", "s3", "s4"], None, "", "s5", "S1"),
            "feed_file_name": sample_value(["a.csv", "b.csv"], None, ""),
            "outlet_code": sample_value(["01", "01", "02"], None, ""),
        }

    def make_item_id(cardinality):
        number = 7 if rng.random() < 0.2 else rng.randrange(cardinality)
        return sample_value([f"{number:04}"], None, "", "000", str(number))

    def make_posting():
        dates = ["2024-01-31", "2024-02-01", "2024-3-1"]
        return ledger(
            **make_common_fields(),
            doc_no=make_item_id(300),
            prior_doc_no=rng.choice([None, make_item_id(330)]),
            doc_date=sample_value(
                dates, None, "", "2024-02-30", "0000-00-00", "1582-10-10"
            ),
            post_date=sample_value(dates, None, "", "01.02.2024"),
        )

    def make_transaction():
        timestamps = ["2024-01-31 23:58:00", "2024-2-1 0:3:0", "2024-02-01 00:08:01"]
        outlier_timestamps = [
            "2011-12-30 12:30:00",
            "0001-01-01 00:00:00",
            "9999-12-31 23:59:59",
        ]
        return loyalty(
            **make_common_fields(),
            p_transactionid=make_item_id(60),
            p_transactiondate=sample_value(
                timestamps, None, "", "2024-02-01 25:00:00", *outlier_timestamps
            ),
            partner_level_1_status=sample_value(
                ["MATCHED", "UNMATCHED"], None, "PENDING"
            ),
            paymentcode=sample_value(["CARD", "WALLET"], None, "", "wallet"),
            statuscode=sample_value(["APPROVED"], None, "OFFLINE"),
            card_no=sample_value(["LC1234", "LC1234", "LC5678"], None, ""),
        )

    def make_bill():
        return partner(
            **make_common_fields(),
            bill_number=make_item_id(60),
            bill_date=sample_value(
                ["31/01/24", "1/2/24"], None, "", "31/12/68", "1/1/69", "01/02/2024"
            ),
            loyalty_level_1_status=sample_value(
                ["MATCHED", "UNMATCHED"], None, "PENDING"
            ),
            card_tail=sample_value(["1234", "5678"], None),
        )

    def generate_with_duplicates(make_row, valid_row):
        rows = [make_row() for _ in range(size)]
        return rows + rng.sample(rows, size // 20) + [valid_row] * rng.randrange(30, 40)

    return {
        "ledger": generate_with_duplicates(
            make_posting, ledger("FLEET", status="UNMATCHED")
        ),
        "loyalty": generate_with_duplicates(
            make_transaction, loyalty("FLEET", status="UNMATCHED")
        ),
        "partner": generate_with_duplicates(
            make_bill, partner("FLEET", status="UNMATCHED")
        ),
    }
