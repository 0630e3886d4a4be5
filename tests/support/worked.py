"""A small synthetic statement that exercises every report rule."""

from tests.support.feeds import ledger, loyalty, partner

M, U = "MATCHED", "UNMATCHED"
OPEN = {"status": U, "carry_forward": "Y"}
WORKED_EXAMPLE = {
    "ledger": [
        ledger("R01", "100.00", doc_no="901"),
        ledger("R02", "50.00", doc_no="902", **OPEN),
        ledger("R03", "30.00", U, doc_no="903", carry_forward=None),
        ledger("R04", "40.00", doc_no="904", **OPEN),
        ledger("R06", "-60.00", doc_no="906", **OPEN),
        ledger(None, "9.00", doc_no="900", **OPEN),
        ledger("R09", "30.00", doc_no="909"),
        ledger("R10", "10.00", doc_no="910"),
        ledger("R10", "20.00", doc_no="920"),
        ledger("R11", "11.00", doc_no="911", **OPEN),
        ledger(
            "R12", "", "PENDING", doc_no="912", carry_forward=None, feed_file_name=None
        ),
    ],
    "loyalty": [
        loyalty("R01", "60.00"),
        loyalty("R01", "40.00"),
        loyalty("R02", "55.00", **OPEN),
        loyalty("R03", "30.00", **OPEN),
        loyalty("R05", "25.00", **OPEN),
        loyalty("R07", "70.00", **OPEN),
        loyalty("", "4.00", **OPEN),
        loyalty("R09", "10.00", p_transactiondate="2024-01-31 23:59:59"),
        loyalty("R09", "20.00"),
        loyalty("R10", "30.00"),
        loyalty("R11", "11.00"),
    ],
    "partner": [
        partner("R01", "100.00"),
        partner("R02", "52.00", **OPEN),
        partner("R04", "40.00", **OPEN),
        partner("R05", "25.00", **OPEN),
        partner("R08", "80.00", bill_date="1/2/99", **OPEN),
        partner(None, "3.00"),
        partner("", None, **OPEN),
        partner("R09", "30.00"),
        partner("R10", "30.00"),
        partner("R11", "11.00"),
    ],
}
