"""Report labels, messages and column orders. Consumers depend on these exact values.

The report calls the ledger SAP, the loyalty system ALP and the partner CAPILLARY.
"""

# Team display name and summary column prefix for each feed.
TEAM = {"ledger": "SAP", "loyalty": "ALP", "partner": "CAPILLARY"}
PREFIX = {feed: team.lower() for feed, team in TEAM.items()}

# Feed names used in remarks, in display order.
LONG_NAME = {
    "loyalty": "ALP_TRANSACTION_DETAILS",
    "partner": "CAPILLARY_TRANSACTION_REPORT",
    "ledger": "SAP",
}

# Remarks and actions. The space before the comma in MATCHED_LEDGER_REMARK is intentional.
MATCHED_REMARK = (
    "SAP Posting done - SAP, ALP and CAPILLARY Settlement File Matched correctly"
)
MATCHED_LEDGER_REMARK = (
    "SAP Posting done - SAP , ALP and CAPILLARY Settlement File Matched correctly"
)
NO_REFERENCE_REMARK = "REFERENCE number is missing"
MISMATCH_REMARK = "SAP, ALP and CAPILLARY Amount Mismatched"
MISSING_REMARK = "REFERENCE missing in "
PAIR_REMARK = {
    "MATCHED": "P_TRANSACTIONID Matched with ",
    "UNMATCHED": "P_TRANSACTIONID Not Matched with ",
}
ALL_TEAMS = "SAP, ALP and CAPILLARY"
CHECK_ACTION = " need to check"
NO_ACTION = "No Action Required"

# Output table names.
SUMMARY_TABLE = "Summary"
DETAIL_TABLE = {
    "ledger": "SAP_GL",
    "loyalty": "ALP_TRANSACTION_DETAILS",
    "partner": "CAPILLARY_TRANSACTION_REPORT",
}

# Output header overrides. The default is the column name in upper case.
HEADER = {
    "date_text": "DATE",
    "source_name": "SOURCE",
    "three_way_remarks": "3_WAY_REMARKS",
    "two_way_remarks": "2_WAY_REMARKS",
}
# Reports built from the matcher's export label bill numbers as the transaction IDs they represent.
EXPORT_HEADER = HEADER | {"bill_number": "P_TRANSACTIONID"}

# The columns of the summary, and the leading columns of each detail table.
SUMMARY_LAYOUT = """
    statement_date reference doc_no doc_date carry_forward matching_status
    alp_count capillary_count sap_count alp_amount capillary_amount sap_amount
    alp_vs_capillary_diff alp_vs_sap_diff three_way_remarks action
""".split()
DETAIL_LAYOUT = {
    "ledger": """
        statement_date reference doc_no date_text dc_amount three_way_remarks action
        carry_forward matching_status filename post_date doc_type
    """.split(),
    "loyalty": """
        statement_date reference doc_no p_transactionid date_text dc_amount three_way_remarks action
        two_way_remarks carry_forward matching_status filename post_date doc_type
        pk_type code pk_status statuscode pk_mode paymentcode
    """.split(),
    "partner": """
        statement_date reference doc_no bill_number date_text dc_amount three_way_remarks action
        two_way_remarks carry_forward matching_status filename post_date doc_type
    """.split(),
}
