SELECT statement_date, reference, item_id AS doc_no, date_text, amount::DOUBLE AS dc_amount,
       three_way_remarks, action, carry_forward, matching_status, ledger_row.filename,
       ledger_row.post_date, ledger_row.doc_type, source_name, feed_file_name, ledger_row.doc_line,
       ledger_row.prior_doc_no, ledger_row.outlet_code, ledger_row.item_text
FROM ($explained_rows)
WHERE feed = 'ledger'
