SELECT statement_date, reference, NULL::VARCHAR AS doc_no, partner_row.bill_number, date_text,
       amount::DOUBLE AS dc_amount, three_way_remarks, action,
       CASE pair_status
           WHEN 'MATCHED' THEN 'P_TRANSACTIONID Matched with ALP_TRANSACTION_DETAILS'
           WHEN 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with ALP_TRANSACTION_DETAILS'
           ELSE ''
       END AS two_way_remarks,
       carry_forward, matching_status, partner_row.filename, NULL::VARCHAR AS post_date,
       NULL::VARCHAR AS doc_type, partner_row.loyalty_level_1_status, source_name, feed_file_name,
       partner_row.outlet_code, partner_row.card_tail
FROM ($explained_rows)
WHERE feed = 'partner'
