SELECT statement_date, reference, NULL::VARCHAR AS doc_no, loyalty_row.p_transactionid, date_text,
       amount::DOUBLE AS dc_amount, three_way_remarks, action,
       CASE pair_status
           WHEN 'MATCHED' THEN 'P_TRANSACTIONID Matched with CAPILLARY_TRANSACTION_REPORT'
           WHEN 'UNMATCHED' THEN 'P_TRANSACTIONID Not Matched with CAPILLARY_TRANSACTION_REPORT'
           ELSE ''
       END AS two_way_remarks,
       carry_forward, matching_status, loyalty_row.filename, NULL::VARCHAR AS post_date,
       NULL::VARCHAR AS doc_type, loyalty_row.pk_type, loyalty_row.code, loyalty_row.pk_status,
       loyalty_row.statuscode, loyalty_row.pk_mode, loyalty_row.paymentcode,
       loyalty_row.partner_level_1_status, source_name, feed_file_name, loyalty_row.outlet_code,
       loyalty_row.card_no, loyalty_row.narration
FROM ($explained_rows)
WHERE feed = 'loyalty'
