SELECT feed, statement_date, reference, item_id, item_date, amount::DOUBLE AS amount,
       matching_status, carry_forward, source_name, outlet_code, feed_file_name
FROM ($valid_rows)
