-- The valid rows, with exact amounts and with nulls in the descriptive columns made empty.
SELECT feed, statement_date, coalesce(reference, '') AS reference, coalesce(item_id, '') AS item_id,
       item_time, item_time::DATE AS item_date, amount,
       coalesce(matching_status, '') AS matching_status, pair_status,
       coalesce(carry_forward, '') AS carry_forward, coalesce(source_name, '') AS source_name,
       coalesce(outlet_code, '') AS outlet_code, feed_file_name,
       ledger_row, loyalty_row, partner_row
FROM ($parsed_rows) LEFT JOIN source_names USING (source_id)
WHERE NOT bad_amount AND NOT bad_date
