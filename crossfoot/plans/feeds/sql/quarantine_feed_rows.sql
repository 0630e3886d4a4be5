SELECT feed, statement_date, reference, item_id, amount_text, date_text, bad_amount, bad_date
FROM ($parsed_rows)
WHERE bad_amount OR bad_date
