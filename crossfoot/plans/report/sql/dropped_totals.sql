SELECT feed, statement_date, reference, date_text, carry_forward, matching_status, source_name,
       amount::DOUBLE AS amount, row_count, (first(amount) OVER ranked)::DOUBLE AS shown_amount
FROM ($exact_totals)
WHERE feed <> 'ledger'
WINDOW ranked AS (
    PARTITION BY feed, statement_date, reference, matching_status
    ORDER BY date_text, carry_forward, source_name)
QUALIFY row_number() OVER ranked > 1
