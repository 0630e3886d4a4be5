SELECT item_id AS transaction_id, reference, amount::DOUBLE AS amount, matching_status,
       coalesce(loyalty_row.paymentcode, '') AS paymentcode,
       min(statement_date) OVER same_id AS first_statement, statement_date AS last_statement,
       count(DISTINCT statement_date) OVER same_id AS statement_count
FROM ($valid_rows)
WHERE feed = 'loyalty' AND trim(item_id, '0') <> ''
WINDOW same_id AS (PARTITION BY item_id)
QUALIFY row_number() OVER (
    same_id ORDER BY statement_date DESC, matching_status, reference, amount, paymentcode) = 1
