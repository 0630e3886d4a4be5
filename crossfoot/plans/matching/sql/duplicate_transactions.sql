WITH transactions AS (
    SELECT DISTINCT item_id, loyalty_row.card_no, outlet_code, amount, item_time
    FROM ($valid_rows)
    WHERE feed = 'loyalty' AND loyalty_row.card_no <> '' AND outlet_code <> ''
        AND item_time IS NOT NULL AND trim(item_id, '0') <> ''
)
SELECT item_id AS transaction_id, card_no, outlet_code, amount::DOUBLE AS amount,
       item_time AS transaction_time, lag(item_id) OVER purchase AS previous_id,
       TRY_CAST(date_diff('second', lag(item_time) OVER purchase, item_time) AS INT) AS gap_seconds
FROM transactions
WINDOW purchase AS (PARTITION BY card_no, outlet_code, amount ORDER BY item_time, item_id)
QUALIFY previous_id <> item_id AND gap_seconds <= 300
