SELECT date_trunc('hour', item_time) AS hour_start, paymentcode, count(*) AS transaction_count,
       sum(amount)::DOUBLE AS amount
FROM (
    SELECT DISTINCT item_id, item_time, amount, coalesce(loyalty_row.paymentcode, '') AS paymentcode
    FROM ($valid_rows)
    WHERE feed = 'loyalty' AND item_time IS NOT NULL AND trim(item_id, '0') <> ''
)
GROUP BY ALL
