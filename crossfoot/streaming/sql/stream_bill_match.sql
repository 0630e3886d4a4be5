WITH kept AS (
    SELECT DISTINCT feed, statement_date, item_id, amount
    FROM ($valid_rows)
    WHERE feed <> 'ledger' AND carry_forward <> 'Y' AND trim(item_id, '0') <> ''
),
matched AS (
    SELECT own.statement_date, own.item_id, own.amount, min(bill.statement_date) AS billed_on
    FROM kept own
    LEFT JOIN kept bill ON bill.feed = 'partner' AND bill.item_id = own.item_id
        AND bill.amount = own.amount
        AND bill.statement_date BETWEEN own.statement_date - 7 AND own.statement_date + 7
    WHERE own.feed = 'loyalty'
    GROUP BY ALL
)
SELECT statement_date, item_id AS transaction_id, amount::DOUBLE AS amount, billed_on,
       CASE
           WHEN billed_on IS NOT NULL THEN 'billed'
           WHEN (SELECT max(statement_date) FROM kept) - statement_date > 7 THEN 'overdue'
           ELSE 'waiting'
       END AS outcome
FROM matched
