WITH items AS (
    SELECT feed, item_id, reference, statement_date, sum(amount)::DOUBLE AS amount,
           bool_or(matching_status = 'UNMATCHED') AS is_open,
           bool_or(carry_forward = 'Y') AS carried
    FROM ($valid_rows)
    WHERE trim(item_id, '0') <> ''
    GROUP BY ALL
),
expectations AS (
    SELECT *, 'not_carried' AS finding, statement_date + 1 AS due FROM items WHERE is_open
    UNION ALL
    SELECT *, 'no_origin', statement_date - 1 FROM items WHERE carried
)
SELECT feed, item_id, reference, statement_date, finding, amount
FROM expectations
ANTI JOIN (SELECT feed, item_id, reference, statement_date AS due FROM items)
    USING (feed, item_id, reference, due)
WHERE due >= (SELECT min(statement_date) FROM items)
    AND due <= (SELECT max(statement_date) FROM items)
