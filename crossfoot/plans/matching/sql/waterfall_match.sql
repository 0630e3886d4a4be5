WITH left_0 AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, feed, statement_date, amount, item_id, reference,
           outlet_code, item_date,
           row_number() OVER (
               ORDER BY item_id, reference, outlet_code, item_date NULLS FIRST) AS place
    FROM ($valid_rows)
    WHERE feed <> 'ledger'
),
paired_1 AS MATERIALIZED (
    FROM (
        SELECT *, 1 AS pass_no, [ltrim(item_id, '0')] AS shared, row_number() OVER (
            PARTITION BY feed, statement_date, amount, shared ORDER BY place) AS turn
        FROM left_0 WHERE ltrim(item_id, '0') <> ''
    ) QUALIFY count(*) OVER (PARTITION BY statement_date, amount, shared, turn) = 2
),
left_1 AS (FROM left_0 ANTI JOIN paired_1 USING (row_id)),
paired_2 AS MATERIALIZED (
    FROM (
        SELECT *, 2 AS pass_no, [reference] AS shared, row_number() OVER (
            PARTITION BY feed, statement_date, amount, shared ORDER BY place) AS turn
        FROM left_1 WHERE reference <> ''
    ) QUALIFY count(*) OVER (PARTITION BY statement_date, amount, shared, turn) = 2
),
left_2 AS (FROM left_1 ANTI JOIN paired_2 USING (row_id)),
paired_3 AS MATERIALIZED (
    FROM (
        SELECT *, 3 AS pass_no, [outlet_code, item_date::VARCHAR] AS shared, row_number() OVER (
            PARTITION BY feed, statement_date, amount, shared ORDER BY place) AS turn
        FROM left_2 WHERE outlet_code <> '' AND item_date IS NOT NULL
    ) QUALIFY count(*) OVER (PARTITION BY statement_date, amount, shared, turn) = 2
)
SELECT statement_date, 'paired' AS outcome, pass_no,
       min(item_id) FILTER (feed = 'loyalty') AS transaction_id,
       min(item_id) FILTER (feed = 'partner') AS bill_number, amount::DOUBLE AS amount
FROM (FROM paired_1 UNION ALL FROM paired_2 UNION ALL FROM paired_3)
GROUP BY statement_date, amount, pass_no, shared, turn
UNION ALL
SELECT statement_date, feed || '_only', NULL, if(feed = 'loyalty', item_id, NULL),
       if(feed = 'partner', item_id, NULL), amount::DOUBLE
FROM left_2 ANTI JOIN paired_3 USING (row_id)
