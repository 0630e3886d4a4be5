WITH days AS (
    SELECT reference, statement_date,
           CASE WHEN is_open THEN 'open' WHEN all_matched THEN 'matched' ELSE 'other' END AS state,
           row_number() OVER (PARTITION BY reference ORDER BY statement_date)
           - row_number() OVER (PARTITION BY reference, state ORDER BY statement_date) AS run
    FROM ($daily_positions)
),
runs AS (
    SELECT reference, state, min(statement_date) AS valid_from, max(statement_date) AS last_seen
    FROM days
    GROUP BY reference, state, run
)
SELECT reference, valid_from, lead(valid_from) OVER versions AS valid_to, last_seen, state,
       (row_number() OVER versions)::INT AS version_no
FROM runs
WINDOW versions AS (PARTITION BY reference ORDER BY valid_from)
