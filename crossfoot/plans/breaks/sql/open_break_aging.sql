WITH runs AS (
    SELECT *, statement_date
        - (row_number() OVER (PARTITION BY reference ORDER BY statement_date))::INT AS run
    FROM ($daily_positions)
    WHERE is_open
)
SELECT statement_date, reference,
       min(statement_date) OVER (PARTITION BY reference, run) AS open_since,
       (statement_date - open_since)::INT AS age_days,
       CASE WHEN age_days > 30 THEN '31+' WHEN age_days > 7 THEN '8-30'
            WHEN age_days > 0 THEN '1-7' ELSE '0' END AS age_band,
       gap::DOUBLE AS gap
FROM runs
