WITH positions AS ($daily_positions),
calendar AS (
    SELECT unnest(generate_series(min(statement_date), max(statement_date), INTERVAL 1 DAY))::DATE
        AS statement_date
    FROM positions
),
movements AS (
    SELECT statement_date, is_open, was_open
    FROM positions
    FULL JOIN (
        SELECT statement_date + 1 AS statement_date, reference, true AS was_open
        FROM positions WHERE is_open
    ) USING (statement_date, reference)
)
SELECT statement_date, count(was_open) AS opening_count,
       count(*) FILTER (is_open AND was_open IS NULL) AS new_count,
       count(*) FILTER (was_open AND NOT is_open) AS cleared_count,
       count(*) FILTER (was_open AND is_open IS NULL) AS dropped_count,
       count(*) FILTER (is_open) AS closing_count
FROM calendar LEFT JOIN movements USING (statement_date)
GROUP BY statement_date
