WITH shown AS (
    SELECT *,
        CASE
            WHEN feed = 'ledger' THEN 1
            WHEN row_number() OVER (
                PARTITION BY feed, statement_date, reference, matching_status
                ORDER BY date_text, carry_forward, source_name) > 1 THEN 0
            ELSE greatest(1, count(*) FILTER (feed = 'ledger') OVER (
                PARTITION BY statement_date, reference, matching_status))
        END AS times
    FROM ($exact_totals)
)
SELECT statement_date, feed, sum(amount)::DOUBLE AS input_amount,
       sum(amount * times)::DOUBLE AS summary_amount, count(*) FILTER (times = 0) AS dropped_groups,
       sum(if(times = 0, amount, 0))::DOUBLE AS dropped_amount,
       sum(amount * greatest(times - 1, 0))::DOUBLE AS repeated_amount
FROM shown
GROUP BY ALL
