SELECT feed, statement_date, count(*) AS row_count,
       count(*) FILTER (matching_status = 'MATCHED') AS matched_count,
       count(*) FILTER (matching_status = 'UNMATCHED') AS unmatched_count,
       matched_count / row_count AS match_rate,
       sum(matched_count) OVER week / sum(row_count) OVER week AS match_rate_7d
FROM ($valid_rows)
WHERE carry_forward <> 'Y'
GROUP BY feed, statement_date
WINDOW week AS (PARTITION BY feed ORDER BY statement_date RANGE INTERVAL 6 DAYS PRECEDING)
