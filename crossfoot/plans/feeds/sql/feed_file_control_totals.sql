SELECT feed, statement_date, coalesce(feed_file_name, '') AS feed_file_name, count(*) AS row_count,
       count(*) FILTER (bad_amount OR bad_date) AS invalid_count,
       count(*) - count(DISTINCT (ledger_row, loyalty_row, partner_row)) AS repeat_count,
       count(*) FILTER (carry_forward = 'Y') AS carried_count,
       coalesce(sum(amount) FILTER (amount > 0 AND NOT bad_date), 0)::DOUBLE AS debit,
       coalesce(sum(amount) FILTER (amount < 0 AND NOT bad_date), 0)::DOUBLE AS credit
FROM ($parsed_rows)
GROUP BY 1, 2, 3
