SELECT statement_date, reference, count(DISTINCT status)::INT AS status_count,
       string_agg(status, '|' ORDER BY status) FILTER (feed = 'ledger') AS ledger_statuses,
       string_agg(status, '|' ORDER BY status) FILTER (feed = 'loyalty') AS loyalty_statuses,
       string_agg(status, '|' ORDER BY status) FILTER (feed = 'partner') AS partner_statuses
FROM (SELECT DISTINCT feed, statement_date, reference, matching_status AS status FROM ($valid_rows))
WHERE reference <> ''
GROUP BY ALL
HAVING status_count > 1
