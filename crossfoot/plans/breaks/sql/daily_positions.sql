-- Each reference on each statement, with exact amounts.
SELECT statement_date, reference,
       sum(amount) FILTER (feed = 'ledger') AS ledger_amount,
       sum(amount) FILTER (feed = 'loyalty') AS loyalty_amount,
       sum(amount) FILTER (feed = 'partner') AS partner_amount,
       [coalesce(ledger_amount, 0), coalesce(loyalty_amount, 0), coalesce(partner_amount, 0)]
           AS amounts,
       list_max(amounts) - list_min(amounts) AS gap,
       bool_or(matching_status = 'UNMATCHED') AS is_open,
       bool_and(matching_status = 'MATCHED') AS all_matched,
       min(nullif(outlet_code, '')) AS outlet_code
FROM ($valid_rows)
WHERE reference <> ''
GROUP BY statement_date, reference
