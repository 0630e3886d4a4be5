WITH firsts AS (
    SELECT reference,
           min(statement_date) FILTER (feed = 'ledger') AS ledger_first,
           min(statement_date) FILTER (feed = 'loyalty') AS loyalty_first,
           min(statement_date) FILTER (feed = 'partner') AS partner_first
    FROM ($valid_rows)
    WHERE reference <> ''
    GROUP BY reference
)
SELECT *,
       concat_ws(',', if(ledger_first IS NULL, 'ledger', NULL),
                 if(loyalty_first IS NULL, 'loyalty', NULL),
                 if(partner_first IS NULL, 'partner', NULL)) AS missing_in,
       if(missing_in = '', greatest(ledger_first, loyalty_first, partner_first)
           - least(ledger_first, loyalty_first, partner_first), NULL)::INT AS lag_days
FROM firsts
