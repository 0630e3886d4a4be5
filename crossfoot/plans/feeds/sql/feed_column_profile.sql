WITH cells AS (
    SELECT 'ledger' AS feed, *
    FROM ledger_postings
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (statement_date))))
    UNION ALL
    SELECT 'loyalty', *
    FROM loyalty_transactions
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (statement_date))))
    UNION ALL
    SELECT 'partner', *
    FROM partner_bills
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (statement_date))))
)
SELECT feed, column_name, count(*) AS row_count, count(*) - count(value) AS null_count,
       count(*) FILTER (value = '') AS empty_count, count(DISTINCT value) AS distinct_count,
       max(length(value))::INT AS max_length
FROM cells
GROUP BY ALL
