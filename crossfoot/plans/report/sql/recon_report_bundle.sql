-- The summary spans the same statuses and references as the feeds, and has the ledger's amount.
WITH valid AS ($valid_rows),
summary_sizes AS (SELECT statement_date, count(*) AS size FROM ($recon_summary) GROUP BY ALL),
expected AS (
    SELECT *,
           unnest(['Summary', 'SAP_GL', 'ALP_TRANSACTION_DETAILS', 'CAPILLARY_TRANSACTION_REPORT'])
               AS table_name,
           unnest(['all', 'ledger', 'loyalty', 'partner']) AS scope
    FROM summary_sizes
),
figures AS (
    SELECT statement_date, scope, count(*) AS row_count,
           sum(amount) FILTER (scope <> 'all' OR feed = 'ledger') AS amount,
           first(reference ORDER BY matching_status, reference) AS first_reference,
           last(reference ORDER BY matching_status, reference) AS last_reference
    FROM (SELECT *, unnest([feed, 'all']) AS scope FROM valid)
    GROUP BY statement_date, scope
)
SELECT statement_date, table_name, strftime(statement_date, '%d%m%Y') AS date_label,
       if(scope = 'all', size, coalesce(row_count, 0)) AS row_count,
       coalesce(amount, 0)::DOUBLE AS amount, first_reference, last_reference
FROM expected LEFT JOIN figures USING (statement_date, scope)
