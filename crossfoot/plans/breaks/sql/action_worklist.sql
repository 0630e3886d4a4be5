SELECT statement_date, action,
       (row_number() OVER (team ORDER BY size DESC, reference, matching_status))::INT AS place,
       reference, matching_status, size::DOUBLE AS exposure, count(*) OVER team AS action_breaks,
       (sum(size) OVER team)::DOUBLE AS action_exposure
FROM (
    SELECT *, greatest(alp_vs_capillary_diff, alp_vs_sap_diff) AS size FROM ($exact_total_summary)
)
WHERE action <> 'No Action Required'
WINDOW team AS (PARTITION BY statement_date, action)
QUALIFY place <= 20
