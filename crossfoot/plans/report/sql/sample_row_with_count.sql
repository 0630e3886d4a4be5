WITH published AS (SELECT * EXCLUDE (statement_date) FROM ($publish_reconciled_table))
SELECT specimen.*, reference_count
FROM (SELECT count(reference) AS reference_count FROM published)
LEFT JOIN (FROM published ORDER BY ALL NULLS FIRST LIMIT 1) specimen ON true
