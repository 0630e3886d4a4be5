SELECT reference, count(reference) AS reference_count
FROM ($publish_reconciled_table)
GROUP BY reference
