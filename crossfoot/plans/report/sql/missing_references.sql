SELECT DISTINCT statement_date, reference, lacking AS missing_from
FROM ($explained_rows)
WHERE matching_status = 'UNMATCHED' AND reference <> '' AND lacking <> ''
