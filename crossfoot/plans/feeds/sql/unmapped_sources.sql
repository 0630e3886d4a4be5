SELECT feed, coalesce(source_id, '') AS source_id, count(*) AS row_count,
       min(statement_date) AS first_seen, max(statement_date) AS last_seen
FROM ($raw_rows) LEFT JOIN source_names USING (source_id)
WHERE coalesce(source_name, '') = ''
GROUP BY 1, 2
