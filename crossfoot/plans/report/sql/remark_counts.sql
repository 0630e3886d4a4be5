SELECT statement_date, feed, kind, label, count(*) AS row_count,
       (row_number() OVER (
           PARTITION BY statement_date, feed, kind ORDER BY count(*) DESC, label))::INT AS place
FROM (
    SELECT statement_date, feed, unnest(['remark', 'action']) AS kind,
           unnest([three_way_remarks, action]) AS label
    FROM ($explained_rows)
)
GROUP BY statement_date, feed, kind, label
