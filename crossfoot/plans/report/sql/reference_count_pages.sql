SELECT * FROM (
    SELECT unnest([1000, 1000000]) AS page_limit, *
    FROM (
        SELECT row_number() OVER (ORDER BY reference NULLS FIRST) - 1 AS row_no, *
        FROM ($count_by_reference)
    )
)
WHERE row_no < page_limit
