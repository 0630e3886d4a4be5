SELECT source_name, paymentcode, statuscode, count(*) AS row_count,
       count(*) FILTER (matching_status = 'UNMATCHED') AS unmatched_count,
       coalesce(sum(amount) FILTER (matching_status = 'UNMATCHED'), 0)::DOUBLE AS unmatched_amount
FROM (
    SELECT *, coalesce(loyalty_row.paymentcode, '') AS paymentcode,
           coalesce(loyalty_row.statuscode, '') AS statuscode
    FROM ($valid_rows)
    WHERE feed = 'loyalty' AND carry_forward <> 'Y'
)
GROUP BY CUBE (source_name, paymentcode, statuscode)
