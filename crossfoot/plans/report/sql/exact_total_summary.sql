-- The total summary, with the amounts still decimals.
SELECT statement_date, reference,
       min(item_id) FILTER (feed = 'ledger' AND item_id <> '') AS doc_no,
       strftime(min(item_date) FILTER (feed = 'ledger'), '%d-%m-%Y') AS doc_date,
       min(nullif(carry_forward, '')) AS carry_forward, matching_status,
       (sum((feed_file_name IS NOT NULL)::INT) FILTER (feed = 'loyalty'))::BIGINT AS alp_count,
       (sum((feed_file_name IS NOT NULL)::INT) FILTER (feed = 'partner'))::BIGINT
           AS capillary_count,
       (sum((feed_file_name IS NOT NULL)::INT) FILTER (feed = 'ledger'))::BIGINT AS sap_count,
       sum(amount) FILTER (feed = 'loyalty') AS alp_amount,
       sum(amount) FILTER (feed = 'partner') AS capillary_amount,
       sum(amount) FILTER (feed = 'ledger') AS sap_amount,
       abs(coalesce(alp_amount, 0) - coalesce(capillary_amount, 0)) AS alp_vs_capillary_diff,
       abs(coalesce(alp_amount, 0) - coalesce(sap_amount, 0)) AS alp_vs_sap_diff,
       arg_min(three_way_remarks, feed) FILTER (three_way_remarks <> '') AS three_way_remarks,
       arg_min(action, feed) FILTER (action <> '') AS action
FROM ($explained_rows)
GROUP BY statement_date, reference, matching_status
