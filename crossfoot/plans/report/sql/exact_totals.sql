-- Each feed's totals, with the amount still a decimal.
SELECT feed, statement_date, reference, if(feed = 'ledger', item_id, '') AS doc_no, date_text,
       carry_forward, matching_status, source_name, three_way_remarks, action,
       sum(amount) AS amount, count(feed_file_name) AS row_count
FROM ($explained_rows)
GROUP BY ALL
