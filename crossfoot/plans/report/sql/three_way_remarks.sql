SELECT feed, statement_date, reference, item_id, amount::DOUBLE AS amount, matching_status,
       three_way_remarks, action
FROM ($explained_rows)
