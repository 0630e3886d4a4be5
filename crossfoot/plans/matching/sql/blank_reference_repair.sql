WITH items AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, * FROM ($valid_rows) WHERE feed <> 'ledger'
)
SELECT own.feed, own.statement_date, own.item_id, own.amount::DOUBLE AS amount,
       count(DISTINCT other.reference) AS candidate_count,
       if(candidate_count = 1, min(other.reference), NULL) AS suggested_reference
FROM items own
LEFT JOIN (FROM items WHERE reference <> '' AND trim(item_id, '0') <> '') other
    ON other.item_id = own.item_id AND other.feed <> own.feed
WHERE own.reference = ''
GROUP BY own.row_id, own.feed, own.statement_date, own.item_id, own.amount
