WITH RECURSIVE mentions AS (
    SELECT DISTINCT feed = 'ledger' AS in_ledger, item_id, reference
    FROM ($valid_rows)
    WHERE reference <> ''
),
links AS (
    SELECT DISTINCT one.reference AS origin, other.reference AS target
    FROM (FROM mentions WHERE trim(item_id, '0') <> '') one JOIN mentions other
        USING (in_ledger, item_id)
),
reached(reference, start) AS (
    SELECT reference, reference FROM mentions
    UNION
    SELECT target, start FROM reached JOIN links ON origin = reference WHERE start < target
)
SELECT reference, min(start) AS group_id, count(*) OVER (PARTITION BY min(start)) AS group_size
FROM reached
GROUP BY reference
