-- DuckDB counts edits in bytes, so the no-break space, the one wide character that the ledger is
-- known to slip into references, is replaced by a one-byte stand-in.
WITH orphans AS (
    SELECT *, upper(replace(trim(reference, ' '), chr(160), chr(1))) AS spelling
    FROM ($daily_positions)
    WHERE (ledger_amount IS NULL) <> (loyalty_amount IS NULL)
)
SELECT statement_date, g.reference AS ledger_reference, l.reference AS loyalty_reference,
       levenshtein(g.spelling, l.spelling)::INT AS distance,
       abs(g.ledger_amount - l.loyalty_amount)::DOUBLE AS difference,
       count(*) OVER candidates AS candidate_count
FROM (FROM orphans WHERE loyalty_amount IS NULL) g
JOIN (FROM orphans WHERE ledger_amount IS NULL) l USING (statement_date)
WHERE distance <= 2
WINDOW candidates AS (PARTITION BY statement_date, g.reference)
QUALIFY row_number() OVER (candidates ORDER BY distance, difference, l.reference) = 1
