-- All rows with their parsed amount and time, and which of the two is malformed.
SELECT *, amount IS NULL AS bad_amount,
       item_time IS NULL AND coalesce(date_text, '') <> '' AS bad_date
FROM (
    SELECT *,
        CASE
            WHEN coalesce(amount_text, '') = '' THEN 0
            WHEN regexp_full_match(amount_text, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                THEN TRY_CAST(trim(amount_text) AS DECIMAL(18, 4))
        END AS amount,
        CASE
            WHEN date_text LIKE '0000%' THEN NULL
            WHEN feed = 'ledger' AND regexp_full_match(date_text, '\d{4}-\d\d?-\d\d?')
                THEN try_strptime(date_text, '%Y-%m-%d')
            WHEN feed = 'loyalty'
                AND regexp_full_match(date_text, '\d{4}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?')
                THEN try_strptime(date_text, '%Y-%m-%d %H:%M:%S')
            WHEN feed = 'partner' AND regexp_full_match(date_text, '\d\d?/\d\d?/\d\d')
                THEN try_strptime(date_text, '%d/%m/%y')
        END AS item_time
    FROM ($raw_rows)
)
