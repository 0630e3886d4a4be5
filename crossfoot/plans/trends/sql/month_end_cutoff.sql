WITH valid AS ($valid_rows),
postings AS (
    SELECT DISTINCT reference, try_strptime(ledger_row.post_date, '%Y-%m-%d')::DATE AS posted_on
    FROM valid
    WHERE reference <> '' AND regexp_full_match(ledger_row.post_date, '\d{4}-\d\d?-\d\d?')
),
transactions AS (
    SELECT item_date, amount, (
        SELECT min(posted_on) FROM postings
        WHERE postings.reference = valid.reference AND posted_on >= item_date) AS posted_on
    FROM valid
    WHERE feed = 'loyalty' AND item_date IS NOT NULL AND carry_forward <> 'Y'
)
SELECT strftime(item_date, '%Y-%m') AS transaction_month,
       coalesce(strftime(posted_on, '%Y-%m'), '') AS posting_month, count(*) AS row_count,
       sum(amount)::DOUBLE AS amount, avg(posted_on - item_date) AS mean_lag_days
FROM transactions
GROUP BY ALL
