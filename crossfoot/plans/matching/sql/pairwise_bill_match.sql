SELECT statement_date, item_id AS transaction_id,
       count(*) FILTER (feed = 'loyalty') AS loyalty_count,
       count(*) FILTER (feed = 'partner') AS partner_count,
       (sum(amount) FILTER (feed = 'loyalty'))::DOUBLE AS loyalty_amount,
       (sum(amount) FILTER (feed = 'partner'))::DOUBLE AS partner_amount,
       CASE
           WHEN min(feed) = max(feed) THEN min(feed) || '_only'
           WHEN sum(if(feed = 'loyalty', amount, -amount)) = 0 THEN 'equal'
           ELSE 'differs'
       END AS outcome,
       if(outcome = 'equal', count(*) FILTER (pair_status = 'UNMATCHED'),
          count(*) FILTER (pair_status = 'MATCHED')) AS disputed_count
FROM ($valid_rows)
WHERE feed <> 'ledger' AND trim(item_id, '0') <> ''
GROUP BY statement_date, item_id
