SELECT outlet_code, statement_date, sum(if(feed = 'loyalty', amount, 0))::DOUBLE AS accrued,
       sum(if(feed = 'ledger', amount, 0))::DOUBLE AS posted,
       (sum(sum(if(feed = 'loyalty', amount, -amount)))
           OVER (PARTITION BY outlet_code ORDER BY statement_date))::DOUBLE AS balance
FROM ($valid_rows)
WHERE feed <> 'partner' AND carry_forward <> 'Y'
GROUP BY outlet_code, statement_date
