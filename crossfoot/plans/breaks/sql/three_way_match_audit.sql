SELECT statement_date, reference, ledger_amount::DOUBLE AS ledger_amount,
       loyalty_amount::DOUBLE AS loyalty_amount, partner_amount::DOUBLE AS partner_amount,
       gap::DOUBLE AS gap,
       CASE
           WHEN ledger_amount + loyalty_amount + partner_amount IS NULL THEN 'incomplete'
           WHEN gap = 0 THEN 'equal'
           WHEN gap <= 1 THEN 'rounding'
           ELSE 'differs'
       END AS verdict,
       is_open, all_matched,
       (is_open AND verdict = 'equal') OR (all_matched AND verdict IN ('incomplete', 'differs'))
           AS disputed
FROM ($daily_positions)
