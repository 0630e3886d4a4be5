WITH totals AS ($exact_totals),
kept AS (
    SELECT * FROM totals
    QUALIFY row_number() OVER (
        PARTITION BY feed, statement_date, reference, matching_status
        ORDER BY date_text, carry_forward, source_name) = 1
)
SELECT statement_date, reference, g.doc_no, NULL::VARCHAR AS doc_date,
       coalesce(nullif(g.carry_forward, ''), nullif(l.carry_forward, ''), p.carry_forward)
           AS carry_forward,
       matching_status, l.row_count AS alp_count, p.row_count AS capillary_count,
       g.row_count AS sap_count, l.amount::DOUBLE AS alp_amount,
       p.amount::DOUBLE AS capillary_amount, g.amount::DOUBLE AS sap_amount,
       abs(coalesce(l.amount, 0) - coalesce(p.amount, 0))::DOUBLE AS alp_vs_capillary_diff,
       abs(coalesce(l.amount, 0) - coalesce(g.amount, 0))::DOUBLE AS alp_vs_sap_diff,
       coalesce(nullif(g.three_way_remarks, ''), nullif(l.three_way_remarks, ''),
                p.three_way_remarks) AS three_way_remarks,
       coalesce(nullif(g.action, ''), nullif(l.action, ''), p.action) AS action
FROM (FROM totals WHERE feed = 'ledger') g
FULL JOIN (FROM kept WHERE feed = 'loyalty') l USING (statement_date, reference, matching_status)
FULL JOIN (FROM kept WHERE feed = 'partner') p USING (statement_date, reference, matching_status)
