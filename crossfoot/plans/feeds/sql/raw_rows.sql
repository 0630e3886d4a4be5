-- All rows of the three feeds under common names, still as text.
SELECT 'ledger' AS feed, statement_date, reference, doc_no AS item_id, amount AS amount_text,
       doc_date AS date_text, NULL AS pair_status, matching_status, carry_forward, source_id,
       outlet_code, feed_file_name, t AS ledger_row
FROM ledger_postings t
UNION ALL BY NAME
SELECT 'loyalty' AS feed, statement_date, p_xblnr AS reference, p_transactionid AS item_id,
       dc_net_amount AS amount_text, p_transactiondate AS date_text,
       partner_level_1_status AS pair_status, matching_status, carry_forward, source_id,
       outlet_code, feed_file_name, t AS loyalty_row
FROM loyalty_transactions t
UNION ALL BY NAME
SELECT 'partner' AS feed, statement_date, p_xblnr AS reference, bill_number AS item_id,
       dc_net_amount AS amount_text, bill_date AS date_text,
       loyalty_level_1_status AS pair_status, matching_status, carry_forward, source_id,
       outlet_code, feed_file_name, t AS partner_row
FROM partner_bills t
