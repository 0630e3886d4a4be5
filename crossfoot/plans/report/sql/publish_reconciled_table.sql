SELECT statement_date, nullif(reference, '') AS reference, p_transactionid, date_text,
       dc_amount AS alp_amount, three_way_remarks, action
FROM ($recon_transaction_detail)
