SELECT * FROM ($recon_summary)
WHERE statement_date = (SELECT max(statement_date) FROM ($raw_rows))
