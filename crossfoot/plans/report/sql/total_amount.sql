SELECT sum(amount)::DOUBLE AS total_alp_amount FROM ($valid_rows) WHERE feed = 'loyalty'
