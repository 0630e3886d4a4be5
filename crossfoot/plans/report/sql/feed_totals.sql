SELECT * REPLACE (amount::DOUBLE AS amount) FROM ($exact_totals)
