"""Management reports: match rates, causes of reconciliation breaks, balances and month-end cutoff."""
