"""The reconciliation report: remarks, summary, detail tables, and the published SQL table."""
