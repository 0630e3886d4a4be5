"""Parsing, validation and data quality checks for the raw feeds."""
