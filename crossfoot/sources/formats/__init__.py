"""Executor-side parsers for file formats that Spark cannot read natively."""
