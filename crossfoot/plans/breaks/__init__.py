"""Reconciliation breaks (references that remain unmatched): amounts, aging and ownership."""
