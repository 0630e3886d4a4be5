"""Idempotent writers that can be rerun after an interruption without duplicating rows."""
