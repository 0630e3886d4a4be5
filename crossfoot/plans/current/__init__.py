"""Persisted current-state tables, updated incrementally.

Every load is atomic and idempotent.
"""
