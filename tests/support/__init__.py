"""Synthetic test data and comparison helpers."""
