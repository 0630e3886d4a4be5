"""Approximate queries using mergeable sketches, for metrics that do not justify a full shuffle."""
