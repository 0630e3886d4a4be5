"""Generic DataFrame operators with no feed-specific logic."""
