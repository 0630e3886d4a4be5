"""Message search, attachment ingestion and sender monitoring for feeds delivered by e-mail."""
