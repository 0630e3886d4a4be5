"""Readers for the feeds, the mailbox and email attachments."""
