"""Corpus preparation for LLM training: scoring, deduplication, mixing and tokenization.

Document operators read the ``doc_id`` and ``text`` columns; vector operators read ``vec_id`` and
``embedding``. Unless documented otherwise, an operator returns each input row exactly once with all
its columns, and any column it adds overwrites an input column of the same name.
"""
