"""Batch jobs, organized into one package per domain.

Each package contains DataFrame transformations that represent money as exact decimals, and a
``queries`` module that runs them on a data directory and casts money to doubles for output.
"""
