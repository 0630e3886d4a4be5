"""Reference implementations of the jobs in plain single-node SQL.

The ``sql`` directories next to the jobs contain DuckDB statements over views named after the input
tables. They favor readability over performance, and the tests validate the Spark jobs against them.
A statement can include another with a ``$statement_name`` placeholder.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path
from string import Template


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, both queries and shared fragments."""
    return sorted(_find_sql_files())


def load_statement(name: str) -> str:
    """Return the statement in ``<name>.sql`` with its includes expanded recursively."""
    template = Template(_find_sql_files()[name].read_text(encoding="utf-8"))
    return template.substitute(
        {dep: load_statement(dep) for dep in template.get_identifiers()}
    )
