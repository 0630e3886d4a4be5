"""String column helpers. Blank means null or empty; whitespace is not considered blank."""

from __future__ import annotations

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    from_json,
    lit,
    ltrim,
    nullif,
    octet_length,
    sha2,
    unhex,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string so the value can be used as a grouping or join key."""
    return coalesce(text, lit(""))


def or_null(text: Column | str) -> Column:
    """Replace an empty string with null so aggregate functions ignore it."""
    return nullif(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null or empty. The result is never null."""
    return null_to_empty(text) == ""


def first_non_blank(*columns: Column | str) -> Column:
    """Return the first non-blank value, or the last value unchanged if all are blank."""
    return coalesce(*map(or_null, columns[:-1]), columns[-1])


def strip_leading_zeros(identifier: Column | str) -> Column:
    """Strip leading zeros, as a spreadsheet does when it coerces an ID to a number."""
    return ltrim(identifier, lit("0"))


def is_usable_id(identifier: Column | str) -> Column:
    """Return whether an ID is neither blank nor all zeros, the upstream placeholders for no ID."""
    return null_to_empty(strip_leading_zeros(identifier)) != ""


def text_digest(columns: Iterable[str]) -> Column:
    """Compute a SHA-256 hash over several string columns, distinguishing null from empty."""
    # Length-prefix each value so its content cannot be mistaken for a field delimiter.
    length_prefixed = (
        concat_ws(":", octet_length(column), column) for column in columns
    )
    return unhex(sha2(concat_ws(",", *length_prefixed), 256))


def to_sql_literals(texts: Iterable[str]) -> str:
    """Format arbitrary strings as a comma-separated list of escaped SQL literals."""
    return ", ".join(
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )


def text_array(texts: Iterable[str]) -> Column:
    """Build a string array of any length from a single literal."""
    return from_json(lit(json.dumps(list(texts))), "array<string>")
