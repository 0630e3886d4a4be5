"""Embedding validation for vector search."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, col, exists, greatest, when


def valid_vector_or_null() -> Column:
    """Return ``embedding`` as an array of doubles, or null if it is invalid.

    A vector is invalid if it is null, is all zeros, or contains a null or non-finite element.
    """
    vector = col("embedding").cast("array<double>")
    # Spark orders NaN above infinity.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = ~exists(vector, lambda x: x.isNull())
    return when((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, vector)
