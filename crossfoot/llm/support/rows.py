"""Join results back to the input rows without column name collisions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2, struct, substring, unhex

from crossfoot.operators.skew import HeavyKeys, join_lookup


def digest(content: Column | str) -> Column:
    """Return the first 16 bytes of a string or binary value's SHA-256. Null counts as empty."""
    content_bytes = coalesce(content, lit(b"")).cast("binary")
    return unhex(substring(sha2(content_bytes, 256), 1, 32))


def text_key() -> Column:
    """Return the content hash of ``text``, which exact duplicates share."""
    return digest(col("text").cast("binary"))


def attach_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, heavy_keys: HeavyKeys
) -> DataFrame:
    """Pack each input row into a ``row`` struct and join it to ``lookup_df`` on ``key``."""
    packed_df = df.select(struct("*").alias("row"), key.alias("key"))
    return join_lookup(packed_df, lookup_df, ["key"], heavy=heavy_keys)


def unpack_row(
    packed_df: DataFrame, new_columns: Mapping[str, Column | str]
) -> DataFrame:
    """Expand the ``row`` struct and append ``new_columns``, replacing columns of the same name."""
    passthrough_names = [
        name
        for name in packed_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    results = {
        name: F.expr(expr) if isinstance(expr, str) else expr
        for name, expr in new_columns.items()
    }
    return packed_df.select(
        *(col("row")[name].alias(name) for name in passthrough_names),
        *(result.alias(name) for name, result in results.items()),
    )


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate
