"""Column selection and renaming by exact name.

Feed headers can contain dots, spaces, duplicates and names that differ only in case. Spark's name
resolution is not exact, so these operators select columns by position and compare names in Python.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType

from crossfoot.errors import MissingColumnError, UnwritableOutputError


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def require_columns(df: DataFrame, names: Iterable[str], dataset_name: str) -> None:
    """Raise ``MissingColumnError`` listing any required columns that are missing."""
    missing = [name for name in dict.fromkeys(names) if name not in df.columns]
    if missing:
        raise MissingColumnError(
            f"{dataset_name} lacks required column(s): {', '.join(missing)}"
        )


def select_columns(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select and alias columns using a ``{new name: existing name}`` mapping.

    Duplicate names resolve to the first occurrence. Missing columns become null string columns.
    """
    names = unique_names = df.columns
    if len({name.lower() for name in names}) < len(names):
        unique_names = [f"_{position}" for position in range(len(names))]
        df = df.toDF(*unique_names)

    def resolve_column(name: str) -> str:
        return (
            quoted(unique_names[names.index(name)]) if name in names else "STRING(NULL)"
        )

    return df.selectExpr(
        *(f"{resolve_column(old)} AS {quoted(new)}" for new, old in column_map.items())
    )


def conform_to_schema(
    df: DataFrame, columns: Sequence[str], pass_through: bool = False
) -> DataFrame:
    """Select ``columns`` in order, followed by all remaining columns if ``pass_through`` is set."""
    names = [*columns, *df.columns] if pass_through else columns
    return select_columns(df, {name: name for name in names})


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously by exact name, ignoring missing columns."""
    return df.toDF(*(new_names.get(name, name) for name in df.columns))


def uppercase_headers(df: DataFrame) -> DataFrame:
    """Uppercase all column names, raising ``UnwritableOutputError`` if any collide."""
    names = [name.upper() for name in df.columns]
    duplicates = [name for name, count in Counter(names).items() if count > 1]
    if duplicates:
        raise UnwritableOutputError(
            f"several columns would be headed {', '.join(duplicates)}"
        )
    return df.toDF(*names)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply as the last step of a query, after all arithmetic."""
    return df.selectExpr(
        *(
            (
                f"DOUBLE({quoted(field.name)}) AS {quoted(field.name)}"
                if isinstance(field.dataType, DecimalType)
                else quoted(field.name)
            )
            for field in df.schema
        )
    )
