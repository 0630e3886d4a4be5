"""Decision tables: ordered rules that set several string columns together."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when


class Rule(NamedTuple):
    """A SQL condition and its output values. A condition that evaluates to null does not match."""

    condition: str
    values: Sequence[Column | str]


def apply_rules(
    df: DataFrame, columns: Sequence[str], rules: Sequence[Rule]
) -> DataFrame:
    """Set ``columns`` from each row's first matching rule, defaulting to empty strings."""
    conditions = [expr(rule.condition) for rule in rules]
    column_exprs = {}
    for position, name in enumerate(columns):
        case_expr = when(conditions[0], rules[0].values[position])
        for condition, rule in zip(conditions[1:], rules[1:], strict=True):
            case_expr = case_expr.when(condition, rule.values[position])
        column_exprs[name] = case_expr.otherwise("")
    return df.withColumns(column_exprs)
