"""Monetary amounts as exact decimals, so totals do not depend on summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, translate, when

MONEY = "decimal(18,4)"
MONEY_LIMIT = 10**14
UNITS_PER_ONE = 10_000

_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_NUMBER = rf"\A *[+-]?{_DIGITS}(?:[eE][+-]?0*\d{{1,4}})? *\z"
# Match empty strings and numbers that evaluate to zero but whose exponent breaks a decimal cast.
_ZERO_WITH_EXPONENT = r"(?:0++\.?0*+|\.0++)[eE][+-]?\d+"
_UNDERFLOW = rf"{_DIGITS}[eE]-0*[1-9]\d{{4,}}"
_ZERO = rf"\A(?: *[+-]?(?:{_ZERO_WITH_EXPONENT}|{_UNDERFLOW}) *)?\z"


def parse_amount(column: str) -> Column:
    """Parse an amount: 0 if blank, null if malformed or at least 10^14 in magnitude.

    A sign, an exponent and surrounding spaces are allowed; thousands separators are not. The
    value is rounded half away from zero to four decimal places.
    """
    number_sql = f"IF({column} RLIKE r'{_NUMBER}', try_cast({column} AS {MONEY}), NULL)"
    zero_sql = f"IF(coalesce({column}, '') RLIKE r'{_ZERO}', 0, NULL)"
    return expr(f"coalesce({number_sql}, {zero_sql})")


def parse_accounting_amount(column: str) -> Column:
    """Parse accounting negatives (``12.50-``, ``(12.50)``) and thousands separators (``-1,200.50``).

    Any other format returns null.
    """
    unsigned_pattern = r"\d+(?:\.\d+)?"
    negative_pattern = rf"\A(?:{unsigned_pattern}-|\({unsigned_pattern}\))\z"
    thousands_pattern = r"\A-?\d{1,3}(?:,\d{3})++(?:\.\d+)?\z"
    normalized = when(
        col(column).rlike(negative_pattern),
        concat(lit("-"), translate(column, "()-", "")),
    ).when(col(column).rlike(thousands_pattern), translate(column, ",", ""))
    return normalized.try_cast(MONEY)


def null_to_zero(number: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(number, lit(0))


def absolute_difference(left: Column | str, right: Column | str) -> Column:
    """Return the absolute difference between two amounts, treating null as 0."""
    return F.abs(null_to_zero(left) - null_to_zero(right))
