"""Date parsing and formatting expressions that take a column name.

Parsers return null unless the text is a valid date in exactly the expected format. A regex checks
the format and a cast validates the date, so results do not depend on parser policy or time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    date_sub,
    expr,
    regexp_replace,
    weekday,
    when,
)

# Two-digit years at or above the pivot map to 19xx, as in POSIX.
CENTURY_PIVOT = "69"

_YEAR = r"\A(?!0000)\d{4}"


def _parse_if_matches(column: str, pattern: str, parse_sql: str) -> Column:
    return expr(f"IF({column} RLIKE r'{pattern}', {parse_sql}, NULL)")


def parse_iso_date(column: str) -> Column:
    """Parse a date such as ``2024-02-01`` or ``2024-2-1``."""
    return _parse_if_matches(
        column, rf"{_YEAR}-\d\d?-\d\d?\z", f"try_cast({column} AS date)"
    )


def parse_iso_time(column: str) -> Column:
    """Read ``2024-02-01 10:15:00``, padded or not, as a time without zone."""
    pattern = rf"{_YEAR}-\d\d?-\d\d? \d\d?:\d\d?:\d\d?\z"
    return _parse_if_matches(column, pattern, f"try_cast({column} AS timestamp_ntz)")


def parse_padded_time(column: str) -> Column:
    """Read a fully padded ``2024-02-01 10:15:00``, or ``2024-02-01`` as its midnight."""
    pattern = rf"{_YEAR}-\d\d-\d\d(?: \d\d:\d\d:\d\d)?\z"
    return _parse_if_matches(column, pattern, f"try_cast({column} AS timestamp_ntz)")


def parse_day_first_date(column: str) -> Column:
    """Parse a day-first date such as ``01/02/24`` or ``1/2/24`` (1 February 2024)."""
    day = f"substring_index({column}, '/', 1)"
    month = f"substring_index(substring_index({column}, '/', 2), '/', -1)"
    year = f"substring_index({column}, '/', -1)"
    century = f"IF({year} >= '{CENTURY_PIVOT}', '19', '20')"
    iso_date = f"concat({century}, {year}, '-', {month}, '-', {day})"
    return _parse_if_matches(
        column, r"\A\d\d?/\d\d?/\d\d\z", f"try_cast({iso_date} AS date)"
    )


def repair_date(column: str) -> Column:
    """Parse day-first dates: ``1.2.2024``, ``1/2/2024``, ``1/2/2024 10:15:00`` or ``1-2-24``."""
    day_month_pattern = r"\A(\d\d?){0}(\d\d?){0}".format
    year_pattern = r"((?!0000)\d{4})"
    time_pattern = r"((?: \d\d?:\d\d?:\d\d?)?)"
    century = expr(f"IF(right({column}, 2) >= '{CENTURY_PIVOT}', '19', '20')")

    def reorder_to_iso(pattern: str, suffix: str = "") -> Column:
        reordered = regexp_replace(column, pattern, f"$3-$2-$1{suffix}")
        return when(col(column).rlike(pattern), reordered)

    return coalesce(
        reorder_to_iso(rf"{day_month_pattern('[.]')}{year_pattern}\z"),
        reorder_to_iso(
            rf"{day_month_pattern('/')}{year_pattern}{time_pattern}\z", "$4"
        ),
        concat(century, reorder_to_iso(rf"{day_month_pattern('-')}(\d\d)\z")),
    ).try_cast("timestamp_ntz")


def format_report_date(column: str) -> Column:
    """Format a date for display in reports, e.g. ``01-02-2024``."""
    return _format_date(column, "{day}, '-', {month}, '-', {year}")


def date_label(column: str) -> Column:
    """Format a date for report paths, e.g. ``01022024``."""
    return _format_date(column, "{day}, {month}, {year}")


def month_label(column: str) -> Column:
    """Format a date as year and month, e.g. ``2024-02``."""
    return _format_date(column, "{year}, '-', {month}")


def week_start(column: str) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(column, weekday(column))


def _format_date(column: str, template: str) -> Column:
    # Avoid date_format: it converts through the session time zone, where the date may not exist.
    widths = {"year": 4, "month": 2, "day": 2}
    parts = {
        part: f"lpad({part}({column}), {width}, '0')" for part, width in widths.items()
    }
    return expr(f"concat({template.format(**parts)})")
