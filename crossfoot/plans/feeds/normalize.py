"""Normalize the three raw text feeds into the common typed schema that most other jobs use.

A row is *valid* when its amount and date are each blank or well formed. Invalid rows are excluded
from results and quarantined, so that a malformed amount is never treated as zero.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct

from crossfoot.errors import InvalidRowError
from crossfoot.functions.money import parse_amount
from crossfoot.functions.text import null_to_empty
from crossfoot.operators.columns import select_columns, require_columns, union_all
from crossfoot.operators.lookups import add_lookup_value
from crossfoot.operators.skew import HeavyKeys, find_heavy_keys
from crossfoot.sources.feeds import FEEDS, Feeds, FeedSpec

# Key for comparing the three feeds. Includes the date, as statements are reconciled independently.
BATCH_KEY = ("statement_date", "reference")

# Predicates on normalized rows. Statuses come from an upstream matcher and are compared exactly.
MATCHED = "matching_status = 'MATCHED'"
UNMATCHED = "matching_status = 'UNMATCHED'"
HAS_REFERENCE = "reference <> ''"
# Open rows are redelivered on later statements with the carry-forward flag set.
FIRST_DELIVERY = "carry_forward <> 'Y'"

# Predicate on parsed rows.
INVALID = "bad_amount OR bad_date"


def parse_feed(
    raw_df: DataFrame, spec: FeedSpec, passthrough: Mapping[str, str]
) -> DataFrame:
    """Parse a feed's amounts and dates, flagging failures in ``bad_amount`` and ``bad_date``.

    ``passthrough`` lists extra columns to keep unchanged, as ``{output name: raw name}``.
    """
    column_mapping = {**spec.required, **passthrough}
    require_columns(raw_df, column_mapping.values(), f"feed '{spec.name}'")
    parsed_fields = struct(
        parse_amount("amount_text").alias("amount"),
        spec.parse_date("date_text").cast("timestamp_ntz").alias("item_time"),
    )
    return (
        select_columns(raw_df, column_mapping)
        # The generator blocks predicate pushdown, so filtering on validity won't parse twice.
        .select("*", inline(array(parsed_fields))).selectExpr(
            f"'{spec.name}' AS feed",
            "*",
            "amount IS NULL AS bad_amount",
            "item_time IS NULL AND coalesce(date_text, '') <> '' AS bad_date",
        )
    )


class ParsedFeed(NamedTuple):
    """A parsed feed that retains every raw column. ``handles`` maps raw names to their aliases.

    Unknown columns get positional aliases to avoid name collisions with internal columns.
    """

    spec: FeedSpec
    rows: DataFrame
    handles: dict[str, str]

    def column(self, raw_name: str) -> str:
        """Return the SQL expression for a raw column, or a SQL null if the feed lacks it."""
        return self.handles.get(raw_name, "STRING(NULL)")


def parse_with_all_columns(raw_df: DataFrame, spec: FeedSpec) -> ParsedFeed:
    """Parse a feed, retaining all of its raw columns."""
    common_names = {raw_name: name for name, raw_name in spec.required.items()}
    aliases = {
        c: common_names.get(c, f"_raw_{i}")
        for i, c in enumerate(dict.fromkeys(raw_df.columns))
    }
    passthrough = {alias: raw_name for raw_name, alias in aliases.items()}
    return ParsedFeed(spec, parse_feed(raw_df, spec, passthrough), aliases)


def valid_rows(
    parsed: DataFrame, text_columns: Sequence[str] = (), unchanged: Sequence[str] = ()
) -> DataFrame:
    """Return valid rows in the common schema. Nulls in ``text_columns`` become empty strings."""
    text_columns = ["reference", "matching_status", "carry_forward", *text_columns]
    return parsed.filter(f"NOT ({INVALID})").selectExpr(
        "feed",
        "statement_date",
        *(f"coalesce({name}, '') AS {name}" for name in text_columns),
        "item_time",
        "DATE(item_time) AS item_date",
        "amount",
        "source_id",
        "feed_file_name",
        *unchanged,
    )


def normalize_feed(feeds: Feeds, name: str, *extra_columns: str) -> DataFrame:
    """Return the valid rows of one batch or streaming feed in the common schema.

    ``extra_columns`` adds required text columns: ``item_id``, ``pair_status`` or a raw column name.
    """
    spec = FEEDS[name]
    passthrough = {column: spec.column_for(column) for column in extra_columns}
    return valid_rows(parse_feed(feeds[name], spec, passthrough), extra_columns)


def normalize(
    feeds: Feeds, *extra_columns: str, only: Sequence[str] = tuple(FEEDS)
) -> DataFrame:
    """Union the valid rows of the selected feeds (all three by default), labeled by ``feed``."""
    return union_all(normalize_feed(feeds, name, *extra_columns) for name in only)


def find_skewed_batch_keys(
    feeds: Feeds, only: Iterable[str], condition: str = "true"
) -> HeavyKeys:
    """Find the ``BATCH_KEY`` values with too many rows for one task, without parsing the feeds."""
    key_dfs = []
    for name in only:
        column_mapping = {
            key: FEEDS[name].required[key] for key in (*BATCH_KEY, "matching_status")
        }
        key_dfs.append(select_columns(feeds[name], column_mapping))
    return find_heavy_keys(union_all(key_dfs).fillna("").filter(condition), BATCH_KEY)


def with_source_name(df: DataFrame, source_names: DataFrame) -> DataFrame:
    """Look up ``source_name`` by ``source_id``, defaulting to an empty string for unmapped ids."""
    enriched = add_lookup_value(df, source_names, "source_id", "source_name")
    return enriched.withColumn("source_name", null_to_empty("source_name"))


def require_valid(feeds: Feeds) -> None:
    """Raise ``InvalidRowError`` with a sample value if any feed has an invalid row."""
    parsed = union_all(
        parse_feed(raw_df, FEEDS[name], {}) for name, raw_df in feeds.items()
    )
    if row := parsed.filter(INVALID).first():
        detail = (
            f"amount {row.amount_text!r}"
            if row.bad_amount
            else f"date {row.date_text!r}"
        )
        raise InvalidRowError(
            f"feed '{row.feed}' has a malformed {detail} on {row.statement_date}"
        )


def build_normalized_table(
    feeds: Feeds, source_names: DataFrame, strict: bool = False
) -> DataFrame:
    """Return all valid rows with their item ids, outlet codes and source names.

    If ``strict`` is set, any invalid row raises ``InvalidRowError``.
    """
    normalized = normalize(feeds, "item_id", "outlet_code")
    if strict:
        require_valid(feeds)
    return with_source_name(normalized, source_names).select(
        "feed",
        "statement_date",
        "reference",
        "item_id",
        "item_date",
        "amount",
        "matching_status",
        "carry_forward",
        "source_name",
        "outlet_code",
        "feed_file_name",
    )
