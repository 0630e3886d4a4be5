"""Assign each row a remark explaining its match status and an action naming who must follow up.

Both are derived from the row's status and from which feeds contain its reference on the same
statement. Amounts are not compared: an unmatched reference present in all three feeds is *assumed*
to be an amount mismatch. ``crossfoot.plans.breaks.audit`` checks that assumption.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, desc, expr, lit, row_number, when

from crossfoot.functions.text import or_null
from crossfoot.operators.columns import union_all
from crossfoot.operators.rules import Rule, apply_rules
from crossfoot.operators.skew import HeavyKeys, join_lookup
from crossfoot.plans.feeds.normalize import (
    BATCH_KEY,
    HAS_REFERENCE,
    MATCHED,
    UNMATCHED,
    find_skewed_batch_keys,
    normalize,
)
from crossfoot.plans.report import wording
from crossfoot.sources.feeds import FEEDS, Feeds

COUNTERPART = {"loyalty": "partner", "partner": "loyalty"}

# Predicate for rows whose remark depends on the other feeds.
NEEDS_LOOKUP = f"{UNMATCHED} AND {HAS_REFERENCE}"


def has_rows_of(feed: str) -> Column:
    """Return an aggregate expression that is true if any row comes from ``feed``."""
    return expr(f"bool_or(feed = '{feed}')")


def missing_feeds_label(is_present: Callable[[str], Column]) -> Column:
    """Concatenate the names of the feeds missing a reference, or return null if there are none."""
    missing_feeds = (
        when(~is_present(feed), name) for feed, name in wording.LONG_NAME.items()
    )
    return or_null(concat_ws(" & ", *missing_feeds)).alias("missing_from")


def explain(df: DataFrame) -> DataFrame:
    """Add the remark and action based on ``feed``, ``reference``, status and ``missing_from``."""
    action_suffix = wording.CHECK_ACTION
    rules = [
        Rule(
            f"{MATCHED} AND feed = 'ledger'",
            (wording.MATCHED_LEDGER_REMARK, wording.NO_ACTION),
        ),
        Rule(MATCHED, (wording.MATCHED_REMARK, wording.NO_ACTION)),
        *(
            Rule(
                f"reference = '' AND feed = '{feed}'",
                (wording.NO_REFERENCE_REMARK, team + action_suffix),
            )
            for feed, team in wording.TEAM.items()
        ),
        Rule(
            f"{UNMATCHED} AND missing_from IS NULL",
            (wording.MISMATCH_REMARK, wording.ALL_TEAMS + action_suffix),
        ),
        Rule(
            UNMATCHED,
            (
                concat(lit(wording.MISSING_REMARK), "missing_from"),
                concat("missing_from", lit(action_suffix)),
            ),
        ),
    ]
    return apply_rules(df, ("three_way_remarks", "action"), rules)


def with_pair_remark(df: DataFrame, feed: str) -> DataFrame:
    """Add ``two_way_remarks``, a human-readable description of ``pair_status``."""
    counterpart_name = wording.LONG_NAME[COUNTERPART[feed]]
    rules = [
        Rule(f"pair_status = '{status}'", (prefix + counterpart_name,))
        for status, prefix in wording.PAIR_REMARK.items()
    ]
    return apply_rules(df, ("two_way_remarks",), rules)


def find_missing_references(feeds: Feeds) -> DataFrame:
    """Find each statement's open references missing from any feed, with ``missing_from``."""
    return find_missing_references_in_rows(normalize(feeds))


def find_missing_references_in_rows(df: DataFrame) -> DataFrame:
    """Find open references missing from any feed, given normalized rows or their totals."""
    return (
        df.filter(HAS_REFERENCE)
        .groupBy(*BATCH_KEY)
        .agg(
            expr(f"bool_or({UNMATCHED}) AS is_open"),
            missing_feeds_label(has_rows_of),
        )
        .filter("is_open AND missing_from IS NOT NULL")
        .drop("is_open")
    )


class MissingReferenceLookup(NamedTuple):
    """``find_missing_references`` output, plus skewed keys with too many open rows for one task."""

    references: DataFrame
    heavy: HeavyKeys


def build_missing_reference_lookup(feeds: Feeds) -> MissingReferenceLookup:
    """Build the cross-feed lookup needed to assign remarks."""
    return MissingReferenceLookup(
        find_missing_references(feeds),
        find_skewed_batch_keys(feeds, FEEDS, NEEDS_LOOKUP),
    )


def with_remarks(df: DataFrame, lookup: MissingReferenceLookup) -> DataFrame:
    """Return each row exactly once with its remark and action, joining only where needed.

    Most rows get their remark from their own status and are never shuffled. This includes rows
    with a blank reference, which is often the most skewed key.
    """
    return add_remarks_to_split_rows(
        df.filter(f"NOT ({NEEDS_LOOKUP})"), df.filter(NEEDS_LOOKUP), lookup
    )


def add_remarks_to_split_rows(
    no_lookup_df: DataFrame, needs_lookup_df: DataFrame, lookup: MissingReferenceLookup
) -> DataFrame:
    """Add remarks and actions to rows already split on ``NEEDS_LOOKUP``."""
    joined_df = join_lookup(
        needs_lookup_df, lookup.references, BATCH_KEY, heavy=lookup.heavy
    )
    return explain(union_all([no_lookup_df, joined_df])).drop("missing_from")


def get_rows_with_remarks(feeds: Feeds) -> DataFrame:
    """Return the valid rows of all feeds with their remarks and actions."""
    output_columns = ("feed", *BATCH_KEY, "item_id", "amount", "matching_status")
    return with_remarks(
        normalize(feeds, "item_id").select(*output_columns),
        build_missing_reference_lookup(feeds),
    )


def count_labels(feeds: Feeds) -> DataFrame:
    """Count rows per remark and per action for each statement and feed, ranked by frequency."""
    return count_labels_from_totals(normalize(feeds).withColumn("rows", lit(1)))


def count_labels_from_totals(totals: DataFrame) -> DataFrame:
    """Count and rank remarks and actions from totals with a ``rows`` count column."""
    batch_window = Window.partitionBy(*BATCH_KEY)
    status_counts = (
        totals.groupBy(*BATCH_KEY, "feed", "matching_status")
        .agg(F.sum("rows").alias("count"))
        .select(
            "*", missing_feeds_label(lambda feed: has_rows_of(feed).over(batch_window))
        )
    )
    rank_window = Window.partitionBy("statement_date", "feed", "kind").orderBy(
        desc("row_count"), "label"
    )
    return (
        explain(status_counts)
        .selectExpr(
            "*",
            "stack(2, 'remark', three_way_remarks, 'action', action) AS (kind, label)",
        )
        .groupBy("statement_date", "feed", "kind", "label")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("place", row_number().over(rank_window))
    )
