"""Feed preprocessing shared by all tables in a report.

Each feed's invalid and open rows are staged as Parquet, partitioned by ``kind`` so that readers
benefit from partition pruning. The remaining rows are not staged, since reparsing them is cheaper
than copying them. A single pre-aggregated totals table replaces the rows wherever only sums and
counts are needed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from crossfoot.functions.money import null_to_zero
from crossfoot.operators.columns import union_all
from crossfoot.operators.lookups import inline_if_small
from crossfoot.operators.range_sort import RangeBounds, compute_balanced_ranges
from crossfoot.operators.skew import find_heavy_keys_from_totals, sample_totals
from crossfoot.plans.feeds.normalize import (
    BATCH_KEY,
    INVALID,
    ParsedFeed,
    parse_with_all_columns,
    valid_rows,
    with_source_name,
)
from crossfoot.plans.feeds.quarantine import with_evidence
from crossfoot.plans.report import details, remarks, summary
from crossfoot.sizing import WRITERS_SETTING, with_settings
from crossfoot.sources.feeds import FEEDS, Feeds
from crossfoot.workspace import materialize, run_concurrently, stage

_ROW_CATEGORY = f"""
    CASE WHEN {INVALID} THEN 'invalid' WHEN {remarks.NEEDS_LOOKUP} THEN 'open' ELSE 'other' END
"""


@dataclass(frozen=True)
class PreparedFeeds:
    """Parsed feeds with their totals, missing-reference lookup and valid row counts per date."""

    feeds: dict[str, ParsedFeed]
    source_names: DataFrame
    totals: DataFrame
    absences: remarks.MissingReferenceLookup
    dates: dict[dt.date, int]

    def on_dates(self, dates: Sequence[dt.date]) -> PreparedFeeds:
        """Return a copy filtered to the given consecutive dates."""
        in_range = col("statement_date").between(dates[0], dates[-1])
        feeds = {
            name: feed._replace(rows=feed.rows.filter(in_range))
            for name, feed in self.feeds.items()
        }
        lookup = self.absences._replace(
            references=self.absences.references.filter(in_range)
        )
        totals = self.totals.filter(in_range)
        counts = {day: self.dates.get(day, 0) for day in dates}
        return replace(self, feeds=feeds, totals=totals, absences=lookup, dates=counts)

    def ranges(self, keys: Sequence[str]) -> RangeBounds:
        """Use the totals to compute ranges over ``keys`` with roughly equal row counts."""
        return compute_balanced_ranges(
            self.totals, keys, "rows", sum(self.dates.values())
        )

    def invalid_rows(self) -> DataFrame:
        """Return the rows to quarantine, with their raw values."""
        return union_all(map(with_evidence, self.feeds.values())).filter(
            "kind = 'invalid'"
        )

    def detail(self, feed_name: str) -> DataFrame:
        """Build the detail table for a feed."""
        feed = self.feeds[feed_name]
        other_df, open_df = (
            details.select_valid_detail_rows(
                feed._replace(rows=feed.rows.filter(f"kind = '{kind}'"))
            )
            for kind in ("other", "open")
        )
        annotated_df = remarks.add_remarks_to_split_rows(
            other_df, open_df, self.absences
        )
        return details.apply_detail_layout(annotated_df, feed, self.source_names)


def prepare_feeds(feeds: Feeds, source_names: DataFrame) -> PreparedFeeds:
    """Parse and aggregate the three feeds, and stage their invalid and open rows."""
    spark = source_names.sparkSession
    source_names = inline_if_small(source_names.select("source_id", "source_name"))

    def parse_and_stage(feed_name: str) -> ParsedFeed:
        feed = parse_with_all_columns(feeds[feed_name], FEEDS[feed_name])
        df = feed.rows.withColumn("kind", expr(_ROW_CATEGORY))
        # Unlike `kind`, the first predicate needs no parsing, so open rows are not reparsed.
        other_df = df.filter(f"({remarks.NEEDS_LOOKUP}) IS NOT TRUE AND kind = 'other'")
        # A literal `kind` lets the optimizer prune the source scan when only staged rows are read.
        other_df = other_df.withColumn("kind", lit("other"))
        return feed._replace(
            rows=other_df.union(stage(df.filter("kind <> 'other'"), "kind"))
        )

    def get_valid_rows(feed: ParsedFeed) -> DataFrame:
        doc_no = feed.column(feed.spec.item_id) if feed.spec.name == "ledger" else "''"
        df = feed.rows.filter("kind <> 'invalid'")
        return valid_rows(df.selectExpr("*", f"{doc_no} AS doc_no"), ["doc_no"])

    # Allowing more concurrent writers than staged partitions avoids a sort in each write task.
    with with_settings(spark, {WRITERS_SETTING: 3}):
        parsed_feeds = run_concurrently(
            spark, *(partial(parse_and_stage, name) for name in FEEDS)
        )
    # Open rows are aggregated from their staged copy, so tasks that scan a feed hold fewer keys.
    valid_df = with_source_name(
        union_all(map(get_valid_rows, parsed_feeds)), source_names
    )
    totals = materialize(summary.totals_of(valid_df))
    invalid_row_dates = (
        feed.rows.filter("kind = 'invalid'").select("statement_date")
        for feed in parsed_feeds
    )
    dates_df = union_all([totals.select("statement_date", "rows"), *invalid_row_dates])
    missing_references, heavy_keys, counts_by_date = run_concurrently(
        spark,
        lambda: materialize(remarks.find_missing_references_in_rows(totals)),
        lambda: find_heavy_keys_from_totals(
            sample_totals(totals, "rows"), BATCH_KEY, "rows"
        ),
        dates_df.groupBy("statement_date").agg(null_to_zero(F.sum("rows"))).collect,
    )
    feeds_by_name = dict(zip(FEEDS, parsed_feeds, strict=True))
    lookup = remarks.MissingReferenceLookup(missing_references, heavy_keys)
    return PreparedFeeds(
        feeds_by_name, source_names, totals, lookup, dict(sorted(counts_by_date))
    )
