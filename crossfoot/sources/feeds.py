"""Specs and readers for the three daily feeds, with mappings to their common columns.

A *reference* identifies one outlet's batch of transactions. The loyalty system reports each
transaction in the batch, the partner bills each one, and the ledger posts the batch total.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from crossfoot.functions.dates import (
    parse_day_first_date,
    parse_iso_date,
    parse_iso_time,
)
from crossfoot.operators.columns import union_all
from crossfoot.sources.tables import read_table, stream_table
from crossfoot.workspace import run_concurrently

# Raw feed DataFrames keyed by name: "ledger", "loyalty" and "partner".
Feeds = Mapping[str, DataFrame]

# Required string columns that have the same name in every feed.
SHARED_COLUMNS = ("matching_status", "carry_forward", "source_id", "feed_file_name")


@dataclass(frozen=True)
class FeedSpec:
    """A feed's source table and its source names for the common columns."""

    name: str
    table: str
    reference: str
    item_id: str
    amount: str
    date: str
    parse_date: Callable[[str], Column]
    pair_status: str | None
    other_columns: tuple[str, ...]

    @property
    def required(self) -> dict[str, str]:
        """Columns required by every job, as a mapping from common name to source name."""
        return {
            "statement_date": "statement_date",
            "reference": self.reference,
            "amount_text": self.amount,
            "date_text": self.date,
            **{name: name for name in SHARED_COLUMNS},
        }

    @property
    def reported(self) -> list[str]:
        """Source names of the columns required by the report."""
        return [*self.required.values(), self.pair_status or self.item_id]

    def column_for(self, name: str) -> str:
        """Return the source column for ``item_id`` or ``pair_status``. Other names pass through."""
        return {"item_id": self.item_id, "pair_status": self.pair_status}.get(
            name
        ) or name

    @property
    def text_columns(self) -> list[str]:
        """All known columns except ``statement_date``."""
        names = [
            *self.required.values(),
            self.item_id,
            self.pair_status,
            *self.other_columns,
        ]
        return [name for name in names if name and name != "statement_date"]

    @property
    def schema(self) -> str:
        """The DDL schema for streaming reads, which cannot rely on schema inference."""
        return ", ".join(
            ["statement_date date", *(f"{name} string" for name in self.text_columns)]
        )


LEDGER = FeedSpec(
    name="ledger",
    table="ledger_postings",
    reference="reference",
    item_id="doc_no",
    amount="amount",
    date="doc_date",
    parse_date=parse_iso_date,
    pair_status=None,
    other_columns=(
        "filename",
        "post_date",
        "doc_type",
        "doc_line",
        "prior_doc_no",
        "outlet_code",
        "item_text",
    ),
)
LOYALTY = FeedSpec(
    name="loyalty",
    table="loyalty_transactions",
    reference="p_xblnr",
    item_id="p_transactionid",
    amount="dc_net_amount",
    date="p_transactiondate",
    parse_date=parse_iso_time,
    pair_status="partner_level_1_status",
    other_columns=(
        "filename",
        "pk_type",
        "code",
        "pk_status",
        "statuscode",
        "pk_mode",
        "paymentcode",
        "outlet_code",
        "card_no",
        "narration",
    ),
)
PARTNER = FeedSpec(
    name="partner",
    table="partner_bills",
    reference="p_xblnr",
    item_id="bill_number",
    amount="dc_net_amount",
    date="bill_date",
    parse_date=parse_day_first_date,
    pair_status="loyalty_level_1_status",
    other_columns=("filename", "outlet_code", "card_tail"),
)
FEEDS = {spec.name: spec for spec in (LEDGER, LOYALTY, PARTNER)}


def read_feeds(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    """Read the named feeds (all three by default), listing their files concurrently."""
    names = names or tuple(FEEDS)
    readers = (
        partial(read_table, spark, data_dir, FEEDS[name].table) for name in names
    )
    return dict(zip(names, run_concurrently(spark, *readers), strict=True))


def stream_feeds(
    spark: SparkSession,
    data_dir: str,
    *names: str,
    max_bytes_per_batch: int | None = None,
) -> dict[str, DataFrame]:
    """Read the named feeds (all three by default) as streams with their declared schemas."""
    specs = [FEEDS[name] for name in names or FEEDS]
    return {
        spec.name: stream_table(
            spark, data_dir, spec.table, spec.schema, max_bytes_per_batch
        )
        for spec in specs
    }


def read_source_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lookup table that maps ``source_id`` to ``source_name``."""
    return read_table(spark, data_dir, "source_names")


def collect_statement_dates(feeds: Feeds) -> list[dt.date]:
    """Return the sorted, distinct statement dates across all feeds, including invalid rows.

    The result has at most one entry per calendar day, so it is safe to collect.
    """
    dates_df = union_all(
        df.select("statement_date") for df in feeds.values()
    ).distinct()
    return sorted(row.statement_date for row in dates_df.collect())


def on_dates(feeds: Feeds, dates: Iterable[dt.date]) -> Feeds:
    """Filter the feeds to the given statement dates. The predicate is pushed down to the scan."""
    dates_sql = ", ".join(f"DATE '{day.isoformat()}'" for day in dates) or "NULL"
    return {
        name: df.filter(f"statement_date IN ({dates_sql})")
        for name, df in feeds.items()
    }
