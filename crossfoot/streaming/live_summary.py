"""Incrementally update the total summary from three feeds, allowing late and out-of-order data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from crossfoot.plans.feeds import quarantine
from crossfoot.plans.feeds.normalize import BATCH_KEY, valid_rows
from crossfoot.plans.report.summary import (
    SUMMARY_KEY,
    aggregate_summary_lines,
    to_summary_lines,
    finalize_summary_lines,
)
from crossfoot.plans.report.wording import SUMMARY_LAYOUT
from crossfoot.sinks.merged_table import MergedTable, make_latest_load_combiner
from crossfoot.sources.feeds import Feeds
from crossfoot.streaming.batches import (
    append_batch,
    collect_distinct_dates,
    read_batches,
    start_batches,
)
from crossfoot.workspace import run_concurrently, stage

_SCHEMA = """
    statement_date date, reference string, matching_status string,
    doc_no string, doc_day date, doc_date string, carry_forward string,
    alp_count bigint, capillary_count bigint, sap_count bigint,
    alp_amount decimal(38, 4), capillary_amount decimal(38, 4), sap_amount decimal(38, 4),
    alp_vs_capillary_diff decimal(38, 4), alp_vs_sap_diff decimal(38, 4),
    three_way_remarks string, action string, load_no int
"""


def _table(spark: SparkSession, output_dir: str) -> MergedTable:
    combiner = make_latest_load_combiner(*SUMMARY_KEY)
    return MergedTable(
        spark, f"{output_dir}/summary", _SCHEMA, combiner, col("statement_date")
    )


def start(feeds: Feeds, output_dir: str, interval: str | None = None) -> StreamingQuery:
    """Start a streaming query that upserts the summary from the three feeds.

    Each micro-batch is aggregated with the stored lines for its references, and their remarks are
    recomputed. Remarks about a missing feed are therefore updated once its data arrives.
    """

    def upsert_summary(parsed_df: DataFrame, batch_id: int) -> None:
        table = _table(parsed_df.sparkSession, output_dir)
        new_df = stage(
            aggregate_summary_lines(
                to_summary_lines(valid_rows(parsed_df, unchanged=["item_id AS doc_no"]))
            )
        )
        existing_df = table.read(
            collect_distinct_dates(new_df, "statement_date"),
            among=new_df.select(*BATCH_KEY),
        )
        updated_df = finalize_summary_lines(
            aggregate_summary_lines(new_df.union(existing_df.select(*new_df.columns)))
        )
        table.merge(updated_df.withColumn("load_no", lit(batch_id)), batch_id)

    def process_batch(parsed_df: DataFrame, batch_id: int) -> None:
        rejected_df = quarantine.get_rejected_rows(parsed_df)
        run_concurrently(
            parsed_df.sparkSession,
            partial(upsert_summary, parsed_df, batch_id),
            partial(append_batch, rejected_df, f"{output_dir}/quarantine", batch_id),
        )

    return start_batches(
        quarantine.parse_with_raw_values(feeds), process_batch, output_dir, interval
    )


def read(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the summary of all data processed so far."""
    return _table(spark, output_dir).read().select(*SUMMARY_LAYOUT)


def read_quarantine(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the invalid rows quarantined so far."""
    return read_batches(spark, f"{output_dir}/quarantine", quarantine.SCHEMA)
