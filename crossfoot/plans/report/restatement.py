"""Repair recoverable quarantined rows and restate the summary to include them.

    <folder>/released/      the repaired rows, with their raw values
    <folder>/quarantine/    the rows that remain invalid
    <folder>/Summary/       the total summary, restated for dates with released rows

Reruns are idempotent: each output is recomputed from the feeds and overwrites its date partitions.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, expr, isnull

from crossfoot.functions.dates import repair_date
from crossfoot.functions.money import null_to_zero, parse_accounting_amount
from crossfoot.plans.feeds.normalize import BATCH_KEY, INVALID, valid_rows
from crossfoot.plans.feeds.quarantine import parse_with_raw_values, write_quarantine
from crossfoot.plans.report.bundle import Report
from crossfoot.plans.report.summary import (
    SUMMARY_KEY,
    aggregate_summary_lines,
    to_summary_lines,
    finalize_summary_lines,
    build_total_summary_lines,
)
from crossfoot.plans.report.wording import SUMMARY_LAYOUT
from crossfoot.sinks.files import replace_dates
from crossfoot.sources.feeds import FEEDS, Feeds, on_dates, collect_statement_dates
from crossfoot.workspace import materialize, run_concurrently, stage


def repair_rows(invalid_df: DataFrame) -> DataFrame:
    """Reparse invalid amounts and dates with fallback parsers and recompute the error flags."""
    repairs = {
        "amount": coalesce("amount", parse_accounting_amount("amount_text")),
        "item_time": coalesce("item_time", repair_date("date_text")),
    }
    flags = {
        "bad_amount": isnull("amount"),
        "bad_date": expr("bad_date AND item_time IS NULL"),
    }
    return invalid_df.withColumns(repairs).withColumns(flags)


def release_repaired_rows(feeds: Feeds, output_dir: str) -> DataFrame:
    """Release repairable rows and return the summary rows that gain a row or change action."""
    spark = feeds["ledger"].sparkSession
    repaired_df = stage(repair_rows(parse_with_raw_values(feeds).filter(INVALID)))
    released_df = valid_rows(repaired_df, unchanged=["item_id AS doc_no"])
    all_dates = collect_statement_dates(feeds)
    affected_dates = collect_statement_dates({"released": released_df})
    original_lines = materialize(
        build_total_summary_lines(on_dates(feeds, affected_dates))
    )
    restated_df = materialize(
        finalize_summary_lines(
            aggregate_summary_lines(
                original_lines.unionByName(to_summary_lines(released_df))
            )
        )
    )

    report = Report(spark, output_dir, summary_mode="total")
    audit_df = repaired_df.filter(f"NOT ({INVALID})").drop("bad_amount", "bad_date")
    run_concurrently(
        spark,
        partial(
            replace_dates,
            audit_df,
            f"{output_dir}/released",
            "statement_date",
            all_dates,
        ),
        partial(write_quarantine, repaired_df, f"{output_dir}/quarantine", all_dates),
        partial(
            report.replace_summary, restated_df.select(*SUMMARY_LAYOUT), affected_dates
        ),
    )
    return _changes(original_lines, restated_df, released_df)


def _changes(
    original_lines: DataFrame, restated_df: DataFrame, released_df: DataFrame
) -> DataFrame:
    deltas = released_df.groupBy(*SUMMARY_KEY).agg(
        count("*").alias("released_count"),
        *(
            expr(f"sum(IF(feed = '{feed}', amount, 0)) AS {feed}_change")
            for feed in FEEDS
        ),
    )
    affected_keys = released_df.select(*BATCH_KEY).distinct()
    old_actions = finalize_summary_lines(
        original_lines.join(affected_keys, list(BATCH_KEY), "semi")
    ).selectExpr(*SUMMARY_KEY, "true AS existed", "action AS old_action")
    return (
        restated_df.join(affected_keys, list(BATCH_KEY), "semi")
        .join(old_actions, list(SUMMARY_KEY), "left")
        .join(deltas, list(SUMMARY_KEY), "left")
        .filter("released_count > 0 OR NOT action <=> old_action")
        .select(
            *SUMMARY_KEY,
            *(
                null_to_zero(name).alias(name)
                for name in deltas.columns[len(SUMMARY_KEY) :]
            ),
            isnull("existed").alias("is_new"),
            "old_action",
            col("action").alias("new_action"),
        )
    )
