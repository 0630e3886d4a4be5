"""Entry points that run the report jobs on the tables in a data directory."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from crossfoot.operators.columns import cast_decimals_to_double
from crossfoot.plans.report import published, remarks, restatement, summary
from crossfoot.plans.report.bundle import Report
from crossfoot.plans.report.details import build_detail_table
from crossfoot.sources.feeds import (
    Feeds,
    read_feeds,
    read_source_names,
    collect_statement_dates,
)
from crossfoot.workspace import new_output_folder


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[Feeds, DataFrame]:
    return read_feeds(spark, data_dir), read_source_names(spark, data_dir)


def _load_detail_table(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    feeds, source_names = _read_inputs(spark, data_dir)
    return cast_decimals_to_double(build_detail_table(feeds, feed, source_names))


def _load_transaction_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return published.get_transaction_amounts(read_feeds(spark, data_dir, "loyalty"))


def recon_report_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Write the report for every statement date and return control totals from the output."""
    report = Report(spark, output_dir or new_output_folder(spark, "report"))
    report.run_all(*_read_inputs(spark, data_dir), run_id)
    return cast_decimals_to_double(report.manifest())


def recon_daily_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    day: dt.date | None = None,
) -> DataFrame:
    """Write the report for one date (the latest by default) and return the written summary."""
    feeds, source_names = _read_inputs(spark, data_dir)
    day = day or max(collect_statement_dates(feeds), default=None)
    if day is None:
        return cast_decimals_to_double(
            summary.build_classic_summary(feeds, source_names)
        )
    report = Report(spark, output_dir or new_output_folder(spark, "report"))
    report.run_day(day, feeds, source_names)
    return cast_decimals_to_double(report.summary(day))


def recon_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classic summary, which preserves the report's legacy figures."""
    return cast_decimals_to_double(
        summary.build_classic_summary(*_read_inputs(spark, data_dir))
    )


def recon_summary_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total summary, in which no amount is dropped or double-counted."""
    return cast_decimals_to_double(
        summary.build_total_summary(read_feeds(spark, data_dir))
    )


def release_quarantined_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair recoverable quarantined rows, restate the summary and return the changes."""
    output_dir = output_dir or new_output_folder(spark, "restated")
    return cast_decimals_to_double(
        restatement.release_repaired_rows(read_feeds(spark, data_dir), output_dir)
    )


def summary_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the classic summary's discrepancies from the feeds, per statement date and feed."""
    return cast_decimals_to_double(
        summary.compute_summary_discrepancies(*_read_inputs(spark, data_dir))
    )


def dropped_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals omitted from the classic summary."""
    feeds = read_feeds(spark, data_dir, "loyalty", "partner")
    return cast_decimals_to_double(
        summary.find_omitted_totals(feeds, read_source_names(spark, data_dir))
    )


def feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals used to build the classic summary."""
    return cast_decimals_to_double(
        summary.compute_totals_with_remarks(*_read_inputs(spark, data_dir))
    )


def three_way_remarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every valid row with its remark and action."""
    return cast_decimals_to_double(
        remarks.get_rows_with_remarks(read_feeds(spark, data_dir))
    )


def missing_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement's open references missing from any feed, with those feeds' names."""
    return remarks.find_missing_references(read_feeds(spark, data_dir))


def remark_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each remark and each action."""
    return remarks.count_labels(read_feeds(spark, data_dir))


def recon_ledger_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for ledger lines."""
    return _load_detail_table(spark, data_dir, "ledger")


def recon_transaction_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for loyalty transactions."""
    return _load_detail_table(spark, data_dir, "loyalty")


def recon_partner_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the detail table for partner bills."""
    return _load_detail_table(spark, data_dir, "partner")


def publish_reconciled_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the table ``reconciled_transactions`` and return all of it."""
    transactions = published.build_reconciled_transactions(read_feeds(spark, data_dir))
    return cast_decimals_to_double(
        published.publish(
            transactions, output_dir or new_output_folder(spark, "published")
        )
    )


def total_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grand total of the reconciled transactions."""
    return cast_decimals_to_double(
        published.compute_grand_total(_load_transaction_amounts(spark, data_dir))
    )


def sample_row_with_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one reconciled transaction and the count of non-null references."""
    transactions = published.build_reconciled_transactions(read_feeds(spark, data_dir))
    return cast_decimals_to_double(published.get_sample_row_with_count(transactions))


def count_by_reference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reconciled transactions per reference."""
    return published.reference_counts(_load_transaction_amounts(spark, data_dir))


def reference_count_pages(
    spark: SparkSession,
    data_dir: str,
    offset: int = 0,
    limits: Sequence[int] = (1000, 1_000_000),
) -> DataFrame:
    """Paginate the counts per reference. The default limits are for display and for export."""
    return published.paginate_reference_counts(
        _load_transaction_amounts(spark, data_dir), offset, limits
    )
