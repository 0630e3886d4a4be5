"""Report output: a summary, three detail tables and the quarantine, partitioned by statement date.

    <folder>/<table>/STATEMENT_DATE=2024-02-01/part-...
    <folder>/quarantine/statement_date=2024-02-01/part-...
    <folder>/progress/part-...

Within a partition, rows are sorted by status and then reference across part files in name order.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from crossfoot import folders
from crossfoot.functions.dates import date_label
from crossfoot.functions.money import null_to_zero
from crossfoot.operators.columns import (
    rename_columns,
    require_columns,
    union_all,
    uppercase_headers,
)
from crossfoot.plans.feeds.normalize import require_valid
from crossfoot.plans.feeds.quarantine import read_quarantine, write_quarantine
from crossfoot.plans.report.prepared import PreparedFeeds, prepare_feeds
from crossfoot.plans.report.remarks import count_labels_from_totals
from crossfoot.plans.report.summary import (
    build_classic_summary_from_totals,
    build_total_summary_from_totals,
)
from crossfoot.plans.report.wording import (
    DETAIL_TABLE,
    HEADER,
    SUMMARY_LAYOUT,
    SUMMARY_TABLE,
)
from crossfoot.sinks.files import read_grouped_by_schema, create_reader, replace_dates
from crossfoot.sizing import small_tasks
from crossfoot.sources.feeds import FEEDS, Feeds, on_dates
from crossfoot.workspace import materialize, run_concurrently

log = logging.getLogger(__name__)

TABLE_NAMES = [SUMMARY_TABLE, *(DETAIL_TABLE[feed] for feed in FEEDS)]
# One quarter per batch balances the number of feed scans against rework after an interruption.
DATES_PER_BATCH = 92

_OUTPUT_SORT_COLUMNS = ("STATEMENT_DATE", "MATCHING_STATUS", "REFERENCE")


@dataclass(frozen=True)
class Report:
    """Reader and writer for a directory of date-partitioned report tables.

    ``summary_mode`` selects the classic or total summary. With ``strict``, an invalid row fails the
    job before anything is written instead of being quarantined. ``headers`` maps column names to
    output headers for columns that are not simply uppercased.
    """

    spark: SparkSession
    folder: str
    file_format: Literal["parquet", "csv"] = "parquet"
    summary_mode: Literal["classic", "total"] = "classic"
    strict: bool = False
    headers: Mapping[str, str] = field(default_factory=HEADER.copy)

    def run_day(self, day: dt.date, feeds: Feeds, source_names: DataFrame) -> list[Row]:
        """Overwrite one date's report and return its row counts per remark and per action."""
        feeds = self._checked(feeds, [day])
        with small_tasks(self.spark, feeds.values()):
            prepared = prepare_feeds(feeds, source_names).on_dates([day])
            _, counts = run_concurrently(
                self.spark,
                lambda: self._write(prepared),
                lambda: count_labels_from_totals(prepared.totals).collect(),
            )
        counts.sort(key=lambda row: (row.feed, row.kind, row.place))
        for row in counts:
            log.info(
                "%s %s: %d rows with %s %r",
                day,
                row.feed,
                row.row_count,
                row.kind,
                row.label,
            )
        return counts

    def run_all(
        self,
        feeds: Feeds,
        source_names: DataFrame,
        run_id: str | None = None,
        dates_per_batch: int = DATES_PER_BATCH,
    ) -> list[dt.date]:
        """Overwrite the report for every date in the feeds and return the dates written.

        Reruns are idempotent. With a ``run_id``, progress is checkpointed after each batch, and a
        restart with the same ID skips the completed dates.
        """
        feeds = self._checked(feeds)
        if finished_dates := self._finished_dates(run_id):
            is_pending = ~col("statement_date").isin(finished_dates)
            feeds = {name: raw_df.filter(is_pending) for name, raw_df in feeds.items()}
        with small_tasks(self.spark, feeds.values()):
            prepared = prepare_feeds(feeds, source_names)
            pending_dates = list(prepared.dates)
            for start in range(0, len(pending_dates), dates_per_batch):
                dates = pending_dates[start : start + dates_per_batch]
                self._write(prepared.on_dates(dates))
                if run_id:
                    self._record_progress(run_id, dates)
                log.info("reconciled %s to %s", dates[0], dates[-1])
        return pending_dates

    def replace_summary(self, summary: DataFrame, dates: Sequence[dt.date]) -> None:
        """Overwrite only the summary partitions for the given dates."""
        self._replace(
            SUMMARY_TABLE, self._headed(summary).orderBy(*_OUTPUT_SORT_COLUMNS), dates
        )

    def table(self, name: str, day: dt.date | None = None) -> DataFrame:
        """Read a report table with its output headers, for one date or all dates.

        Pass-through columns can differ between dates, so schemas are merged by column name.
        """
        path = f"{self.folder}/{name}"
        reader = create_reader(self.spark, self.file_format).option("basePath", path)
        if day:
            return reader.load(f"{path}/STATEMENT_DATE={day}")
        if self.file_format == "parquet":
            return reader.option("mergeSchema", True).load(path)
        return union_all(read_grouped_by_schema(self.spark, path, self.file_format))

    def summary(self, day: dt.date | None = None) -> DataFrame:
        """Read the summary and map its headers back to the internal column names."""
        header_to_column = {
            self.headers.get(name, name.upper()): name for name in SUMMARY_LAYOUT
        }
        return rename_columns(self.table(SUMMARY_TABLE, day), header_to_column).select(
            *SUMMARY_LAYOUT
        )

    def quarantine(self) -> DataFrame:
        """Read the invalid rows that were excluded from the reports."""
        return read_quarantine(self.spark, f"{self.folder}/quarantine")

    def manifest(self) -> DataFrame:
        """Compute control totals from each written table, for every date with a valid row."""
        control_totals = run_concurrently(
            self.spark, *(partial(self._figures, name) for name in TABLE_NAMES)
        )
        with small_tasks(self.spark):
            totals_by_table = materialize(union_all(control_totals))
        return (
            totals_by_table.groupBy("statement_date")
            .agg(
                expr("map_from_entries(collect_list(struct(name, figures))) AS tables")
            )
            .withColumn("table_name", explode(lit(TABLE_NAMES)))
            .selectExpr("*", "try_element_at(tables, table_name) AS own")
            .select(
                "statement_date",
                "table_name",
                date_label("statement_date").alias("date_label"),
                null_to_zero("own.row_count").alias("row_count"),
                null_to_zero("own.amount").alias("amount"),
                col("own.first.reference").alias("first_reference"),
                col("own.last.reference").alias("last_reference"),
            )
        )

    def _figures(self, name: str) -> DataFrame:
        amount_column = "SAP_AMOUNT" if name == SUMMARY_TABLE else "DC_AMOUNT"
        if folders.count(self.spark, self.folder, name):
            # Only the leading columns are needed, and their positions match across partitions.
            table = create_reader(self.spark, self.file_format).load(
                f"{self.folder}/{name}"
            )
        else:
            string_fields = (
                f"MATCHING_STATUS string, REFERENCE string, {amount_column} string"
            )
            schema = f"STATEMENT_DATE date, {string_fields}"
            table = self.spark.createDataFrame([], schema)
        return (
            table.selectExpr(
                "STATEMENT_DATE AS statement_date",
                f"CAST({amount_column} AS decimal(28, 4)) AS amount",
                "struct(coalesce(MATCHING_STATUS, '') AS status,"
                " coalesce(REFERENCE, '') AS reference) AS position",
            )
            .groupBy("statement_date", lit(name).alias("name"))
            .agg(
                expr(
                    "struct(count(*) AS row_count, sum(amount) AS amount,"
                    " min(position) AS first, max(position) AS last) AS figures"
                )
            )
        )

    def _checked(self, feeds: Feeds, dates: Sequence[dt.date] | None = None) -> Feeds:
        """Validate the feeds before anything is written and filter them to the given dates."""
        for name, spec in FEEDS.items():
            require_columns(feeds[name], spec.reported, f"feed '{name}'")
        feeds = on_dates(feeds, dates) if dates else feeds
        if self.strict:
            require_valid(feeds)
        return feeds

    def _write(self, prepared: PreparedFeeds) -> None:
        def build_summary() -> DataFrame:
            if self.summary_mode == "total":
                return build_total_summary_from_totals(prepared.totals)
            return build_classic_summary_from_totals(
                prepared.totals, prepared.absences.heavy
            )

        def write_table(name: str, table: DataFrame) -> None:
            self._replace(
                name, ranges.sort(table, _OUTPUT_SORT_COLUMNS), prepared.dates
            )

        def quarantine_invalid_rows() -> None:
            write_quarantine(
                prepared.invalid_rows(), f"{self.folder}/quarantine", prepared.dates
            )

        ranges, *tables = run_concurrently(
            self.spark,
            partial(prepared.ranges, [name.lower() for name in _OUTPUT_SORT_COLUMNS]),
            build_summary,
            *(partial(prepared.detail, feed) for feed in FEEDS),
        )
        # Validate the headers of all tables before starting any write.
        output_tables = dict(zip(TABLE_NAMES, map(self._headed, tables), strict=True))
        run_concurrently(
            self.spark,
            quarantine_invalid_rows,
            *(partial(write_table, *item) for item in output_tables.items()),
        )

    def _headed(self, table: DataFrame) -> DataFrame:
        return uppercase_headers(rename_columns(table, self.headers))

    def _replace(
        self, name: str, sorted_df: DataFrame, dates: Iterable[dt.date]
    ) -> None:
        path = f"{self.folder}/{name}"
        file_format = self.file_format
        replace_dates(
            sorted_df, path, "STATEMENT_DATE", dates, file_format, file_empty_dates=True
        )

    def _record_progress(self, run_id: str, dates: Sequence[dt.date]) -> None:
        progress = self.spark.range(1, numPartitions=1).select(
            lit(run_id).alias("run_id"),
            explode(lit(list(dates))).alias("statement_date"),
        )
        progress.write.parquet(f"{self.folder}/progress", mode="append")

    def _finished_dates(self, run_id: str | None) -> set[dt.date]:
        if not run_id or not folders.count(self.spark, self.folder, "progress/part-*"):
            return set()
        progress = self.spark.read.parquet(f"{self.folder}/progress")
        return {
            row.statement_date
            for row in progress.filter(col("run_id") == run_id).collect()
        }
