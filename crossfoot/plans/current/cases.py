"""Open-item clearing: a reference stays open across statements until its feeds reconcile.

    <folder>/batch=<n>/state=cleared/    cases cleared by batch n
    <folder>/batch=<n>/state=open/       snapshot of all cases still open after batch n

Each load processes only its own statements and the previous batch's open cases.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    lit,
    sort_array,
    struct,
)

from crossfoot.plans.feeds.normalize import FIRST_DELIVERY, HAS_REFERENCE, normalize
from crossfoot.sinks.files import list_completed_writes, read_writes, replace_table
from crossfoot.sources.feeds import FEEDS, Feeds
from crossfoot.workspace import materialize

TOLERANCE = Decimal("1.00")

_AMOUNT_COLUMNS = [f"{feed}_amount" for feed in FEEDS]
_CASE_SCHEMA = "opened_on date, last_seen date, row_count bigint, " + ", ".join(
    f"{column} decimal(36, 4)" for column in _AMOUNT_COLUMNS
)


class CaseTable:
    """Reconciliation cases for all references. Upstream matching statuses are ignored.

    Each row is added to its reference's open case or opens a new one. After each statement, a case
    clears if all three feeds are present and their totals agree within ``tolerance``. A cleared
    case is never reopened.
    """

    def __init__(self, spark: SparkSession, path: str, tolerance: Decimal = TOLERANCE):
        self.spark = spark
        self.path = path
        self.tolerance = tolerance

    def load(self, feeds: Feeds) -> None:
        """Load complete statements, oldest first. Dates up to the last one loaded are skipped."""
        batch_ids = list_completed_writes(self.spark, self.path, "batch")
        last_batch = self._written_by(batch_ids[-1:])
        (watermark,) = last_batch.agg(F.max("last_seen")).first()
        is_new = col("last_seen") > watermark if watermark else lit(True)
        new_cases = materialize(_build_daily_cases(feeds).filter(is_new))
        if not new_cases.isEmpty():
            pending = (
                last_batch.filter("state = 'open'")
                .select(*new_cases.columns)
                .union(new_cases)
            )
            cases = _merge_daily_cases(pending, self.tolerance)
            replace_table(
                cases, f"{self.path}/batch={len(batch_ids)}", partition_by="state"
            )

    def read(self) -> DataFrame:
        """Return all cases. Open cases have a null ``cleared_on``; missing feeds, a null amount."""
        batch_ids = list_completed_writes(self.spark, self.path, "batch")
        cleared = self._written_by(batch_ids).filter("state = 'cleared'")
        return cleared.union(
            self._written_by(batch_ids[-1:]).filter("state = 'open'")
        ).selectExpr(
            "reference",
            "opened_on",
            "IF(state = 'cleared', last_seen, NULL) AS cleared_on",
            "row_count",
            *_AMOUNT_COLUMNS,
        )

    def _written_by(self, batch_ids: list[int]) -> DataFrame:
        schema = f"reference string, {_CASE_SCHEMA}, state string"
        return read_writes(self.spark, self.path, "batch", batch_ids, schema)


def _build_daily_cases(feeds: Feeds) -> DataFrame:
    """Aggregate first-delivery rows into a single-day case per reference and statement."""
    sums = (
        expr(f"sum(IF(feed = '{feed}', amount, NULL)) AS {feed}_amount")
        for feed in FEEDS
    )
    return (
        normalize(feeds)
        .filter(f"{HAS_REFERENCE} AND {FIRST_DELIVERY}")
        .groupBy("reference", col("statement_date").alias("last_seen"))
        .agg(count("*").alias("row_count"), *sums)
        .selectExpr(
            "reference",
            "last_seen AS opened_on",
            "last_seen",
            "row_count",
            *_AMOUNT_COLUMNS,
        )
    )


def _merge_daily_cases(daily_cases: DataFrame, tolerance: Decimal) -> DataFrame:
    """Merge each reference's daily cases in date order, starting a new case after one clears.

    The collected array is bounded by the number of days, regardless of the reference's row count.
    """

    def is_cleared_expr(case: str) -> str:
        sums = ", ".join(f"{case}.{column}" for column in _AMOUNT_COLUMNS)
        has_all_feeds = " AND ".join(
            f"{case}.{column} IS NOT NULL" for column in _AMOUNT_COLUMNS
        )
        return f"({has_all_feeds} AND greatest({sums}) - least({sums}) <= {tolerance})"

    # The ``cases`` accumulator is ordered newest first.
    running_totals = (
        f"coalesce(cases[0].{c} + day.{c}, cases[0].{c}, day.{c})"
        for c in _AMOUNT_COLUMNS
    )
    updated_case = f"""
        CAST(struct(cases[0].opened_on, day.last_seen, cases[0].row_count + day.row_count,
                    {", ".join(running_totals)}) AS struct<{_CASE_SCHEMA}>)
    """
    cases_expr = f"""
        aggregate(slice(days, 2, size(days)), slice(days, 1, 1), (cases, day) -> IF(
            {is_cleared_expr("cases[0]")},
            concat(array(day), cases),
            concat(array({updated_case}), slice(cases, 2, size(cases)))))
    """
    sorted_days = sort_array(collect_list(struct(*daily_cases.columns[1:])))
    return (
        daily_cases.groupBy("reference")
        .agg(sorted_days.cast(f"array<struct<{_CASE_SCHEMA}>>").alias("days"))
        .selectExpr("reference", f"explode({cases_expr}) AS it")
        .selectExpr(
            "reference",
            "it.*",
            f"IF({is_cleared_expr('it')}, 'cleared', 'open') AS state",
        )
    )
