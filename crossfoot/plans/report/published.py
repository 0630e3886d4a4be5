"""The reconciled transactions table published for SQL users, and their routine checks on it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, struct

from crossfoot.functions.dates import format_report_date
from crossfoot.functions.text import null_to_empty, or_null
from crossfoot.operators.ordering import add_row_numbers
from crossfoot.operators.skew import max_group_rows
from crossfoot.plans.feeds.normalize import normalize_feed, parse_feed, valid_rows
from crossfoot.plans.report.remarks import build_missing_reference_lookup, with_remarks
from crossfoot.sinks.files import replace_table
from crossfoot.sources.feeds import LOYALTY, Feeds

TABLE_NAME = "reconciled_transactions"


def build_reconciled_transactions(feeds: Feeds) -> DataFrame:
    """Return valid loyalty transactions with remarks and actions. Blank references become null."""
    parsed_df = parse_feed(
        feeds["loyalty"], LOYALTY, {"p_transactionid": LOYALTY.item_id}
    )
    valid_df = valid_rows(parsed_df, unchanged=["p_transactionid"])
    return with_remarks(valid_df, build_missing_reference_lookup(feeds)).select(
        "statement_date",
        or_null("reference").alias("reference"),
        "p_transactionid",
        null_to_empty(format_report_date("item_date")).alias("date_text"),
        col("amount").alias("alp_amount"),
        "three_way_remarks",
        "action",
    )


def get_transaction_amounts(feeds: Feeds) -> DataFrame:
    """Return the table's ``reference`` and ``alp_amount`` columns using only the loyalty feed."""
    return normalize_feed(feeds, "loyalty").select(
        or_null("reference").alias("reference"), col("amount").alias("alp_amount")
    )


def publish(df: DataFrame, path: str, table_name: str = TABLE_NAME) -> DataFrame:
    """Write the table to ``path`` and register it in the catalog, replacing any existing one."""
    replace_table(df, path, catalog_name=table_name)
    return df.sparkSession.sql(
        "SELECT * FROM IDENTIFIER(:name)", args={"name": table_name}
    )


def compute_grand_total(df: DataFrame) -> DataFrame:
    """Sum all amounts. The total is null for an empty table."""
    return df.selectExpr("sum(alp_amount) AS total_alp_amount")


def get_sample_row_with_count(df: DataFrame) -> DataFrame:
    """Return the minimum row as a deterministic sample, with the count of non-null references."""
    output_columns = [name for name in df.columns if name != "statement_date"]
    return df.agg(
        F.min(struct(*output_columns)).alias("specimen"),
        count("reference").alias("reference_count"),
    ).select("specimen.*", "reference_count")


def reference_counts(df: DataFrame) -> DataFrame:
    """Count rows per reference. As with SQL ``COUNT(reference)``, the null group's count is 0."""
    return df.groupBy("reference").agg(count("reference").alias("reference_count"))


def paginate_reference_counts(
    df: DataFrame, offset: int, limits: Sequence[int]
) -> DataFrame:
    """Return one page of counts per limit from ``offset``, ordered by reference, nulls first."""
    if offset < 0 or min(limits) < 0:
        raise ValueError("offset and limits must not be negative")
    counts = reference_counts(df)
    end_offset = offset + max(limits)
    # A top-N finishes in a single task, so use it only when the rows fit in one.
    if end_offset <= max_group_rows(df.sparkSession):
        counts = counts.orderBy("reference").limit(end_offset)
    numbered_df = add_row_numbers(counts, ["reference"], "position")
    return numbered_df.select(
        explode(lit(list(limits))).alias("page_limit"),
        expr("position - 1 AS row_no"),
        "reference",
        "reference_count",
    ).filter(f"row_no >= {offset} AND row_no - {offset} < page_limit")
