"""Detail tables: each feed's rows with their remarks and actions, in the report layout."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crossfoot.functions.dates import format_report_date
from crossfoot.functions.text import null_to_empty
from crossfoot.operators.columns import (
    conform_to_schema,
    select_columns,
    require_columns,
)
from crossfoot.plans.feeds.normalize import (
    ParsedFeed,
    parse_with_all_columns,
    valid_rows,
    with_source_name,
)
from crossfoot.plans.report.remarks import (
    build_missing_reference_lookup,
    with_pair_remark,
    with_remarks,
)
from crossfoot.plans.report.wording import DETAIL_LAYOUT
from crossfoot.sources.feeds import FEEDS, Feeds


def build_detail_table(
    feeds: Feeds, feed_name: str, source_names: DataFrame
) -> DataFrame:
    """Build a feed's detail table, containing each valid row exactly once.

    The layout columns come first and are null if missing from the feed. Any other source columns
    follow in their original order.
    """
    spec = FEEDS[feed_name]
    require_columns(feeds[feed_name], spec.reported, f"feed '{feed_name}'")
    feed = parse_with_all_columns(feeds[feed_name], spec)
    annotated_df = with_remarks(
        select_valid_detail_rows(feed), build_missing_reference_lookup(feeds)
    )
    return apply_detail_layout(annotated_df, feed, source_names)


def select_valid_detail_rows(feed: ParsedFeed) -> DataFrame:
    """Select the valid rows with all source columns, plus ``pair_status`` or ``doc_no``."""
    spec = feed.spec
    extra_column = "pair_status" if spec.pair_status else "doc_no"
    df = feed.rows.selectExpr(
        "*", f"{feed.column(spec.column_for(extra_column))} AS {extra_column}"
    )
    pass_through_columns = [
        alias for alias in feed.handles.values() if alias not in spec.required
    ]
    return valid_rows(df, [extra_column], pass_through_columns)


def apply_detail_layout(
    annotated_df: DataFrame, feed: ParsedFeed, source_names: DataFrame
) -> DataFrame:
    """Apply the detail layout to ``select_valid_detail_rows`` output that has remarks added."""
    spec = feed.spec
    df = with_source_name(annotated_df, source_names)
    df = df.withColumn("date_text", null_to_empty(format_report_date("item_date")))
    if spec.pair_status:
        df = with_pair_remark(df, spec.name)

    # Columns reported in transformed form: source column -> (output name, value column).
    transformed_columns = {
        "statement_date": ("statement_date", "statement_date"),
        spec.reference: ("reference", "reference"),
        spec.amount: ("dc_amount", "amount"),
        spec.date: ("date_text", "date_text"),
        "matching_status": ("matching_status", "matching_status"),
        "carry_forward": ("carry_forward", "carry_forward"),
        "source_id": ("source_name", "source_name"),
    }
    added_columns = (
        "three_way_remarks",
        "action",
        "two_way_remarks" if spec.pair_status else "doc_no",
    )
    projection = dict(
        transformed_columns.get(column) or (column, alias)
        for column, alias in feed.handles.items()
    )
    # Computed columns take precedence over source columns with the same name.
    projection.update(transformed_columns.values())
    projection.update({column: column for column in added_columns})
    return conform_to_schema(
        select_columns(df, projection), DETAIL_LAYOUT[spec.name], pass_through=True
    )
