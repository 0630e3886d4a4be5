"""Summaries comparing the three feeds by statement date, reference and status.

``build_classic_summary`` reproduces the legacy finance report: it keeps only the first loyalty and
partner total of a reference and repeats them for every ledger document, so its columns do not sum
to the feed totals. ``build_total_summary`` has the same columns and counts every amount exactly
once. ``compute_summary_discrepancies`` explains the difference.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    isnotnull,
    lit,
    row_number,
    struct,
    when,
)

from crossfoot.functions.dates import format_report_date
from crossfoot.functions.money import absolute_difference
from crossfoot.functions.text import first_non_blank, null_to_empty, or_null
from crossfoot.operators.columns import conform_to_schema, union_all
from crossfoot.operators.skew import HeavyKeys, with_split_count
from crossfoot.plans.feeds.normalize import (
    BATCH_KEY,
    find_skewed_batch_keys,
    normalize,
    normalize_feed,
    with_source_name,
)
from crossfoot.plans.report.remarks import (
    explain,
    build_missing_reference_lookup,
    has_rows_of,
    missing_feeds_label,
    with_remarks,
)
from crossfoot.plans.report.wording import PREFIX, SUMMARY_LAYOUT
from crossfoot.sizing import small_tasks
from crossfoot.sources.feeds import FEEDS, Feeds
from crossfoot.workspace import materialize

SUMMARY_KEY = (*BATCH_KEY, "matching_status")
TOTALS_KEY = (
    "feed",
    *BATCH_KEY,
    "doc_no",
    "date_text",
    "carry_forward",
    "matching_status",
    "source_name",
)
# Totals are ranked by the formatted date string, so 1 February sorts before 31 January.
_RANKED_TOTAL = "struct(date_text, carry_forward, source_name, row_count, amount)"


def _normalize_itemized_feeds(feeds: Feeds) -> DataFrame:
    return normalize(feeds, only=("loyalty", "partner")).withColumn("doc_no", lit(""))


def _normalize_with_doc_no(feeds: Feeds) -> DataFrame:
    return union_all(
        [normalize_feed(feeds, "ledger", "doc_no"), _normalize_itemized_feeds(feeds)]
    )


def totals_of(rows: DataFrame) -> DataFrame:
    """Aggregate ``rows`` by ``TOTALS_KEY``. ``row_count`` excludes rows with no feed file name."""
    # Group by the raw date so that formatting runs once per group instead of once per row.
    group_cols = ["item_date" if key == "date_text" else key for key in TOTALS_KEY]
    return (
        rows.groupBy(*group_cols)
        .agg(
            F.sum("amount").alias("amount"),
            count("feed_file_name").alias("row_count"),
            count("*").alias("rows"),
        )
        .withColumn("date_text", null_to_empty(format_report_date("item_date")))
    )


def compute_totals_with_remarks(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Aggregate each feed by ``TOTALS_KEY`` and add the remark and action columns."""
    normalized_df = with_source_name(_normalize_with_doc_no(feeds), source_names)
    totals = with_remarks(
        totals_of(normalized_df), build_missing_reference_lookup(feeds)
    )
    return totals.select(
        *TOTALS_KEY, "three_way_remarks", "action", "amount", "row_count"
    )


def _first_total(feed: str) -> Column:
    """Return an aggregate selecting a feed's first-ranked total, as in the classic summary."""
    return expr(f"min(IF(feed = '{feed}', {_RANKED_TOTAL}, NULL))")


def _first_present_feed(has_rows: Callable[[str], Column]) -> Column:
    """Return the first feed with rows for a ``SUMMARY_KEY``; it supplies the remark and action."""
    return coalesce(*(when(has_rows(feed), feed) for feed in FEEDS))


def _with_differences(summary: DataFrame) -> DataFrame:
    return summary.withColumns(
        {
            "alp_vs_capillary_diff": absolute_difference(
                "alp_amount", "capillary_amount"
            ),
            "alp_vs_sap_diff": absolute_difference("alp_amount", "sap_amount"),
        }
    )


def build_classic_summary(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Return one row per ledger total, plus one per reference and status absent from the ledger.

    ``doc_date`` is left empty for backward compatibility.
    """
    normalized_df = with_source_name(_normalize_with_doc_no(feeds), source_names)
    return build_classic_summary_from_totals(
        totals_of(normalized_df), find_skewed_batch_keys(feeds, ["ledger"])
    )


def build_classic_summary_from_totals(totals: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Build the classic summary from all feeds' ``totals_of`` output and their skewed keys."""
    totals = _salt_totals(totals, heavy)
    # Two windows sharing one shuffle replace two outer joins and six existence checks. The
    # finer-grained window runs first so that both can use the same sort.
    partition_cols = [*BATCH_KEY, "salt"] if heavy else BATCH_KEY
    batch_window = Window.partitionBy(*partition_cols)
    status_window = Window.partitionBy(*partition_cols, "matching_status")
    is_first_total = f"{_RANKED_TOTAL} = coalesce(loyalty, partner) AND salt = 0"
    # All ledger totals are kept, so the ledger only needs an existence flag.
    feed_aggs = {feed: _first_total(feed) for feed in ("loyalty", "partner")}
    feed_aggs["ledger"] = expr("max(IF(feed = 'ledger', true, NULL))")
    selected_df = (
        totals.repartition(*partition_cols)
        .withColumns({feed: agg.over(status_window) for feed, agg in feed_aggs.items()})
        .select(
            "*", missing_feeds_label(lambda feed: has_rows_of(feed).over(batch_window))
        )
        .filter(col("feed") == _first_present_feed(isnotnull))
        .filter(f"IF(feed = 'ledger', amount IS NOT NULL, {is_first_total})")
    )
    # Text that is blank in every feed defaults to "" if a partner total exists, otherwise null.
    blank_default = when(isnotnull("partner"), "")
    carry_forward_cols = (
        "carry_forward",
        "loyalty.carry_forward",
        "partner.carry_forward",
    )
    summary = explain(selected_df).withColumns(
        {
            "doc_no": expr("IF(feed = 'ledger', doc_no, NULL)"),
            "carry_forward": first_non_blank(*carry_forward_cols),
            "sap_count": expr("IF(feed = 'ledger', row_count, NULL)"),
            "sap_amount": expr("IF(feed = 'ledger', amount, NULL)"),
            "alp_count": col("loyalty.row_count"),
            "alp_amount": col("loyalty.amount"),
            "capillary_count": col("partner.row_count"),
            "capillary_amount": col("partner.amount"),
            "three_way_remarks": first_non_blank("three_way_remarks", blank_default),
            "action": first_non_blank("action", blank_default),
        }
    )
    return conform_to_schema(_with_differences(summary), SUMMARY_LAYOUT)


def _salt_totals(totals: DataFrame, heavy: HeavyKeys) -> DataFrame:
    """Add a ``salt`` column that spreads a skewed reference's ledger documents across buckets.

    Only ledger documents cause skew. The few other totals are replicated to every bucket, along
    with a null-amount marker per ledger status, so that each bucket can be processed independently.
    """
    if not heavy:
        return totals.withColumn("salt", lit(0))
    markers_df = (
        with_split_count(totals.filter("feed = 'ledger'"), BATCH_KEY, heavy)
        .filter("_pieces > 1")
        .select("feed", *SUMMARY_KEY, "_pieces")
        .distinct()
    )
    salts_sql = """
        IF(feed = 'ledger' AND amount IS NOT NULL,
           array(pmod(xxhash64(doc_no), _pieces)), sequence(0, _pieces - 1))
    """
    totals = with_split_count(totals, BATCH_KEY, heavy)
    return union_all([totals, markers_df]).withColumn("salt", explode(expr(salts_sql)))


def to_summary_lines(
    rows: DataFrame, count_sql: str = "BIGINT(feed_file_name IS NOT NULL)"
) -> DataFrame:
    """Project each normalized row or total to one summary line. Requires a ``doc_no`` column."""
    return rows.selectExpr(
        *SUMMARY_KEY,
        "IF(feed = 'ledger', nullif(doc_no, ''), NULL) AS doc_no",
        "IF(feed = 'ledger', item_date, NULL) AS doc_day",
        "nullif(carry_forward, '') AS carry_forward",
        *(
            f"IF(feed = '{feed}', {value}, NULL) AS {prefix}_{measure}"
            for feed, prefix in PREFIX.items()
            for measure, value in (("count", count_sql), ("amount", "amount"))
        ),
    )


def aggregate_summary_lines(lines_df: DataFrame) -> DataFrame:
    """Aggregate ``to_summary_lines`` output by key. Results can be re-aggregated with new lines."""
    measures = [
        f"{prefix}_{m}" for prefix in PREFIX.values() for m in ("count", "amount")
    ]
    return lines_df.groupBy(*SUMMARY_KEY).agg(
        *(F.min(name).alias(name) for name in ("doc_no", "doc_day", "carry_forward")),
        *(F.sum(name).alias(name) for name in measures),
    )


def finalize_summary_lines(lines_df: DataFrame) -> DataFrame:
    """Add differences, remark and action to aggregated lines covering complete statement dates."""
    # Feed presence is checked across statuses. The window holds one line per status of a reference.
    batch_window = Window.partitionBy(*BATCH_KEY)

    def has_rows(feed: str) -> Column:
        return isnotnull(f"{PREFIX[feed]}_count")

    annotated_df = explain(
        lines_df.select(
            "*",
            _first_present_feed(has_rows).alias("feed"),
            missing_feeds_label(
                lambda feed: bool_or(has_rows(feed)).over(batch_window)
            ),
        )
    )
    return _with_differences(annotated_df).withColumns(
        {
            "doc_date": format_report_date("doc_day"),
            "three_way_remarks": or_null("three_way_remarks"),
            "action": or_null("action"),
        }
    )


def build_total_summary_lines(feeds: Feeds) -> DataFrame:
    """Return the aggregated lines of the total summary, before ``finalize_summary_lines``."""
    return aggregate_summary_lines(to_summary_lines(_normalize_with_doc_no(feeds)))


def build_total_summary(feeds: Feeds) -> DataFrame:
    """Return one row per statement date, reference and status, preserving each feed's total."""
    return finalize_summary_lines(build_total_summary_lines(feeds)).select(
        *SUMMARY_LAYOUT
    )


def build_total_summary_from_totals(totals: DataFrame) -> DataFrame:
    """Build the total summary from all feeds' ``totals_of`` output."""
    return finalize_summary_lines(
        aggregate_summary_lines(to_summary_lines(totals, "row_count"))
    ).select(*SUMMARY_LAYOUT)


def find_omitted_totals(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Return the loyalty and partner totals the classic summary omits, with the amount it shows."""
    # These feeds have no documents, so even a skewed reference has few totals to rank.
    rank_window = Window.partitionBy("feed", *SUMMARY_KEY).orderBy(expr(_RANKED_TOTAL))
    return (
        totals_of(with_source_name(_normalize_itemized_feeds(feeds), source_names))
        .select(
            *TOTALS_KEY,
            "amount",
            "row_count",
            first("amount").over(rank_window).alias("shown_amount"),
            row_number().over(rank_window).alias("place"),
        )
        .filter("place > 1")
        .drop("doc_no", "place")
    )


def compute_summary_discrepancies(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Compute the amounts the classic summary drops or duplicates, per statement date and feed."""
    ledger_group_count = expr("count_if(feed = 'ledger')")

    def build_feed_metrics(feed: str) -> Column:
        group_count = expr(f"count_if(feed = '{feed}')")
        amount = expr(f"sum(amount) FILTER (WHERE feed = '{feed}')")
        if feed == "ledger":
            retained_count = group_count
            retained_amount = amount
            duplicate_count = lit(0)
        else:
            retained_count = lit(1)
            retained_amount = _first_total(feed)["amount"]
            duplicate_count = greatest(ledger_group_count - 1, lit(0))
        return struct(
            lit(feed).alias("feed"),
            amount.alias("input_amount"),
            (retained_amount * (duplicate_count + 1)).alias("summary_amount"),
            (group_count - retained_count).alias("dropped_groups"),
            (amount - retained_amount).alias("dropped_amount"),
            (retained_amount * duplicate_count).alias("repeated_amount"),
        )

    metrics_df = (
        totals_of(with_source_name(_normalize_with_doc_no(feeds), source_names))
        .groupBy(*SUMMARY_KEY)
        .agg(array(*map(build_feed_metrics, FEEDS)).alias("feeds"))
        .select("statement_date", inline("feeds"))
        .filter("input_amount IS NOT NULL")
    )
    keys = metrics_df.columns[:2]
    measures = metrics_df.columns[2:]
    discrepancies_df = metrics_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    with small_tasks(source_names.sparkSession, feeds.values()):
        return materialize(discrepancies_df)
