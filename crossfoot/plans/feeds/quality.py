"""Data quality checks on the delivered feeds, run before reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    datediff,
    expr,
    get,
    greatest,
    isnull,
    least,
    length,
    lit,
    struct,
    when,
)

from crossfoot.functions.text import null_to_empty, text_digest
from crossfoot.operators.columns import select_columns, require_columns, union_all
from crossfoot.plans.feeds.normalize import (
    HAS_REFERENCE,
    INVALID,
    normalize,
    parse_feed,
    with_source_name,
)
from crossfoot.sources.feeds import FEEDS, Feeds, FeedSpec


def profile_columns(feeds: Feeds) -> DataFrame:
    """Compute null, empty and exact distinct counts and the maximum length per raw text column."""
    return union_all(_profile_feed(name, raw_df) for name, raw_df in feeds.items())


def _profile_feed(feed: str, raw_df: DataFrame) -> DataFrame:
    names = [name for name in dict.fromkeys(raw_df.columns) if name != "statement_date"]
    aliased_df = select_columns(
        raw_df, {f"_{position}": name for position, name in enumerate(names)}
    )
    values = ", ".join(f"STRING({column})" for column in aliased_df.columns)
    cells = aliased_df.selectExpr(
        f"posexplode(array({values})) AS (position, value)", "1 AS times"
    )
    # Add a zero-count placeholder per column so that an empty feed's columns are still reported.
    placeholders = raw_df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "INT(id) AS position", "STRING(NULL) AS value", "0 AS times"
    )
    return (
        cells.unionByName(placeholders)
        .groupBy("position", "value")
        .agg(F.sum("times").alias("times"))
        .groupBy(
            lit(feed).alias("feed"), get(lit(names), "position").alias("column_name")
        )
        .agg(
            F.sum("times").alias("row_count"),
            expr("sum(IF(value IS NULL, times, 0)) AS null_count"),
            expr("sum(IF(value = '', times, 0)) AS empty_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )


def compute_control_totals(feeds: Feeds) -> DataFrame:
    """Count total, invalid, duplicate and carried rows and sum debits and credits per file."""
    distinct_rows = union_all(
        _count_row_occurrences(raw_df, FEEDS[name]) for name, raw_df in feeds.items()
    )
    return (
        distinct_rows.selectExpr("*", "IF(is_invalid, 0, amount * copies) AS booked")
        .groupBy(
            "feed",
            "statement_date",
            null_to_empty("feed_file_name").alias("feed_file_name"),
        )
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(IF(is_invalid, copies, 0)) AS invalid_count"),
            expr("sum(copies - 1) AS repeat_count"),
            expr("sum(IF(is_carried, copies, 0)) AS carried_count"),
            expr("sum(greatest(booked, 0)) AS debit"),
            expr("sum(least(booked, 0)) AS credit"),
        )
    )


def _count_row_occurrences(raw_df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Count occurrences of each distinct row, keeping the columns needed for control totals."""
    group_columns = (
        "statement_date",
        "feed_file_name",
        "is_invalid",
        "is_carried",
        "amount",
    )
    return (
        parse_feed(_with_row_fingerprint(raw_df), spec, {"identity": "_identity"})
        .selectExpr(
            "*", f"{INVALID} AS is_invalid", "carry_forward = 'Y' AS is_carried"
        )
        .groupBy(*group_columns, "identity")
        .agg(count("*").alias("copies"))
        .drop("identity")
        .withColumn("feed", lit(spec.name))
    )


def _with_row_fingerprint(raw_df: DataFrame) -> DataFrame:
    """Add ``_identity``, a fingerprint that is shuffled in place of the full row.

    It is a struct of the unchanged non-string columns and a single digest of all string columns.
    """
    aliased_df = raw_df.toDF(
        *(f"_{position}" for position in range(len(raw_df.columns)))
    )
    text_columns = [name for name, dtype in aliased_df.dtypes if dtype == "string"]
    fingerprint = struct(
        *aliased_df.drop(*text_columns).columns, text_digest(text_columns)
    )
    return aliased_df.select("*", fingerprint).toDF(*raw_df.columns, "_identity")


def find_unmapped_sources(feeds: Feeds, source_names: DataFrame) -> DataFrame:
    """Return unmapped source ids with their row counts and first and last seen dates.

    The report would silently show a blank source name for these ids.
    """
    for name, raw_df in feeds.items():
        require_columns(raw_df, ["statement_date", "source_id"], f"feed '{name}'")
    daily_counts = (
        union_all(
            raw_df.select(lit(name).alias("feed"), "statement_date", "source_id")
            for name, raw_df in feeds.items()
        )
        .groupBy("feed", "source_id", "statement_date")
        .count()
    )
    return (
        with_source_name(daily_counts, source_names)
        .filter("source_name = ''")
        .groupBy("feed", null_to_empty("source_id").alias("source_id"))
        .agg(
            F.sum("count").alias("row_count"),
            F.min("statement_date").alias("first_seen"),
            F.max("statement_date").alias("last_seen"),
        )
    )


def get_first_seen_dates(feeds: Feeds) -> DataFrame:
    """Return each reference's first seen date per feed, to distinguish late from missing data."""
    date_columns = {name: f"{name}_first" for name in FEEDS}
    missing_feeds = (
        when(isnull(column), name) for name, column in date_columns.items()
    )
    lag_days = datediff(greatest(*date_columns.values()), least(*date_columns.values()))
    return (
        normalize(feeds)
        .filter(HAS_REFERENCE)
        .groupBy("reference")
        .agg(
            *(
                expr(f"min(statement_date) FILTER (WHERE feed = '{name}') AS {column}")
                for name, column in date_columns.items()
            )
        )
        .withColumn("missing_in", concat_ws(",", *missing_feeds))
        .withColumn("lag_days", when(col("missing_in") == "", lag_days))
    )


def find_conflicting_statuses(feeds: Feeds) -> DataFrame:
    """Return references with more than one matching status on a statement.

    Such references are split across several summary rows.
    """
    status_lists = (
        expr(
            f"IF(bool_or(in_{name}), array_join(sort_array("
            f"collect_list(matching_status) FILTER (WHERE in_{name})), '|'), NULL)"
            f" AS {name}_statuses"
        )
        for name in FEEDS
    )
    return (
        normalize(feeds)
        .filter(HAS_REFERENCE)
        .groupBy("statement_date", "reference", "matching_status")
        .agg(*(expr(f"bool_or(feed = '{name}') AS in_{name}") for name in FEEDS))
        .groupBy("statement_date", "reference")
        .agg(expr("INT(count(*)) AS status_count"), *status_lists)
        .filter("status_count > 1")
    )
