"""Match loyalty transactions to partner bills and detect duplicate transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    countDistinct,
    expr,
    isnotnull,
    lag,
    lead,
    when,
)

from crossfoot.functions.text import is_usable_id, or_null, strip_leading_zeros
from crossfoot.operators.columns import union_all
from crossfoot.operators.ordering import add_running_sums, with_previous_row
from crossfoot.operators.skew import find_heavy_keys, join_lookup
from crossfoot.plans.feeds.normalize import HAS_REFERENCE, normalize, normalize_feed
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

SIDES = ("loyalty", "partner")
_ROW_ORDER = ("item_id", "reference", "outlet_code", "item_date")


def match_by_id(feeds: Feeds) -> DataFrame:
    """Reconcile both feeds by statement and id, and count upstream pair statuses that disagree."""
    outcome_sql = """
        CASE
            WHEN partner_count = 0 THEN 'loyalty_only'
            WHEN loyalty_count = 0 THEN 'partner_only'
            WHEN loyalty_amount = partner_amount THEN 'equal'
            ELSE 'differs'
        END AS outcome
    """
    return (
        normalize(feeds, "item_id", "pair_status", only=SIDES)
        .filter(is_usable_id("item_id"))
        .groupBy("statement_date", col("item_id").alias("transaction_id"))
        .agg(
            *(expr(f"count_if(feed = '{side}') AS {side}_count") for side in SIDES),
            *(
                expr(f"sum(IF(feed = '{side}', amount, NULL)) AS {side}_amount")
                for side in SIDES
            ),
            expr("count_if(pair_status = 'MATCHED') AS said_matched"),
            expr("count_if(pair_status = 'UNMATCHED') AS said_unmatched"),
        )
        .selectExpr("*", outcome_sql)
        .selectExpr(
            "*", "IF(outcome = 'equal', said_unmatched, said_matched) AS disputed_count"
        )
        .drop("said_matched", "said_unmatched")
    )


def _join_keys_by_pass() -> list[Column]:
    """Return each pass's join key, used along with statement date and amount. Nulls never match."""
    return [
        or_null(strip_leading_zeros("item_id")),
        or_null("reference"),
        concat(col("item_date").cast("string"), or_null("outlet_code")),
    ]


def match_in_passes(feeds: Feeds) -> DataFrame:
    """Match rows one-to-one by id, then by reference, then by outlet and date.

    Every valid row of both feeds appears exactly once, either in a pair or as an unmatched row.
    """
    columns = ("feed", "statement_date", "amount", *_ROW_ORDER)
    unmatched = normalize(feeds, "item_id", "outlet_code", only=SIDES).select(*columns)
    matches = []
    for pass_no, join_key in enumerate(_join_keys_by_pass(), start=1):
        pass_result = materialize(
            _pair_by_rank(unmatched.withColumn("shared", join_key))
        )
        matches.append(
            pass_result.filter("mate IS NOT NULL AND feed = 'loyalty'").selectExpr(
                "statement_date",
                "'paired' AS outcome",
                f"{pass_no} AS pass_no",
                "item_id AS transaction_id",
                "mate AS bill_number",
                "amount",
            )
        )
        unmatched = pass_result.filter("mate IS NULL").select(*columns)
    unmatched_output = unmatched.selectExpr(
        "statement_date",
        "feed || '_only' AS outcome",
        "IF(feed = 'loyalty', item_id, NULL) AS transaction_id",
        "IF(feed = 'partner', item_id, NULL) AS bill_number",
        "amount",
    )
    return union_all([*matches, unmatched_output])


def _pair_by_rank(df: DataFrame) -> DataFrame:
    """Pair the k-th rows of the two sides in each group, adding the matched id as ``mate``."""
    group_keys = ("statement_date", "amount", "shared")
    counts = {side: expr(f"INT(feed = '{side}')") for side in SIDES}
    ranked = add_running_sums(df, group_keys, _ROW_ORDER, counts).selectExpr(
        *df.columns, "IF(feed = 'loyalty', loyalty, partner) AS turn"
    )
    window = Window.partitionBy(*group_keys, "turn").orderBy("feed")
    matched_id = coalesce(lead("item_id").over(window), lag("item_id").over(window))
    return ranked.withColumn("mate", when(isnotnull("shared"), matched_id)).drop(
        "shared", "turn"
    )


def suggest_references(feeds: Feeds) -> DataFrame:
    """Suggest missing references where the other feed has exactly one reference for the same id."""
    normalized = normalize(feeds, "item_id", only=SIDES)
    candidates = (
        normalized.filter(HAS_REFERENCE)
        .filter(is_usable_id("item_id"))
        .groupBy(expr("IF(feed = 'loyalty', 'partner', 'loyalty') AS feed"), "item_id")
        .agg(
            countDistinct("reference").alias("found"),
            F.min("reference").alias("candidate"),
        )
    )
    missing_references = materialize(normalized.filter("reference = ''"))
    return join_lookup(missing_references, candidates, ["feed", "item_id"]).selectExpr(
        "feed",
        "statement_date",
        "item_id",
        "amount",
        "coalesce(found, 0) AS candidate_count",
        "IF(found = 1, candidate, NULL) AS suggested_reference",
    )


def find_duplicate_transactions(feeds: Feeds, within_seconds: int = 300) -> DataFrame:
    """Find likely duplicate transactions.

    A duplicate occurs at most ``within_seconds`` after a transaction with a different id but the
    same card, outlet and amount.
    """
    keys = ["card_no", "outlet_code", "amount"]

    def get_card_transactions(raw: DataFrame) -> DataFrame:
        return (
            normalize_feed(
                {"loyalty": raw}, "loyalty", "item_id", "card_no", "outlet_code"
            )
            .filter("card_no <> '' AND outlet_code <> '' AND item_time IS NOT NULL")
            .filter(is_usable_id("item_id"))
            .select(*keys, "item_time", "item_id")
        )

    skewed_keys = find_heavy_keys(feeds["loyalty"], keys, get_card_transactions)
    # Redelivered rows sort directly after the original, so the id comparison also excludes them.
    return (
        with_previous_row(
            get_card_transactions(feeds["loyalty"]),
            keys,
            ["item_time", "item_id"],
            heavy=skewed_keys,
        )
        .selectExpr("*", "BIGINT(item_time - previous.item_time) AS gap_seconds")
        .filter(f"previous.item_id <> item_id AND gap_seconds <= {within_seconds}")
        .selectExpr(
            "item_id AS transaction_id",
            "card_no",
            "outlet_code",
            "amount",
            "item_time AS transaction_time",
            "previous.item_id AS previous_id",
            "INT(gap_seconds) AS gap_seconds",
        )
    )
