"""Scorecards that predict unmatched transactions and breaks that clear without intervention."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, desc, expr, lit, log, unix_date

from crossfoot.operators.scorecard import fit_scorecard
from crossfoot.operators.skew import join_lookup
from crossfoot.plans.breaks.audit import ROUNDING_TOLERANCE, daily_positions
from crossfoot.plans.breaks.tracking import age_open_positions
from crossfoot.plans.feeds.normalize import (
    FIRST_DELIVERY,
    MATCHED,
    UNMATCHED,
    normalize,
    normalize_feed,
)
from crossfoot.plans.models.holdout import HOLDOUT_DAYS, with_days_ago
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

CLEARING_DAYS = 3

_TERMINAL_CODES = ("paymentcode", "statuscode", "code")
# Features must be known before reconciliation, so the transaction's own statuses are excluded.
_TRANSACTION_FEATURES = {
    "payment": "paymentcode",
    "terminal": "statuscode",
    "kind": "code",
    "hour": "hour(item_time)",
    "no_reference": "reference = ''",
    "outlet_record": "outlet_record",
}


def _amount_agreement_sql(left_feed: str, right_feed: str) -> str:
    difference = f"abs({left_feed}_amount - {right_feed}_amount)"
    return f"""
        CASE WHEN {difference} = 0 THEN 'equal'
        WHEN {difference} <= {ROUNDING_TOLERANCE} THEN 'near'
        WHEN {difference} > 0 THEN 'far' WHEN {right_feed}_amount IS NULL THEN 'absent' ELSE 'alone' END
    """


_BREAK_SHAPE = f"concat({_amount_agreement_sql('loyalty', 'ledger')}, '/', {_amount_agreement_sql('loyalty', 'partner')})"
_BREAK_FEATURES = {
    "shape": _BREAK_SHAPE,
    "age": "least(age_days, 14)",
    "shape_by_age": f"concat({_BREAK_SHAPE}, floor(log2(age_days + 1)))",
    "size": "floor(log10(gap + 1))",
}


def score_unmatched_risk(feeds: Feeds) -> DataFrame:
    """Score the probability that each first delivery in the last two weeks ends up unmatched."""
    examples = materialize(
        normalize_feed(feeds, "loyalty", "item_id", "outlet_code", *_TERMINAL_CODES)
        .filter(f"{FIRST_DELIVERY} AND ({MATCHED} OR {UNMATCHED})")
        .selectExpr("*", f"{UNMATCHED} AS unmatched")
        .drop("feed", "matching_status", "carry_forward", "source_id", "feed_file_name")
    )
    examples = with_days_ago(examples)
    examples = join_lookup(
        examples, _target_encode_outlets(examples), ["outlet_code", "days_ago"]
    )
    score = fit_scorecard(
        examples.filter(f"days_ago >= {HOLDOUT_DAYS}"),
        _TRANSACTION_FEATURES,
        "unmatched",
    )
    return score(examples.filter(f"days_ago < {HOLDOUT_DAYS}")).selectExpr(
        "statement_date",
        "item_id AS transaction_id",
        "amount",
        "unmatched",
        "probability AS risk",
    )


def _target_encode_outlets(examples: DataFrame) -> DataFrame:
    """Encode each outlet-day as the outlet's binned log odds of failure on prior training days.

    One weight per outlet would not scale, and including the current day would leak the target.
    """
    prior_days_window = (
        Window.partitionBy("outlet_code")
        .orderBy(desc("days_ago"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    def smoothed_count(condition: str, pseudocount: int) -> Column:
        running_count = expr(
            f"sum(count_if({condition} AND days_ago >= {HOLDOUT_DAYS}))"
        ).over(prior_days_window)
        return coalesce(running_count, lit(0)) + pseudocount

    # Additive smoothing: every outlet starts with a prior of 5 failures in 35 transactions.
    odds = smoothed_count("unmatched", 5) / smoothed_count("NOT unmatched", 30)
    encoding = F.round(3 * log(odds)).alias("outlet_record")
    return examples.groupBy("outlet_code", "days_ago").agg(encoding)


def score_clearance_probability(feeds: Feeds) -> DataFrame:
    """Score how likely each break in the last two weeks is to fully match within three days."""
    lookahead_window = (
        Window.partitionBy("reference")
        .orderBy(unix_date("statement_date"))
        .rangeBetween(1, CLEARING_DAYS)
    )
    positions = with_days_ago(materialize(daily_positions(normalize(feeds))))
    cleared = count_if("all_matched").over(lookahead_window) > 0
    breaks = age_open_positions(positions.withColumn("cleared", cleared))
    # Labels look ahead CLEARING_DAYS, so that window must also end before the holdout starts.
    training_breaks = breaks.filter(f"days_ago >= {HOLDOUT_DAYS + CLEARING_DAYS}")
    score = fit_scorecard(training_breaks, _BREAK_FEATURES, "cleared")
    return score(breaks.filter(f"days_ago < {HOLDOUT_DAYS}")).selectExpr(
        "statement_date",
        "reference",
        f"IF(days_ago >= {CLEARING_DAYS}, cleared, NULL) AS cleared",
        "probability",
    )
