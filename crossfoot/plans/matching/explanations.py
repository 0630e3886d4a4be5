"""Find likely causes of breaks: typos, missing references and bills in the wrong batch."""

from __future__ import annotations

from decimal import Decimal
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from crossfoot.functions.text import is_usable_id
from crossfoot.operators.near_matches import find_near_matches
from crossfoot.operators.offsets import find_offsetting_pairs
from crossfoot.operators.skew import join_lookup
from crossfoot.operators.subset_sums import find_smallest_subsets
from crossfoot.plans.breaks.audit import ROUNDING_TOLERANCE, daily_positions
from crossfoot.plans.feeds.normalize import (
    BATCH_KEY,
    HAS_REFERENCE,
    UNMATCHED,
    find_skewed_batch_keys,
    normalize,
    normalize_feed,
)
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

_OUTLET_DAY = ("statement_date", "outlet_code")


def find_misspelled_references(feeds: Feeds) -> DataFrame:
    """Fuzzy-match each ledger-only reference to the nearest loyalty-only reference.

    Candidates must be on the same statement and within an edit distance of two, ignoring case and
    surrounding spaces. Ties are broken by the smallest difference in amount.
    """
    unmatched = materialize(
        daily_positions(normalize(feeds, only=("ledger", "loyalty")))
        .filter("ledger_amount IS NULL OR loyalty_amount IS NULL")
        .selectExpr(
            *BATCH_KEY,
            f"translate(trim(reference), '{ascii_lowercase}', '{ascii_uppercase}') AS spelling",
            "coalesce(ledger_amount, loyalty_amount) AS amount",
            "loyalty_amount IS NULL AS in_ledger",
        )
    )
    pairs = find_near_matches(
        unmatched.filter("in_ledger"),
        unmatched.filter("NOT in_ledger"),
        ["statement_date"],
        "spelling",
    )
    sort_key = "struct(distance, abs(left.amount - right.amount) AS difference, right.reference)"
    return (
        pairs.groupBy("statement_date", col("left.reference").alias("ledger_reference"))
        .agg(expr(f"min({sort_key}) AS best"), count("*").alias("candidate_count"))
        .selectExpr(
            "statement_date",
            "ledger_reference",
            "best.reference AS loyalty_reference",
            "best.distance",
            "best.difference",
            "candidate_count",
        )
    )


def match_split_payments(feeds: Feeds) -> DataFrame:
    """Match open ledger references missing from the loyalty feed to transactions with no reference.

    Up to three unmatched transactions from the same outlet and statement must sum to the posting.
    """
    is_open = f"{UNMATCHED} AND outlet_code <> ''"
    loyalty = normalize_feed(feeds, "loyalty", "item_id", "outlet_code")
    ledger = normalize_feed(feeds, "ledger", "outlet_code").filter(
        f"{is_open} AND {HAS_REFERENCE}"
    )
    postings = ledger.groupBy(*_OUTLET_DAY, "reference").agg(
        F.sum("amount").alias("amount")
    )
    loyalty_keys = loyalty.select(*BATCH_KEY).distinct()
    skewed_keys = find_skewed_batch_keys(feeds, ["ledger"], UNMATCHED)
    postings = materialize(
        join_lookup(postings, loyalty_keys, BATCH_KEY, "left_anti", skewed_keys)
    )
    candidates = (
        loyalty.filter(f"{is_open} AND reference = ''")
        .filter(is_usable_id("item_id"))
        .select(*_OUTLET_DAY, "item_id", "amount")
        .distinct()
    )
    subsets = find_smallest_subsets(postings, candidates, _OUTLET_DAY)
    return join_lookup(postings, subsets, [*_OUTLET_DAY, "amount"]).selectExpr(
        *_OUTLET_DAY,
        "reference",
        "amount AS ledger_amount",
        "array_size(item_ids) AS set_size",
        "array_join(item_ids, ',') AS transaction_ids",
    )


def find_offsetting_breaks(
    feeds: Feeds, tolerance: Decimal = ROUNDING_TOLERANCE
) -> DataFrame:
    """Pair an outlet's underbilled and overbilled open references with offsetting differences."""
    outlet_agg = expr("min(nullif(outlet_code, '')) AS outlet_code")
    differences = materialize(
        daily_positions(normalize(feeds, "outlet_code"), outlet_agg)
        .filter("is_open AND outlet_code IS NOT NULL")
        .selectExpr(
            *_OUTLET_DAY,
            "reference AS name",
            "coalesce(loyalty_amount, 0) - coalesce(partner_amount, 0) AS amount",
        )
        .filter("amount <> 0")
    )
    return find_offsetting_pairs(differences, _OUTLET_DAY, tolerance).selectExpr(
        "statement_date",
        "positive.name AS underbilled_reference",
        "negative.name AS overbilled_reference",
        "outlet_code",
        "positive.amount",
        "abs(positive.amount + negative.amount) AS residual",
    )
