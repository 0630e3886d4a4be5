"""Record linkage between partner bills and transactions, without matching on the bill number.

A *blocking key* is a set of fields that a bill should share with its transaction. Transactions are
aggregated by each key, so a bill joins to at most one row per key, however many transactions match.
That row holds one candidate and whether it is unique. Older bills, labeled by their bill numbers,
train a scorecard that estimates a candidate's match probability from the keys that selected it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when, xxhash64

from crossfoot.functions.text import is_usable_id, strip_leading_zeros
from crossfoot.operators.scorecard import fit_scorecard
from crossfoot.operators.skew import join_lookup
from crossfoot.plans.feeds.normalize import FIRST_DELIVERY, normalize_feed
from crossfoot.plans.models.holdout import HOLDOUT_DAYS, with_days_ago
from crossfoot.sources.feeds import Feeds
from crossfoot.workspace import materialize

# Maps each field shared by bills and transactions to a predicate that checks it is populated.
FIELDS = {
    "reference": "reference <> ''",
    "outlet_code": "outlet_code <> ''",
    "amount": "amount IS NOT NULL",
    "card_tail": "card_tail <> ''",
    "item_date": "item_date IS NOT NULL",
}
# Every field is omitted from at least one key, so any single wrong or missing field is tolerated.
BLOCKING_KEYS = (
    ("reference", "amount", "card_tail"),
    ("reference", "outlet_code", "card_tail"),
    ("reference", "outlet_code", "amount"),
    ("reference", "outlet_code", "amount", "item_date"),
    ("outlet_code", "amount", "card_tail"),
)
MIN_CONFIDENCE = 0.2


def link_bills(feeds: Feeds, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Return the most likely transaction for each bill first delivered in the last two weeks."""
    # Bills with identical FIELDS values share a profile. Profiles and ids are hashed to keep the
    # rows in large shuffles small and to allow hash aggregation.
    bills = with_days_ago(
        materialize(
            normalize_feed(feeds, "partner", "item_id", "outlet_code", "card_tail")
            .filter(FIRST_DELIVERY)
            .select(
                "statement_date", "item_id", *FIELDS, xxhash64(*FIELDS).alias("profile")
            )
        )
    )
    transactions = (
        normalize_feed(feeds, "loyalty", "item_id", "outlet_code", "card_no")
        .filter(is_usable_id("item_id"))
        .select(
            "*", expr("right(card_no, 4) AS card_tail"), _id_hash().alias("candidate")
        )
    )
    id_lookup = transactions.groupBy("candidate").agg(
        F.min("item_id").alias("transaction_id")
    )
    best_candidates = materialize(_select_best_candidates(bills, transactions))
    links = join_lookup(
        best_candidates.filter(f"confidence >= {min_confidence}"),
        id_lookup,
        ["candidate"],
        "inner",
    )
    return join_lookup(
        bills.filter(f"days_ago < {HOLDOUT_DAYS}"), links, ["profile"]
    ).selectExpr(
        "statement_date",
        "item_id AS bill_number",
        "reference",
        "amount",
        "transaction_id",
        "confidence",
    )


def _id_hash() -> Column:
    """Hash ``item_id`` without its leading zeros, which the partner sometimes drops."""
    return xxhash64(strip_leading_zeros("item_id"))


def _select_best_candidates(bills: DataFrame, transactions: DataFrame) -> DataFrame:
    """Train on older bills and return the best candidate and confidence per holdout profile."""
    is_holdout = col("days_ago") < HOLDOUT_DAYS
    # Mask the bill number of holdout bills to prevent label leakage.
    bills = bills.filter(is_holdout | is_usable_id("item_id")).select(
        "profile", *FIELDS, when(~is_holdout, _id_hash()).alias("truth")
    )
    # A key value has strength 2 if it matches exactly one transaction and 1 if it matches several.
    blocking_index = (
        _explode_blocking_keys(transactions)
        .groupBy("value")
        .agg(
            F.min("candidate").alias("candidate"),
            expr("IF(min(candidate) = max(candidate), 2, 1) AS strength"),
        )
    )
    strength_exprs = {
        f"clue_{n}": f"max(IF(clue = {n}, strength, 0))"
        for n in range(len(BLOCKING_KEYS))
    }
    candidates = materialize(
        join_lookup(_explode_blocking_keys(bills), blocking_index, ["value"], "inner")
        .groupBy("profile", "truth", "candidate", expr("card_tail = '' AS no_card"))
        .agg(*(expr(sql).alias(name) for name, sql in strength_exprs.items()))
    )
    features = {name: name for name in strength_exprs}
    features["mix"] = f"concat(no_card, {', '.join(strength_exprs)})"
    score = fit_scorecard(
        candidates.filter("truth IS NOT NULL"), features, "candidate = truth"
    )
    return (
        score(candidates.filter("truth IS NULL"))
        .groupBy("profile")
        .agg(expr("max(struct(probability AS confidence, candidate)) AS best"))
        .select("profile", "best.*")
    )


def _explode_blocking_keys(df: DataFrame) -> DataFrame:
    """Emit a row per fully populated blocking key: its index as ``clue``, its hash as ``value``."""

    def build_hash_sql(key_index: int, fields: tuple[str, ...]) -> str:
        is_populated = " AND ".join(FIELDS[field] for field in fields)
        return f"IF({is_populated}, xxhash64({key_index}, {', '.join(fields)}), NULL)"

    hashes_sql = ", ".join(
        build_hash_sql(*indexed_key) for indexed_key in enumerate(BLOCKING_KEYS)
    )
    exploded = df.selectExpr("*", f"posexplode(array({hashes_sql})) AS (clue, value)")
    return exploded.filter("value IS NOT NULL")
