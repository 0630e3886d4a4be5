"""Resample a corpus to target mixture weights using soft domain membership.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior for every
domain. A document with ``t`` tokens, sampled at rate ``r``, is expected to contribute ``r * t * p``
tokens to a domain with posterior ``p``. Sampling rates are fitted to the target totals by least
squares, using projected gradient descent to keep them in the allowed range. Sources are balanced
in the same fit, as domains with hard membership.

Everything here is a DataFrame expression; no Python runs on the executors.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    map_from_arrays,
    pmod,
    posexplode_outer,
    split,
    struct,
    when,
    xxhash64,
)

from crossfoot.errors import RefusalError
from crossfoot.llm.support.rows import attach_lookup, unpack_row
from crossfoot.operators.skew import find_heavy_keys
from crossfoot.workspace import stage_and_release_shuffle

# Number of feature hashing buckets. The classifier has one row per bucket and is broadcast.
WORD_BUCKETS = 1 << 16
MAX_DOMAINS = 64
MAX_SOURCES = 1_000
# Gradient steps accumulate in one expression, so the rates are materialized at this interval.
_STEPS_PER_STAGE = 12


class Mixture(NamedTuple):
    """A fitted mixture.

    ``rows`` holds the documents with their sampling rates. ``drawn`` holds each document,
    unchanged, once per sampled copy. ``totals`` holds ``facet, name, target, expected`` for each
    weight, with the last two in tokens.
    """

    rows: DataFrame
    drawn: DataFrame
    totals: list[tuple[str, str, float, float]]


def fit_mixture(
    docs: DataFrame,
    labelled: DataFrame,
    domain_weights: Mapping[str, float],
    source_weights: Mapping[str, float] | None = None,
    budget: float = 1.0,
    max_rate: float = 4.0,
    max_labelled: int = 5_000,
    tolerance: float = 0.002,
    max_steps: int = 100,
    seed: int = 0,
) -> Mixture:
    """Fit sampling rates, adding ``n_tokens``, domain ``posteriors``, ``rate`` and ``copies``.

    ``labelled`` has ``text`` and ``domain``; about ``max_labelled`` rows per domain are used.
    Tokens are words. The target size is ``budget`` times the corpus's token count, allocated by
    each set of weights. A source without a weight, including null, has a target of zero. Fitting
    stops when a step changes no domain's or source's mean rate by more than ``tolerance``. Targets
    that are infeasible with rates from 0 to ``max_rate`` are approximated as closely as possible;
    ``totals`` shows the difference.

    A text with no words, or only out-of-vocabulary words, gets uniform posteriors. Duplicate rows
    are each counted and get the same number of copies, as sampling depends on id, text and
    ``seed``. Without any weights, every rate equals the budget. Empty input gives empty output.
    """
    domains = list(domain_weights)
    sources = list(source_weights or {})
    if len(domains) > MAX_DOMAINS or len(sources) > MAX_SOURCES:
        raise RefusalError(
            f"at most {MAX_DOMAINS} domains and {MAX_SOURCES} sources can be mixed"
        )
    source_index = array_position(lit(sources), col("source")) if sources else lit(0)
    join_key = struct(
        xxhash64("doc_id").alias("id"),
        xxhash64("text").alias("text"),
        coalesce(source_index, lit(0)).cast("int").alias("source"),
    )
    keyed_docs = docs.select(join_key.alias("key"), "text")
    scored_docs = stage_and_release_shuffle(
        _compute_posteriors(
            keyed_docs, _fit_word_model(labelled, domains, max_labelled), domains
        )
    )

    optimizer = _RateOptimizer(
        scored_docs,
        _normalize_weights(domain_weights.values()),
        _normalize_weights((source_weights or {}).values()),
    )
    optimizer.solve(budget, max_rate, tolerance, max_steps)
    names = [("domain", name) for name in domains] + [
        ("source", name) for name in sources
    ]
    totals = [
        (*name, *pair)
        for name, *pair in zip(
            names, optimizer.targets, optimizer.expected, strict=False
        )
    ]

    duplicate_keys = scored_docs.filter("rows > 1").select(
        "key", expr("explode(sequence(1, rows))")
    )
    posteriors = map_from_arrays(lit(domains).cast("array<string>"), "posteriors")
    uniform_draw = pmod(xxhash64("key", lit(seed)), 1 << 30) / (1 << 30)
    docs_with_rates = attach_lookup(
        docs, join_key, optimizer.rates(), find_heavy_keys(duplicate_keys, ["key"])
    ).withColumns(
        {
            "posteriors": posteriors,
            "copies": floor(col("rate") + uniform_draw).cast("int"),
        }
    )
    rows = unpack_row(
        docs_with_rates,
        {name: name for name in ("n_tokens", "posteriors", "rate", "copies")},
    )
    sampled_docs = unpack_row(
        docs_with_rates.select("row", explode(array_repeat(lit(0), "copies"))), {}
    )
    return Mixture(rows, sampled_docs, totals)


def compute_temperature_weights(
    docs: DataFrame, column: str, power: float = 0.5
) -> dict[str, float]:
    """Weight each non-null value by its row count raised to ``power``, to upsample rare values."""
    counts = (
        docs.select(column)
        .dropna()
        .groupBy(column)
        .count()
        .limit(MAX_SOURCES + 1)
        .collect()
    )
    if len(counts) > MAX_SOURCES:
        raise RefusalError(
            f"{column} has more than {MAX_SOURCES} values; group them first"
        )
    return {name: row_count**power for name, row_count in sorted(counts)}


def _normalize_weights(weights: Iterable[float]) -> list[float]:
    weights = list(weights)
    if weights and not (min(weights) >= 0 and 0 < sum(weights) < math.inf):
        raise RefusalError("weights must be finite, not negative and not all zero")
    return [weight / sum(weights) for weight in weights]


def _split_words() -> Column:
    """Split ``text`` into words. Leading or trailing whitespace produces an empty string."""
    return split(coalesce("text", lit("")), r"[ \t-\r]+")


def _bucket() -> Column:
    return when(col("word") != "", pmod(F.hash("word"), WORD_BUCKETS)).alias("bucket")


def _fit_word_model(
    labelled: DataFrame, domains: Sequence[str], max_labelled: int
) -> DataFrame:
    """Return the smoothed log-likelihood of each observed word bucket in every domain."""
    domain_indices = range(len(domains))
    position = array_position(lit(domains).cast("array<string>"), col("domain"))
    training_docs = labelled.select((position - 1).alias("domain"), "text").filter(
        "domain >= 0"
    )
    row_counts = dict(training_docs.groupBy("domain").count().collect())
    sample_fractions = lit(
        [max_labelled / row_counts.get(k, 1) for k in domain_indices] or [0.0]
    )
    is_sampled = pmod(xxhash64("text"), 1 << 30) < sample_fractions[col("domain")] * (
        1 << 30
    )
    counts = stage_and_release_shuffle(
        training_docs.filter(is_sampled)
        .select("domain", explode(_split_words()).alias("word"))
        .filter("word <> ''")
        .groupBy(_bucket())
        .agg(
            count("*").alias("n"),
            *(expr(f"count_if(domain = {k}) AS n{k}") for k in domain_indices),
        )
    )
    vocab_size, *word_totals = counts.agg(
        count("*"), *(F.sum(f"n{k}") for k in domain_indices)
    ).first()
    return counts.select(
        "bucket",
        *(
            (
                log((col(f"n{k}") + 1) / (total + vocab_size)).alias(f"log{k}")
                if total
                else lit(-1e3).alias(f"log{k}")
            )
            for k, total in enumerate(word_totals)
        ),
    )


def _compute_posteriors(
    keyed_docs: DataFrame, model: DataFrame, domains: Sequence[str]
) -> DataFrame:
    """Return the row count (``rows``), ``n_tokens`` and ``posteriors`` of each distinct document."""
    log_columns = [f"log{k}" for k in range(len(domains))]
    log_likelihoods = ", ".join(
        f"coalesce({column}, 0) / rows" for column in log_columns
    )
    return (
        keyed_docs.select("key.*", _split_words().alias("words"))
        .select(
            "id", "text", "source", posexplode_outer("words").alias("place", "word")
        )
        .select("id", "text", "source", "place", _bucket())
        .join(broadcast(model), "bucket", "left")
        .groupBy("id", "text", "source")
        .agg(
            expr("count_if(place = 0) AS rows"),
            count("bucket").alias("tokens"),
            *(F.sum(column).alias(column) for column in log_columns),
        )
        .withColumn("odds", expr(f"CAST(array({log_likelihoods}) AS array<double>)"))
        .withColumn("odds", expr("transform(odds, it -> exp(it - array_max(odds)))"))
        .selectExpr(
            "struct(id, text, source) AS key",
            "rows",
            "tokens DIV rows AS n_tokens",
            "transform(odds, it -> it / aggregate(odds, 0D, (a, b) -> a + b)) AS posteriors",
        )
    )


class _RateOptimizer:
    """Minimize the sum of ``(expected - target) ** 2 / supply`` by projected gradient descent.

    Each rate is stored in its document's row. A step runs one aggregation, which collects a single
    total per target, and applies one expression, which moves every rate against its gradient.
    Targets are indexed in order: the domains, the listed sources, then all other sources combined.
    """

    def __init__(
        self,
        scored_docs: DataFrame,
        domain_shares: list[float],
        source_shares: list[float],
    ):
        self.members, self.rate = scored_docs, lit(1.0)
        self.domains = len(domain_shares)
        self.sources = len(source_shares)
        self.shares = domain_shares + source_shares + [0.0] * bool(source_shares)
        self.supply = self.expected = self.targets = self._totals()

    def rates(self) -> DataFrame:
        return self.members.withColumn("rate", self.rate)

    def solve(
        self, budget: float, max_rate: float, tolerance: float, max_steps: int
    ) -> None:
        n_facets = bool(self.domains) + bool(self.sources)
        self.targets = [
            share * budget * sum(self.supply) / n_facets for share in self.shares
        ]
        initial_rate = float(min(budget, max_rate))
        self.rate, self.expected = lit(initial_rate), [
            initial_rate * supply for supply in self.supply
        ]
        # The per-token curvature is 1 within a facet and at most the number of facets overall.
        step_size = 2 / (n_facets + 1)
        for step in range(1, max_steps + 1):
            previous_totals = self.expected
            unclipped_rate = self.rate - self._gradient(step_size)
            self.rate = least(greatest(unclipped_rate, lit(0.0)), lit(float(max_rate)))
            if step % _STEPS_PER_STAGE == 0:
                self.members, self.rate = stage_and_release_shuffle(self.rates()), col(
                    "rate"
                )
            self.expected = self._totals()
            progress = zip(previous_totals, self.expected, self.supply, strict=True)
            if all(
                abs(new - old) <= tolerance * supply for old, new, supply in progress
            ):
                break

    def _gradient(self, step_size: float) -> Column:
        totals = zip(self.expected, self.targets, self.supply, strict=True)
        residuals = [
            step_size * (expected - target) / supply if supply >= 1 else 0.0
            for expected, target, supply in totals
        ]
        *source_residuals, unlisted_residual = residuals[self.domains :] or [0.0]
        source_term = lit([unlisted_residual, *source_residuals])[col("key.source")]
        return sum(
            (col("posteriors")[k] * residuals[k] for k in range(self.domains)),
            source_term,
        )

    def _totals(self) -> list[float]:
        domain_aggs = (
            expr(f"sum(tokens * posteriors[{k}])") for k in range(self.domains)
        )
        sums = sorted(
            self.members.withColumn("tokens", self.rate * col("rows") * col("n_tokens"))
            .groupBy("key.source")
            .agg(F.sum("tokens"), *domain_aggs)
            .collect()
        )
        domain_totals = [sum(row[2 + k] for row in sums) for k in range(self.domains)]
        source_totals = {row[0]: row[1] for row in sums}
        source_order = [*range(1, self.sources + 1), 0] if self.sources else []
        return domain_totals + [
            source_totals.get(source, 0.0) for source in source_order
        ]
