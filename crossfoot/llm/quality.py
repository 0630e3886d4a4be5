"""Document quality classifier trained on pairwise preferences with the Bradley-Terry model.

A document's *strength* is a weighted sum of its features, and the probability that one document is
preferred to another is the sigmoid of their difference in strength. Preferences give a ranking but
no decision boundary, so the threshold is set at a quantile of the corpus's strengths.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count, count_if, expr, xxhash64

from crossfoot.llm.support.arrays import (
    lists_to_matrix,
    counts_to_offsets,
    map_text_batches,
    matrix_to_lists,
)
from crossfoot.llm.support.rows import unique_column_name
from crossfoot.llm.text_features import extract_text_features
from crossfoot.operators.skew import find_heavy_keys, join_lookup
from crossfoot.workspace import stage_and_release_shuffle

# Both extremes of a feature can signal low quality, so features get a piecewise linear encoding.
_KNOTS = (0.0, 0.01, 0.04, 0.15, 0.5, 0.85, 0.96, 0.99, 1.0)
# Bin width and clipping bound of the histogram used to estimate strength quantiles.
_BIN, _BOUND = 1 / 64, 256
_PAIR_BATCH_SIZE = 4096


@dataclass(frozen=True)
class QualityModel:
    """A piecewise linear model, its decision threshold and the fraction of the corpus below it."""

    knots: np.ndarray
    weights: np.ndarray
    threshold: float = 0.0
    quantile: float = 0.0

    def ramps(self, features: np.ndarray) -> np.ndarray:
        """Encode each feature as its relative position in each knot interval, clipped to [0, 1]."""
        widths = np.maximum(np.diff(self.knots), 1e-3)
        encoded = np.clip((features[:, :, None] - self.knots[:, :-1]) / widths, 0, 1)
        return encoded.reshape(len(features), widths.size)

    def strengths(self, features: np.ndarray) -> np.ndarray:
        """Return the Bradley-Terry strength of each row of features."""
        return (self.ramps(features) * self.weights).sum(axis=1)

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that a text outranks one at the threshold; 0.5 or more is good."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(self.strengths(extract_text_features(texts)) - self.threshold)
            )

        return map_text_batches(score_batch, "double", text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    quantile: float | None = None,
    max_examples: int = 20_000,
    pairs_per_example: int = 4,
    ridge: float = 1e-4,
) -> QualityModel:
    """Fit a model on ``labels``, which has ``doc_id`` and ``quality`` (1 for good, 0 for bad).

    Good documents are paired with bad ones, using at most ``max_examples`` per class. The threshold
    is set at the given ``quantile`` of the strengths of all ``docs``, or by default at the quantile
    that best separates the labelled documents. Features come from the text only.

    Null ids, null labels and ids with conflicting labels are ignored. If either class has no
    examples, every text scores 0.5 and is classified as good.
    """
    resolved_labels_df = (
        labels.filter("doc_id IS NOT NULL AND quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("IF(min(quality) = max(quality), max(quality) = 1, NULL) AS good"))
    )
    features_df = join_lookup(_extract_features(docs), resolved_labels_df, ["doc_id"])
    positives, negatives = (
        features_df.filter(condition)
        .orderBy(xxhash64("doc_id"), "features")
        .limit(max_examples)
        .select("features")
        .toArrow()["features"]
        for condition in ("good", "NOT good")
    )
    if not (len(positives) and len(negatives)):
        return _build_neutral_model()

    rng = np.random.default_rng(0)
    num_pairs = pairs_per_example * max(len(positives), len(negatives))
    winners, losers = (
        rng.permutation(num_pairs) % len(examples)
        for examples in (positives, negatives)
    )
    return _calibrate_threshold(
        _fit_ranking_model(positives, negatives, winners, losers, ridge),
        features_df,
        quantile,
    )


def fit_preference_model(
    docs: DataFrame,
    preferences: DataFrame,
    quantile: float,
    max_pairs: int = 20_000,
    ridge: float = 1e-4,
) -> QualityModel:
    """Fit a model on ``preferences``, where each row ranks ``winner_id`` above ``loser_id``.

    At most ``max_pairs`` pairs are sampled by hash. The threshold is set at the given ``quantile``
    of the strengths of all ``docs``.

    Self-pairs and pairs with a null or unknown id are ignored. Pairs are deduplicated, and opposite
    pairs offset each other. If several texts share an id, one is chosen deterministically. If there
    are no valid pairs, every text scores 0.5 and is classified as good.
    """
    features_df = _extract_features(docs)
    lookup_df = stage_and_release_shuffle(
        features_df.groupBy("doc_id").agg(F.min("features").alias("features"))
    )
    id_cols = ["winner_id", "loser_id"]
    pairs_df = pair_ids_df = stage_and_release_shuffle(
        preferences.select(*id_cols).filter("winner_id <> loser_id").distinct()
    )
    for key, side in zip(id_cols, ("winner", "loser"), strict=True):
        pairs_df = join_lookup(
            pairs_df,
            lookup_df.toDF(key, side),
            [key],
            "inner",
            find_heavy_keys(pair_ids_df, [key]),
        )
    sample = pairs_df.orderBy(xxhash64(*id_cols), *id_cols).limit(max_pairs).toArrow()
    if not len(sample):
        return _build_neutral_model()

    pair_idx = np.arange(len(sample))
    model = _fit_ranking_model(
        sample["winner"], sample["loser"], pair_idx, pair_idx, ridge
    )
    return _calibrate_threshold(
        model, features_df.withColumn("good", expr("boolean(NULL)")), quantile
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` from 0 to 1, and ``predicted``, which is 1 if the score is at least 0.5.

    The full text is scored, with null treated as empty. Identical texts get identical scores.
    """
    scored_df = docs.withColumn("score", model.score())
    return scored_df.withColumn("predicted", expr("int(score >= 0.5)"))


def filter_by_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return the documents that score at least 0.5, with their columns unchanged."""
    score_col = unique_column_name(docs, "score")
    return (
        docs.withColumn(score_col, model.score())
        .filter(col(score_col) >= 0.5)
        .drop(score_col)
    )


def fit_preferences(
    features: np.ndarray, winners: np.ndarray, losers: np.ndarray, ridge: float
) -> np.ndarray:
    """Minimize the mean pairwise logistic loss plus a ridge penalty using Newton's method."""
    weights = np.zeros(features.shape[1])
    for _ in range(50):
        gradient = ridge * weights
        hessian = ridge * np.eye(len(weights))
        for start in range(0, len(winners), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            differences = features[winners[batch]] - features[losers[batch]]
            error_prob = _sigmoid(-(differences @ weights))
            gradient -= error_prob @ differences / len(winners)
            differences *= np.sqrt(error_prob * (1 - error_prob) / len(winners))[
                :, None
            ]
            hessian += differences.T @ differences
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if gradient @ step < 1e-7:
            break
    return weights


def _extract_features(docs: DataFrame) -> DataFrame:
    features = map_text_batches(_compute_feature_lists, "array<double>", "text")
    return stage_and_release_shuffle(docs.select("doc_id", features.alias("features")))


def _fit_ranking_model(
    winner_features: pa.ChunkedArray,
    loser_features: pa.ChunkedArray,
    winners: np.ndarray,
    losers: np.ndarray,
    ridge: float,
) -> QualityModel:
    """Fit an uncalibrated model. ``winners`` and ``losers`` index their own feature arrays."""
    examples = np.concatenate(
        [lists_to_matrix(winner_features), lists_to_matrix(loser_features)]
    )
    model = _init_model(examples)
    weights = fit_preferences(
        model.ramps(examples), winners, len(winner_features) + losers, ridge
    )
    return replace(model, weights=weights)


def _build_neutral_model() -> QualityModel:
    return _init_model(extract_text_features(pa.array([""])))


def _init_model(examples: np.ndarray) -> QualityModel:
    knots = np.quantile(examples, _KNOTS, axis=0).T
    return QualityModel(knots, np.zeros(np.diff(knots).size))


def _calibrate_threshold(
    model: QualityModel, features_df: DataFrame, quantile: float | None
) -> QualityModel:
    """Build a strength histogram and set the threshold midway between bins at the quantile."""

    def bin_strengths(features: pa.Array) -> pa.Array:
        strengths = np.clip(model.strengths(lists_to_matrix(features)), -_BOUND, _BOUND)
        return pa.array(np.round(strengths / _BIN) * _BIN)

    histogram = (
        features_df.select(
            arrow_udf(bin_strengths, "double")("features").alias("strength"), "good"
        )
        .groupBy("strength")
        .agg(count("*"), count_if("good"), count_if(~col("good")))
        .toArrow()
        .sort_by("strength")
    )
    bins, counts, pos_counts, neg_counts = (
        column.to_numpy() for column in histogram.columns
    )
    cdf = counts_to_offsets(counts) / counts.sum()
    loss = (
        counts_to_offsets(pos_counts - neg_counts)
        if quantile is None
        else np.abs(cdf - quantile)
    )
    best_splits = np.flatnonzero(loss == loss.min())
    split = best_splits[len(best_splits) // 2]
    padded_bins = np.concatenate([[bins[0] - 1], bins, [bins[-1] + 1]])
    return replace(
        model,
        threshold=float(padded_bins[split : split + 2].mean()),
        quantile=float(cdf[split]),
    )


def _compute_feature_lists(texts: pa.Array) -> pa.Array:
    return matrix_to_lists(extract_text_features(texts))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
