import random

import numpy as np
import pyarrow as pa
import pytest

from crossfoot.llm.quality import (
    fit_preference_model,
    fit_preferences,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from crossfoot.llm.text_features import extract_text_features
from tests.llm import samples


def generate_graded_text(rng, is_high_quality):
    """Generate synthetic prose, corrupted in one of three ways unless ``is_high_quality``."""
    words = samples.generate_text(rng, rng.randint(30, 200)).split()
    corrupted_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:4] * 20)),
    ]
    return " ".join(words) + "." if is_high_quality else rng.choice(corrupted_texts)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(0)
    return samples.create_documents_df(
        spark,
        [(doc_id, generate_graded_text(rng, doc_id % 5)) for doc_id in range(600)],
    )


def create_grades_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def known(spark):
    edge_case_labels = [(None, 0), (1, None), (2, 1), (3, 0), (9_999, 0)]
    return create_grades_df(
        spark,
        [(doc_id, int(doc_id % 5 > 0)) for doc_id in range(300)] + edge_case_labels,
    )


@pytest.fixture(scope="module")
def model(corpus, known):
    return fit_quality_model(
        samples.with_conflicting_columns(corpus), known, max_examples=100
    )


def test_quality_model_classifies_held_out_documents(corpus, model):
    accepted_ids = {
        row.doc_id
        for row in filter_by_quality(corpus, model).filter("doc_id >= 300").collect()
    }
    assert len(accepted_ids ^ {doc_id for doc_id in range(300, 600) if doc_id % 5}) <= 3
    assert model.quantile == pytest.approx(0.2, abs=0.01)


def test_explicit_quantile_sets_rejection_rate(corpus, known):
    model = fit_quality_model(corpus, known, quantile=0.6)
    assert filter_by_quality(corpus, model).count() == pytest.approx(240, abs=10)


INVALID_PAIRS = [(None, 5), (1, None), (5, 5), (9_999, 1), (5, 9_999)]


def create_preferences_df(spark, rows):
    return samples.with_conflicting_columns(
        spark.createDataFrame(rows, "winner_id long, loser_id long")
    )


def test_preference_model_classifies_held_out_documents(spark, corpus):
    correct_pairs = [(doc_id, doc_id * 35 % 300) for doc_id in range(300) if doc_id % 5]
    preferences_df = create_preferences_df(
        spark, correct_pairs + INVALID_PAIRS + [(35, 1)] * 500
    )
    model = fit_preference_model(
        samples.with_conflicting_columns(corpus),
        preferences_df,
        quantile=0.2,
        max_pairs=200,
    )
    accepted_ids = {
        row.doc_id
        for row in filter_by_quality(corpus, model).filter("doc_id >= 300").collect()
    }
    assert len(accepted_ids ^ {doc_id for doc_id in range(300, 600) if doc_id % 5}) <= 3


def test_keeps_all_documents_when_no_pairs_are_valid(spark, corpus):
    for docs_df, pairs in (
        (corpus, INVALID_PAIRS),
        (samples.create_documents_df(spark, []), [(1, 5)]),
    ):
        model = fit_preference_model(
            docs_df, create_preferences_df(spark, pairs), quantile=0.5
        )
        assert filter_by_quality(corpus, model).count() == 600


def test_scores_edge_case_rows(spark, model):
    rows = samples.generate_edge_case_documents()
    result = score_quality(
        samples.with_conflicting_columns(samples.create_documents_df(spark, rows)),
        model,
    ).collect()
    samples.assert_same_rows([(row.doc_id, row.text) for row in result], rows)
    samples.assert_extra_columns_preserved(result)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert len({(row.text or "", row.score) for row in result}) == len(
        {text or "" for _, text in rows}
    )


def test_keeps_all_documents_when_labels_yield_no_preferences(spark, corpus, known):
    for docs_df, labels_df in (
        (corpus, create_grades_df(spark, [(1, 1)])),
        (samples.create_documents_df(spark, []), known),
    ):
        scores_df = score_quality(corpus, fit_quality_model(docs_df, labels_df))
        assert {(row.score, row.predicted) for row in scores_df.collect()} == {(0.5, 1)}


def test_features_are_independent_of_batching():
    texts = pa.array([text for _, text in samples.generate_edge_case_documents()])
    unbatched_features = np.concatenate(
        [extract_text_features(texts[i : i + 1]) for i in range(len(texts))]
    )
    assert np.allclose(extract_text_features(texts), unbatched_features)


def test_recovers_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    features = rng.standard_normal((500, 3))
    true_weights = np.array([1.5, -0.5, 0.0])
    a, b = rng.integers(500, size=(2, 30_000))
    a_wins = rng.random(30_000) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    fitted_weights = fit_preferences(
        features, np.where(a_wins, a, b), np.where(a_wins, b, a), ridge=1e-6
    )
    assert fitted_weights == pytest.approx(true_weights, abs=0.06)
