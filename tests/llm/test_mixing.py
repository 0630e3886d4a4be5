import random

import pytest

from crossfoot.errors import RefusalError
from crossfoot.llm.mixing import fit_mixture, compute_temperature_weights
from tests.llm import samples

WEIGHTS = {"big": 2, "small": 1, "tiny": 1}


@pytest.fixture(scope="module")
def corpus(spark):
    """Return short texts with overlapping domain vocabularies, so many posteriors are uncertain."""
    rng = random.Random(0)
    domains = rng.choices(list(WEIGHTS), [6, 3, 1], k=1_500)
    vocab_by_domain = {
        domain: [f"{domain}{i}" for i in range(9)] + list("abcdefghijklmnop")
        for domain in WEIGHTS
    }
    texts = [
        " ".join(rng.choices(vocab_by_domain[domain], k=rng.randint(1, 12)))
        for domain in domains
    ]
    sources = rng.choices(["hot", "cold", None], [6, 3, 1], k=1_500)
    return samples.create_documents_df(
        spark, list(enumerate(texts)), domain=domains, source=sources
    )


def test_expected_token_totals_match_targets(corpus):
    mixture = fit_mixture(
        corpus, corpus, WEIGHTS, {"hot": 1, "cold": 1}, budget=0.8, max_rate=9
    )
    rows = mixture.rows.collect()
    assert all(
        row.n_tokens == len(row.text.split()) and 0 <= row.rate <= 9 for row in rows
    )
    assert sum(max(row.posteriors.values()) < 0.6 for row in rows) > 50
    assert sum(row.posteriors[row.domain] > 0.5 for row in rows) > 0.8 * len(rows)

    token_budget = 0.8 * sum(row.n_tokens for row in rows)
    for domain, weight in WEIGHTS.items():
        expected_tokens = sum(
            row.rate * row.n_tokens * row.posteriors[domain] for row in rows
        )
        assert expected_tokens == pytest.approx(token_budget * weight / 4, rel=0.01)
        assert (
            "domain",
            domain,
            pytest.approx(token_budget * weight / 4),
            pytest.approx(expected_tokens),
        ) in (mixture.totals)
    for source, fraction in (("hot", 0.5), ("cold", 0.5), (None, 0)):
        expected_tokens = sum(
            row.rate * row.n_tokens for row in rows if row.source == source
        )
        assert expected_tokens == pytest.approx(
            token_budget * fraction, abs=0.01 * token_budget
        )

    assert all(abs(row.copies - row.rate) < 1 for row in rows)
    assert sum(row.copies * row.n_tokens for row in rows) == pytest.approx(
        token_budget, rel=0.05
    )
    expected_sample = [row[:4] for row in rows for _ in range(row.copies)]
    samples.assert_same_rows(mixture.drawn.collect(), expected_sample)


def test_unreachable_target_samples_at_max_rate(corpus):
    rows = fit_mixture(
        corpus, corpus, WEIGHTS, max_rate=1, max_labelled=100
    ).rows.collect()
    assert {row.rate for row in rows if row.posteriors["tiny"] > 0.99} == {1}


def test_handles_edge_case_rows(spark):
    rows = samples.generate_edge_case_documents()
    docs_df = samples.create_documents_df(
        spark, rows, domain=(["a", "b", None] * len(rows))[: len(rows)]
    )
    weights = {"a": 1, "b": 1, "never seen": 0}
    result = fit_mixture(
        samples.with_conflicting_columns(docs_df), docs_df, weights
    ).rows.collect()
    expected = [
        (doc_id, text, len((text or "").encode().split())) for doc_id, text in rows
    ]
    samples.assert_same_rows(
        [(row.doc_id, row.text, row.n_tokens) for row in result], expected
    )
    samples.assert_extra_columns_preserved(result)
    assert all(sum(row.posteriors.values()) == pytest.approx(1) for row in result)
    assert len({(row.doc_id, row.text, row.copies) for row in result}) == len(set(rows))


def test_handles_empty_inputs_and_rejects_negative_weights(corpus):
    assert fit_mixture(corpus.limit(0), corpus.limit(0), WEIGHTS).rows.collect() == []
    assert {
        row.rate for row in fit_mixture(corpus, corpus, {}, budget=0.3).rows.collect()
    } == {0.3}
    with pytest.raises(RefusalError):
        fit_mixture(corpus, corpus, {"big": -1})


def test_temperature_weights_exclude_nulls(spark):
    docs_df = samples.create_documents_df(spark, [(1, "")] * 6, source=[*"aaaab", None])
    assert compute_temperature_weights(docs_df, "source") == {"a": 2, "b": 1}
