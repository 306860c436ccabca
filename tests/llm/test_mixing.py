import random

import numpy as np
import pytest

from reelwise.llm.domains import fit_domain_classifier
from reelwise.llm.mixing import fit_mixture, resample, build_sampling_plan
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import make_df, collect_sorted

DOMAINS = ["code", "news", "verse"]
LABEL_SCHEMA = "doc_id long, domain string"


def domain_of(doc_id):
    return DOMAINS[min(doc_id % 7, 2)]


def make_corpus():
    """Generate documents where about 10% of words are domain-specific, so some have no signal."""
    rng = random.Random(1)

    def sample_word(doc_id):
        return f"{domain_of(doc_id) if rng.random() < 0.1 else 'any'}{rng.randrange(8)}"

    return [
        (n, " ".join(sample_word(n) for _ in range(rng.randint(5, 80))))
        for n in range(3_000)
    ]


@pytest.fixture(scope="module")
def classifier(session):
    labels = [(n, domain_of(n)) for n in range(1_500)]
    labels += [
        labels[0],
        (None, "code"),
        (5, None),
        (6, "other"),
        (99_999, "absent"),
        (-1, "code"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(session, make_corpus() + make_edge_case_documents())
    )
    return fit_domain_classifier(
        docs, make_df(session, labels, LABEL_SCHEMA), [*DOMAINS, "absent"], 200
    )


def collect_mixing_plan(docs, mixture):
    rows = build_sampling_plan(docs, mixture).collect()
    return [np.array([row[column] for row in rows]) for column in rows[0].asDict()]


def test_expected_and_sampled_token_shares_match_targets(spark, classifier):
    docs = make_documents_df(spark, make_corpus())
    mixture = fit_mixture(
        docs, classifier, {"code": 5, "news": 4, "verse": 1, "absent": 9}, 0.5
    )
    ids, tokens, posteriors, rates, copies = collect_mixing_plan(docs, mixture)
    is_correct = [
        DOMAINS[predicted] == domain_of(n)
        for n, predicted in zip(ids, posteriors.argmax(axis=1))
    ]
    assert np.mean(np.array(is_correct)[ids >= 1_500]) > 0.9
    assert rates.min() >= 0 and rates.max() <= 4
    target_shares = np.array([0.25, 0.2, 0.05])
    assert rates * tokens @ posteriors / tokens.sum() == pytest.approx(
        target_shares, abs=2e-4
    )
    assert copies * tokens @ posteriors / tokens.sum() == pytest.approx(
        target_shares, abs=0.02
    )
    assert list(mixture.expected.values()) == pytest.approx(rates * tokens @ posteriors)


def test_infeasible_targets_yield_constrained_optimum(spark, classifier):
    docs = make_documents_df(spark, make_corpus())
    mixture = fit_mixture(
        docs, classifier, {"code": 0.7, "news": 0.3}, budget=0.6, max_rate=2
    )
    _, tokens, posteriors, rates, _ = collect_mixing_plan(docs, mixture)
    target_tokens = 0.6 * tokens.sum() * np.array([0.7, 0.3, 0])
    metric = np.linalg.inv((posteriors.T * tokens) @ posteriors)

    def residual(sampling_rates):
        return sampling_rates * tokens @ posteriors - target_tokens

    optimal_rates = np.ones(len(rates))
    for _ in range(5_000):
        optimal_rates = np.clip(
            optimal_rates - posteriors @ metric @ residual(optimal_rates), 0, 2
        )
    assert (rates.min(), rates.max()) == (0, 2)
    assert residual(rates) @ metric @ residual(rates) < 1.01 * residual(
        optimal_rates
    ) @ metric @ residual(optimal_rates)
    assert mixture.expected["code"] < 0.9 * mixture.wanted["code"]


def test_edge_case_rows_are_resampled_according_to_plan(spark, classifier):
    docs = with_conflicting_columns(
        make_documents_df(spark, make_corpus()[:200] + make_edge_case_documents())
    )
    mixture = fit_mixture(docs, classifier, dict.fromkeys(DOMAINS, 1), max_steps=2)
    plan = build_sampling_plan(docs, mixture).collect()
    resampled_df = resample(docs, mixture)
    assert len(plan) == docs.count() and resampled_df.columns == docs.columns
    assert {row.rate for row in plan if row.doc_id in (-1, -2, -3)} == {0}
    assert len({row.copies for row in plan if row.doc_id == -5}) == 1
    expected_ids = [row.doc_id for row in plan for _ in range(row.copies)]
    assert [row.doc_id for row in resampled_df.collect()] == expected_ids


def test_non_empty_documents_are_sampled_once_without_labels(spark):
    docs = make_documents_df(spark, [(1, "some words"), (2, None)])
    untrained_classifier = fit_domain_classifier(
        docs, make_df(spark, [], LABEL_SCHEMA), DOMAINS
    )
    assert collect_sorted(
        resample(docs, fit_mixture(docs, untrained_classifier, {"code": 1}))
    ) == [(1, "some words")]


@pytest.mark.parametrize("rows", [[], [(1, "")]])
def test_sample_is_empty_when_corpus_has_no_tokens(spark, classifier, rows):
    docs = make_documents_df(spark, rows)
    assert resample(docs, fit_mixture(docs, classifier, {"code": 1})).isEmpty()
