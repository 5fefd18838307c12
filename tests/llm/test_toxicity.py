"""Tests for the toxicity classifier. All abusive text is synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm.label_model import LabelModel
from cardwatch.llm.toxicity import THRESHOLD, drop_toxic, fit_label_model, fit_toxicity
from cardwatch.llm.voters import VoterEnsemble
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import collect_multiset, make_df

KNOWN_INSULTS = ["idiot", "Moron!", "“scum”", "PATHETIC"]
# Insults in a synthetic language that no lexicon covers: one stem with many suffixes.
FOREIGN_INSULTS = [f"zörk{a}{b}" for a in "aeiou" for b in "lmnrst"]


def generate_text_with_insults(seed, insults):
    rng = Random(seed)
    words = generate_text(seed, rng.choice([40, 150, 600])).split()
    for _ in range(3 + len(words) // 50):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def generate_labelled_corpus(doc_ids, *vocabularies):
    """Generate (ID, text, label) rows, using each vocabulary to make 10% of the texts toxic."""
    insults_by_bucket = dict(enumerate(vocabularies))
    return [
        (
            (n, generate_text_with_insults(n, insults_by_bucket[n % 10]), 1)
            if n % 10 in insults_by_bucket
            else (n, generate_text(n, n % 500), 0)
        )
        for n in doc_ids
    ]


def score_texts(spark, model, texts):
    scored_df = documents(spark, enumerate(texts)).select("doc_id", model.score("text"))
    return np.array([score for _, score in sorted(scored_df.collect())])


def count_misclassified(spark, model, rows):
    _, texts, labels = zip(*rows)
    return ((score_texts(spark, model, texts) >= THRESHOLD) != labels).sum()


@pytest.fixture(scope="module")
def model(spark):
    rows = generate_labelled_corpus(range(600), KNOWN_INSULTS, FOREIGN_INSULTS)
    edge_case_labels = [(None, 1), (900, None), (901, 7), (905, 0), (905, 0), (5000, 1)]
    labels_df = make_df(
        spark,
        "doc_id LONG, label INT",
        [*(r[::2] for r in rows[:150]), *edge_case_labels],
    )
    return fit_toxicity(
        documents(spark, [*(row[:2] for row in rows), *make_edge_case_rows()]),
        labels_df,
    )


def test_classifies_unseen_texts_including_language_without_lexicon(spark, model):
    assert (
        count_misclassified(
            spark,
            model,
            generate_labelled_corpus(range(1000, 1300), KNOWN_INSULTS, FOREIGN_INSULTS),
        )
        == 0
    )


def test_detects_toxicity_from_voters_inactive_in_training_and_at_end_of_long_text(
    spark, model
):
    toxic_suffix = " ".join(KNOWN_INSULTS * 5)
    texts = [
        "I will hurt you.",
        "Bullshit, you bastard",
        f"{generate_text(0, 20_000)} {toxic_suffix}",
    ]
    assert (score_texts(spark, model, texts) >= THRESHOLD).all()


def test_drop_toxic_preserves_clean_edge_case_rows(spark, model):
    toxic_rows = [
        (doc_id, generate_text_with_insults(0, KNOWN_INSULTS))
        for doc_id in (1, 1, None, 906)
    ]
    clean_df = drop_toxic(
        documents(spark, [*toxic_rows, *make_edge_case_rows()]), model
    )
    assert collect_multiset(clean_df) == collect_multiset(
        documents(spark, make_edge_case_rows())
    )


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    rows = generate_labelled_corpus(range(600), [*KNOWN_INSULTS, "blorg", "blorg"])
    model = fit_toxicity(documents(spark, (row[:2] for row in rows)), sample_docs=400)
    assert (
        count_misclassified(
            spark, model, generate_labelled_corpus(range(1000, 1200), KNOWN_INSULTS)
        )
        == 0
    )
    unlisted_insult_score, clean_score = score_texts(
        spark, model, ["blorg " * 5, "kalo " * 5]
    )
    assert unlisted_insult_score > 2 * clean_score


def test_label_model_estimates_accuracies_without_double_counting_correlated_voters():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.8, 0.6, 0.7, 0.5], [0.02, 0.05, 0.1, 0.2]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack([votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.01)])
    vote_patterns, counts = np.unique(votes.astype(int), axis=0, return_counts=True)
    model = LabelModel.fit(
        vote_patterns, counts, np.full(len(counts), np.nan), np.array([2, 2, 2, 1, 1])
    )

    assert model.prior[1] == pytest.approx(0.2, abs=0.01)
    assert model.accuracies == pytest.approx(
        [true_labels[voter_mask].mean() for voter_mask in votes.T], abs=0.02
    )
    assert model.correlations[3, 4] > 0.9 and abs(model.correlations[0, 1]) < 0.05
    base_posterior, correlated_posterior = model.posterior(
        np.array([[1, 0, 0, 1, 0], [1, 0, 0, 1, 1]])
    )
    assert correlated_posterior == pytest.approx(base_posterior, abs=0.1)


def test_label_model_is_independent_of_vote_pattern_order():
    ensemble = VoterEnsemble.standard()
    rows = generate_labelled_corpus(range(600), [*KNOWN_INSULTS, "blorg", "blorg"])
    vote_patterns, counts = np.unique(
        ensemble.votes(pa.array([row[1] for row in rows])), return_counts=True
    )
    voter_priors = np.array(list(ensemble.leanings.values()))
    votes = vote_patterns[:, None] >> np.arange(len(voter_priors)) & 1
    missing_labels = np.full(len(counts), np.nan)
    permutations = (
        np.random.default_rng(seed).permutation(len(counts)) for seed in range(5)
    )
    first_model, *other_models = (
        LabelModel.fit(votes[order], counts[order], missing_labels, voter_priors)
        for order in permutations
    )
    for other_model in other_models:
        assert other_model.posterior(votes) == pytest.approx(
            first_model.posterior(votes)
        )


def test_distributed_label_model_fit_matches_driver_fit(spark, at_scale):
    rng = np.random.default_rng(0)
    true_labels = rng.random(2000) < 0.3
    vote_patterns = (
        rng.random((2000, 8)) < np.where(true_labels, 0.85, 0.1)[:, None]
    ) @ 2 ** np.arange(8)
    labels = [
        float(label) if index % 3 == 0 else None
        for index, label in enumerate(true_labels)
    ]
    votes_df = make_df(
        spark, "ballot LONG, label DOUBLE", zip(vote_patterns.tolist(), labels)
    )
    driver_model, distributed_model = (
        fit_label_model(votes_df, [1.0] * 8, collect_limit)
        for collect_limit in (10_000, 10)
    )
    assert distributed_model.tables == pytest.approx(driver_model.tables)
    assert distributed_model.prior[1] == pytest.approx(true_labels.mean(), abs=0.02)


@pytest.mark.parametrize("size", [5, 1000, 10**9])
def test_unlabelled_corpus_without_abuse_is_classified_as_clean(size):
    clean_votes = np.array([[0, 0, 1]])
    model = LabelModel.fit(
        clean_votes, np.array([size]), np.array([np.nan]), np.array([2, 2, -2])
    )
    assert model.posterior(clean_votes) < 0.2
