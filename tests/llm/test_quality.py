"""Tests for the text quality classifier. All noisy text is synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest

from cardwatch.llm import attention, passages
from cardwatch.llm.quality import fit_quality
from tests.llm.support import documents, make_edge_case_rows, generate_text
from tests.support.tables import make_df

NOISE_TRANSFORMS = [
    lambda word: f"{word}### $$$",
    lambda word: f"{word.upper()}!!",
    lambda _: "buy",
]


def text_of(number):
    """Generate clean text for an odd number, or text with one noisy span for an even number."""
    rng = Random(number)
    words = generate_text(number, rng.choice([250, 600, 1500])).split()
    if number % 2 == 0:
        start = rng.randrange(len(words) - 240)
        words[start : start + 240] = map(
            rng.choice(NOISE_TRANSFORMS), words[start : start + 240]
        )
    return " ".join(words)


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id LONG, label INT", rows)


def predict_quality(spark, model, texts):
    predictions_df = documents(spark, enumerate(texts)).select(
        "doc_id", model.assess("text")
    )
    return [prediction for _, prediction in sorted(predictions_df.collect())]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*((n, text_of(n)) for n in range(300)), *make_edge_case_rows()]
    )
    edge_case_labels = [
        (None, 1),
        (900, 0),
        (901, None),
        (902, 7),
        (905, 1),
        (905, 0),
        (906, 1),
    ]
    return fit_quality(
        docs_df,
        make_labels_df(spark, [*((n, n % 2) for n in range(300)), *edge_case_labels]),
    )


def test_classifies_unseen_texts_by_single_noisy_span(spark, model):
    predictions = predict_quality(spark, model, map(text_of, range(1000, 1100)))
    assert [prediction.score >= 0.5 for prediction in predictions] == [False, True] * 50


def test_attention_focuses_on_noise_at_end_of_long_text(spark, model):
    noise = " ".join(map(NOISE_TRANSFORMS[0], generate_text(1, 300).split()))
    (prediction,) = predict_quality(spark, model, [f"{generate_text(0, 5000)} {noise}"])
    assert sum(prediction.attention) == pytest.approx(1)
    assert sum(prediction.attention[-9:]) > 0.8 and prediction.score < 0.3


def test_edge_case_texts_get_valid_probabilities(spark, model):
    predictions = predict_quality(
        spark, model, (text for _, text in make_edge_case_rows())
    )
    assert (
        all(0 <= prediction.score <= 1 for prediction in predictions)
        and predictions[0] == predictions[1]
    )


def test_empty_training_sample_gives_neutral_score(spark):
    model = fit_quality(
        documents(spark, [(1, "a")]), make_labels_df(spark, [(1, 1)]), sample_bytes=0
    )
    assert predict_quality(spark, model, ["a"])[0].score == 0.5


def test_features_are_independent_of_batching():
    def extract_features(texts):
        return np.concatenate(list(passages.encode_passages(pa.array(texts))[1]))

    texts = [text or "" for _, text in make_edge_case_rows()]
    assert np.array_equal(
        extract_features(texts),
        np.concatenate([extract_features([text]) for text in texts]),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    shapes = {
        name: value.shape for name, value in attention.init_weights(5, rng).items()
    }
    weights = {name: rng.normal(0, 0.3, shape) for name, shape in shapes.items()}
    inputs = rng.normal(size=(9, 5))
    bag_offsets = np.array([0, 1, 4, 9])
    labels = np.array([1, 0, 1])

    def compute_loss(overrides):
        network = attention.GatedAttention(weights | overrides, np.zeros(5), np.ones(5))
        return -np.log(
            np.abs(1 - labels - network.judge([inputs], bag_offsets)[0])
        ).mean()

    for name, gradient in attention.loss_gradient(
        weights, inputs, bag_offsets, labels
    ).items():
        step = rng.normal(0, 1e-6, shapes[name])
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-5)
