from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from cardwatch.llm import lattice
from cardwatch.llm.jobs import PIECES_FILE, get_tokenizer_path
from cardwatch.llm.lattice import LatticeBuilder, Vocabulary
from cardwatch.llm.likelihood import score_documents
from tests.llm.support import ascii_lower, documents, make_edge_case_rows, generate_text

PIECES = [" ", " k", " ka", "ka", "lo", "kalo", "alo", "a", "x", "xx", "xxx", "é"]
TOY_VOCABULARY = Vocabulary.from_scores(
    {piece.encode(): -1 - n / 3 for n, piece in enumerate(PIECES)}
)
PIECE_PROBABILITIES = dict(zip(TOY_VOCABULARY.pieces, np.exp(TOY_VOCABULARY.scores)))
WORDS = ["kalo", "kalokalo", "a", "xxxxxxx", "é漢", "lokaé"]


def enumerate_segmentations(text):
    if not text:
        yield []
    for size in range(1, len(text) + 1):
        if text[:size] in PIECE_PROBABILITIES:
            yield from (
                [text[:size], *rest] for rest in enumerate_segmentations(text[size:])
            )


def chance(pieces):
    return math.prod(PIECE_PROBABILITIES[piece] for piece in pieces)


@pytest.mark.parametrize("long_word_bytes", [512, 4])
def test_word_probability_is_sum_over_segmentations(monkeypatch, long_word_bytes):
    monkeypatch.setattr(lattice, "LONG_WORD_BYTES", long_word_bytes)
    monkeypatch.setattr(lattice, "_STREAMED_BYTES", 3)
    expected = [
        sum(map(chance, enumerate_segmentations(f" {word}".encode()))) for word in WORDS
    ]
    assert LatticeBuilder(TOY_VOCABULARY).log_probabilities(
        pa.array(WORDS)
    ) == pytest.approx(np.log(expected))


def test_expected_piece_counts_are_weighted_by_segmentation_probability():
    expected = Counter()
    for weight, word in enumerate(WORDS):
        segmentations = list(enumerate_segmentations(f" {word}".encode()))
        for pieces in segmentations:
            for piece in pieces:
                expected[piece] += (
                    weight * chance(pieces) / sum(map(chance, segmentations))
                )
    counts = LatticeBuilder(TOY_VOCABULARY).expected_counts(
        pa.array(WORDS), np.arange(len(WORDS))
    )
    assert counts == pytest.approx([expected[piece] for piece in TOY_VOCABULARY.pieces])


@pytest.mark.parametrize("frequent_word_bytes", [0, 2000, 10**7])
def test_scores_sum_over_all_words_regardless_of_frequent_word_limit(
    spark, frequent_word_bytes
):
    rows = [
        *((n, generate_text(n, 50).title()) for n in range(30)),
        *make_edge_case_rows(),
    ]
    tokenized_docs = [
        (doc_id, [*ascii_lower(text).split(), None]) for doc_id, text in rows
    ]
    counts = Counter(
        token
        for n, tokens in tokenized_docs
        if n is not None and n % 3
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    builder = LatticeBuilder(TOY_VOCABULARY)

    def build_expected_row(doc_id, tokens):
        words = pa.array(tokens[:-1], pa.string())
        score = (
            builder.log_probabilities(words).sum() + TOY_VOCABULARY.end_score
        ) / math.log(10)
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
            score,
        )

    def sort_scores(scores):
        return sorted(map(tuple, scores), key=lambda row: (str(row[0]), row[-1]))

    is_training = col("doc_id") % 3 != 0
    scores = score_documents(
        documents(spark, rows), TOY_VOCABULARY, is_training, 0, frequent_word_bytes
    )
    expected = sort_scores(build_expected_row(*row) for row in tokenized_docs)
    assert sort_scores(scores.collect()) == [pytest.approx(row) for row in expected]


def test_adaptation_increases_likelihood_of_unseen_in_domain_text(spark):
    vocabulary = Vocabulary.from_sentencepiece(get_tokenizer_path(PIECES_FILE))
    assert np.exp(vocabulary.scores).sum() == pytest.approx(1)
    unseen = generate_text("unseen", 200)
    rows = [
        (-2, unseen),
        (-1, unseen[::-1]),
        *((n, generate_text(n, 500)) for n in range(100)),
    ]

    def score_held_out(steps):
        scores_df = score_documents(
            documents(spark, rows), vocabulary, col("doc_id") >= 0, steps
        )
        return [row.score for row in scores_df.orderBy("doc_id").take(2)]

    (initial_score, _), (adapted_score, reversed_score) = score_held_out(
        0
    ), score_held_out(1)
    assert initial_score < adapted_score < 0 and reversed_score < adapted_score


def test_all_tokens_are_unknown_without_training_data(spark):
    (row,) = score_documents(
        documents(spark, [(1, "a b")]), TOY_VOCABULARY, lit(None)
    ).collect()
    assert row[:5] == (1, 3, 0, 0, 0.0) and row.score < 0
