"""Word probabilities under a unigram subword model, marginalised over all segmentations.

A word's lattice has a node at every byte boundary and an arc for every piece that occurs in it. The
forward algorithm sums the probabilities of all paths in log space (Kudo, "Subword
Regularization", 2018). The computation is vectorised across words, one byte position at a time.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from cardwatch.llm.batches import (
    slice_by_budget,
    bounds_to_segment_ids,
    to_raw_bytes,
    run_bounds,
)
from cardwatch.llm.trie import Trie

#: Longer words gain little from batching, so they are streamed individually.
LONG_WORD_BYTES = 512

_WORD_START = "\N{LOWER ONE EIGHTH BLOCK}"
_BYTES_AT_ONCE, _STREAMED_BYTES = 2**18, 2**14
_ZIPF_OFFSET = 10


@dataclass(frozen=True)
class Vocabulary:
    """Subword pieces and their natural-log probabilities.

    A leading space marks the start of a word. Every single byte is a piece, so that every word has
    a segmentation. The last piece is empty and represents the end-of-document token.
    """

    pieces: tuple[bytes, ...]
    scores: np.ndarray

    @classmethod
    def from_sentencepiece(cls, path: str | Path) -> Vocabulary:
        """Load the pieces and scores of a SentencePiece model.

        Unigram scores are already log probabilities. BPE scores are integer ranks, which are
        converted to probabilities using Zipf's law. Byte pieces and the end-of-document token have
        no score of their own and are assigned the minimum score.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        ids = [
            i
            for i in range(len(model))
            if not any(check(i) for check in special_checks)
        ]
        scores = np.array([model.get_score(i) for i in ids])
        if np.array_equal(scores, scores.round()):
            scores = -np.log(np.arange(len(ids)) + _ZIPF_OFFSET)
        pieces = (model.id_to_piece(i).replace(_WORD_START, " ").encode() for i in ids)
        return cls.from_scores(dict(zip(pieces, scores)))

    @classmethod
    def from_scores(cls, scores: dict[bytes, float]) -> Vocabulary:
        """Add missing byte pieces and the end-of-document token, then normalise the log scores."""
        min_score = min(scores.values(), default=0.0)
        all_scores = {bytes([value]): min_score for value in range(256)} | scores
        all_scores[b""] = all_scores.pop(b"", min_score)
        values = np.array(list(all_scores.values()), float)
        return cls(tuple(all_scores), values - np.logaddexp.reduce(values))

    @property
    def end_score(self) -> float:
        return float(self.scores[-1])

    def adapted(self, counts: np.ndarray, prior_weight: float) -> Vocabulary:
        """Return a copy fitted to ``counts`` plus ``prior_weight`` pseudo-counts from this model."""
        weights = counts + prior_weight * np.exp(self.scores)
        return replace(self, scores=np.log(weights / weights.sum()))


class _Arcs(NamedTuple):
    """Lattice arcs for a batch of words. Word ``w`` spans nodes ``first[w]`` to ``last[w]``."""

    word: np.ndarray
    source: np.ndarray
    target: np.ndarray
    piece: np.ndarray
    first: np.ndarray
    last: np.ndarray


class LatticeBuilder:
    """Builds and scores segmentation lattices using a trie of vocabulary pieces."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._scores = vocabulary.scores
        self._trie = Trie.of(vocabulary.pieces)
        self._longest = max(map(len, vocabulary.pieces))

    def log_probabilities(self, words: pa.Array) -> np.ndarray:
        """Return each word's natural-log probability, marginalised over all segmentations."""
        prefixed = _add_word_start_marker(words)
        is_long = pc.binary_length(prefixed).to_numpy() > LONG_WORD_BYTES
        log_probs = np.empty(len(words))
        log_probs[is_long] = [
            self._forward_stream(word) for word in prefixed.filter(is_long).to_pylist()
        ]
        short_indices = np.flatnonzero(~is_long)
        for rows, arcs in self._lattices(*to_raw_bytes(prefixed.take(short_indices))):
            log_probs[short_indices[rows]] = self._forward(arcs)[arcs.last]
        return log_probs

    def expected_counts(self, words: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Compute expected piece counts by forward-backward, given word frequencies ``weights``.

        Long words are split into consecutive chunks of ``LONG_WORD_BYTES``.
        """
        data, bounds = to_raw_bytes(_add_word_start_marker(words))
        long_indices = np.flatnonzero(np.diff(bounds) > LONG_WORD_BYTES)
        split_points = (
            np.arange(bounds[i], bounds[i + 1], LONG_WORD_BYTES) for i in long_indices
        )
        chunk_bounds = np.unique(np.concatenate([bounds, *split_points]))
        weights = weights[np.searchsorted(bounds, chunk_bounds[:-1], "right") - 1]
        counts = np.zeros(len(self._scores))
        for rows, arcs in self._lattices(data, chunk_bounds):
            reverse = _Arcs(
                arcs.word, arcs.target, arcs.source, arcs.piece, arcs.last, arcs.first
            )
            log_alpha = self._forward(arcs)
            log_beta = self._forward(reverse)
            log_joint = (
                log_alpha[arcs.source]
                + self._scores[arcs.piece]
                + log_beta[arcs.target]
            )
            posteriors = np.exp(log_joint - log_alpha[arcs.last][arcs.word])
            counts += np.bincount(
                arcs.piece, posteriors * weights[rows][arcs.word], len(counts)
            )
        return counts

    def _lattices(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[slice, _Arcs]]:
        for rows in slice_by_budget(np.diff(bounds), _BYTES_AT_ONCE):
            offsets = bounds[rows.start : rows.stop + 1]
            yield rows, self._arcs(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def _arcs(self, data: np.ndarray, bounds: np.ndarray) -> _Arcs:
        start, end, piece = self._occurrences(data, bounds)
        # A word of n bytes has n + 1 nodes.
        word = bounds_to_segment_ids(bounds)[start]
        shift = np.arange(len(bounds) - 1)
        return _Arcs(
            word,
            start + word,
            end + word,
            piece,
            bounds[:-1] + shift,
            bounds[1:] + shift,
        )

    def _forward(self, arcs: _Arcs) -> np.ndarray:
        """Return each node's forward log probability, over all paths from its word's first node."""
        log_alpha = np.full(max(arcs.first[-1], arcs.last[-1]) + 1, -np.inf)
        log_alpha[arcs.first] = 0.0
        position = np.abs(arcs.source - arcs.first[arcs.word]).astype(np.int16)
        order = np.argsort(position, kind="stable")
        for arc_ids in np.split(order, run_bounds(position[order])[1:-1]):
            path_scores = (
                log_alpha[arcs.source[arc_ids]] + self._scores[arcs.piece[arc_ids]]
            )
            targets = arcs.target[arc_ids]
            log_alpha[targets] = np.logaddexp(log_alpha[targets], path_scores)
        return log_alpha

    def _forward_stream(self, word: bytes) -> float:
        """Run the forward algorithm on one word, keeping only still-reachable nodes in memory."""
        log_alpha, node = {0: 0.0}, 0
        for offset in range(0, len(word), _STREAMED_BYTES):
            chunk = np.frombuffer(
                word[offset : offset + _STREAMED_BYTES + self._longest], np.uint8
            )
            arcs = self._occurrences(chunk, np.array([0, len(chunk)]))
            start, end, piece = arcs[:, arcs[0] < _STREAMED_BYTES]
            columns = start + offset, end + offset, self._scores[piece]
            for source, target, score in sorted(
                zip(*(column.tolist() for column in columns))
            ):
                if source > node:
                    del log_alpha[node]
                    node = source
                low, high = sorted(
                    (log_alpha.get(target, -math.inf), log_alpha[source] + score)
                )
                log_alpha[target] = high + math.log1p(math.exp(low - high))
        return log_alpha[len(word)]

    def _occurrences(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return a (3, n) array with the start offset, end offset and piece ID of each match."""
        matches = self._trie.matches(data, bounds)
        return np.hstack(
            [[start, start + size, piece] for size, start, piece in matches]
        )


def _add_word_start_marker(words: pa.Array) -> pa.Array:
    return pc.binary_replace_slice(words.cast(pa.binary()), 0, 0, " ")
