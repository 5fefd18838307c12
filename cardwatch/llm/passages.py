"""Split texts into passages and extract language-independent features from each passage."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cardwatch.llm.batches import lengths_to_bounds, bounds_to_segment_ids, to_raw_bytes

PASSAGE_BYTES = 512

_CHAR_CLASSES = (
    string.whitespace,
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".,",
)
_SPACE = 0
_SYMBOL = len(_CHAR_CLASSES)
_FOREIGN = len(_CHAR_CLASSES) + 1
_PUNCTUATION_MARKS = string.punctuation + "\n"
_LONGEST_WORD, _WORD_BUCKETS = 16, 32
_PASSAGE_BATCH_SIZE = 2048

_CLASS_COUNT = _FOREIGN + 1
NUM_FEATURES = (
    _CLASS_COUNT**2 + len(_PUNCTUATION_MARKS) + 1 + _LONGEST_WORD + _WORD_BUCKETS + 3
)


def _classify_byte(value: int) -> int:
    matching_classes = (
        class_id for class_id, chars in enumerate(_CHAR_CLASSES) if chr(value) in chars
    )
    return next(matching_classes, _SYMBOL if value < 128 else _FOREIGN)


_BYTE_CLASS = np.array([_classify_byte(value) for value in range(256)], np.uint8)
_BYTE_MARK = np.array(
    [_PUNCTUATION_MARKS.find(chr(value)) + 1 for value in range(256)], np.uint8
)


def encode_passages(texts: pa.Array) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return each text's bounds in the passage sequence, and the passage features in batches.

    Each text is split evenly into passages of at most ``PASSAGE_BYTES``. An empty text produces
    one passage.
    """
    data, text_bounds = to_raw_bytes(texts)
    text_sizes = np.diff(text_bounds)
    passage_counts = np.maximum(-(-text_sizes // PASSAGE_BYTES), 1)
    bag_bounds = lengths_to_bounds(passage_counts)
    text_ids = bounds_to_segment_ids(bag_bounds)
    offsets = (
        text_sizes[text_ids]
        * (np.arange(len(text_ids)) - bag_bounds[text_ids])
        // passage_counts[text_ids]
    )
    passage_bounds = np.append(text_bounds[text_ids] + offsets, len(data))
    batches = (
        passage_bounds[i : i + _PASSAGE_BATCH_SIZE + 1]
        for i in range(0, len(text_ids), _PASSAGE_BATCH_SIZE)
    )
    return bag_bounds, (
        _extract_features(data[bounds[0] : bounds[-1]], bounds - bounds[0])
        for bounds in batches
    )


def _extract_features(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return one row of square-root-transformed features per passage.

    The features are the relative frequencies of byte-class bigrams, punctuation marks, word
    lengths, hashed words and repeated words, plus the normalised passage length.
    """
    num_passages = len(bounds) - 1
    passage_ids = bounds_to_segment_ids(bounds)
    prev_bytes = np.roll(data, 1)
    prev_bytes[bounds[:-1][np.diff(bounds) > 0]] = ord(" ")
    byte_class = _BYTE_CLASS[data]
    prev_class = _BYTE_CLASS[prev_bytes]

    in_word = byte_class != _SPACE
    word_starts = np.flatnonzero(in_word & (prev_class == _SPACE))
    word_lengths = np.add.reduceat(in_word, word_starts, dtype=np.int32)
    bigram_lookup = np.random.default_rng(0).integers(
        2**32, size=2**16, dtype=np.uint32
    )
    bigram_hashes = bigram_lookup[prev_bytes.astype(np.uint16) << 8 | data] * in_word
    word_keys = passage_ids[word_starts] << 32 | np.add.reduceat(
        bigram_hashes, word_starts, dtype=np.uint32
    )
    sorted_keys = np.sort(word_keys)

    def compute_frequencies(
        row_ids: np.ndarray, values: np.ndarray, num_bins: int
    ) -> np.ndarray:
        counts = np.bincount(
            row_ids * num_bins + values, minlength=num_passages * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    features = [
        compute_frequencies(
            passage_ids, prev_class * _CLASS_COUNT + byte_class, _CLASS_COUNT**2
        ),
        compute_frequencies(passage_ids, _BYTE_MARK[data], len(_PUNCTUATION_MARKS) + 1),
        compute_frequencies(
            passage_ids[word_starts],
            np.minimum(word_lengths, _LONGEST_WORD) - 1,
            _LONGEST_WORD,
        ),
        compute_frequencies(
            passage_ids[word_starts], word_keys % _WORD_BUCKETS, _WORD_BUCKETS
        ),
        compute_frequencies(
            passage_ids[word_starts], np.diff(word_keys, prepend=-1) == 0, 2
        )[:, 1:],
        compute_frequencies(
            passage_ids[word_starts], np.diff(sorted_keys, prepend=-1) == 0, 2
        )[:, 1:],
        np.diff(bounds)[:, None] / PASSAGE_BYTES,
    ]
    return np.sqrt(np.hstack(features), dtype=np.float32)
