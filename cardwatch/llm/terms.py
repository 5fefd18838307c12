"""Extract terms from text: lower-cased words and their prefixes, written as in ``idio*``."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, length, sqrt, when, zeroifnull

from cardwatch.llm.batches import (
    Words,
    lengths_to_bounds,
    from_raw_bytes,
    lists,
    bounds_to_segment_ids,
    concat_ranges,
    to_raw_bytes,
    split_words,
    make_text_udf,
    iter_text_slices,
)

STEM_LENGTHS = range(3, 9)

_ONLY_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint8
)
_OTHER_NON_LETTERS = r"[^\pL\pM\x00-\x7F]"
_PROMINENT_SHARE = 0.005


def extract_letter_words(texts: pa.Array) -> Words:
    """Tokenise texts into lower-cased runs of letters. The input must not contain nulls."""
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts), _OTHER_NON_LETTERS, " "
    )
    data, bounds = to_raw_bytes(lowercased)
    return split_words(from_raw_bytes(_ONLY_LETTERS[data], bounds).cast(pa.string()))


def expand_terms(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length; null where a word is too short."""
    lengths, terms = pc.utf8_length(words), [words]
    for stem_length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, stem_length), "*", ""
        )
        terms.append(pc.if_else(pc.greater_equal(lengths, stem_length), stems, None))
    return pa.concat_arrays(terms)


def find_terms(words: Words, vocabulary: Sequence[str]) -> np.ndarray:
    """Return one row per distinct word with its terms' vocabulary indices, or -1 if absent."""
    indices = pc.index_in(
        expand_terms(words.distinct), pa.array(vocabulary, pa.string())
    )
    return _reshape_per_word(indices)


def _reshape_per_word(indices: pa.Array) -> np.ndarray:
    return indices.fill_null(-1).to_numpy().reshape(1 + len(STEM_LENGTHS), -1).T


class TermCounts(NamedTuple):
    """A sparse document-term matrix, sorted by ``text``, with the counts in ``times``."""

    text: np.ndarray
    term: np.ndarray
    times: np.ndarray

    @classmethod
    def of(cls, words: Words, terms_by_word: np.ndarray) -> TermCounts:
        """Count terms per text from each distinct word's term ids, ignoring negative ids."""
        num_terms = (terms_by_word >= 0).sum(axis=1)
        matched_positions = np.flatnonzero(num_terms[words.codes])
        codes = words.codes[matched_positions]
        text_ids = bounds_to_segment_ids(words.bounds)[matched_positions]
        term_ids = terms_by_word[terms_by_word >= 0][
            concat_ranges(lengths_to_bounds(num_terms)[codes], num_terms[codes])
        ]
        packed_keys, counts = np.unique(
            np.repeat(text_ids, num_terms[codes]) << 32 | term_ids, return_counts=True
        )
        return cls(packed_keys >> 32, packed_keys & 0xFFFFFFFF, counts)

    def prominence(self, words: Words) -> TermCounts:
        """Normalise counts by text length, capped at 1. A single occurrence never reaches 1."""
        saturation_counts = 1.5 + _PROMINENT_SHARE * np.diff(words.bounds)
        return self._replace(
            times=np.minimum(self.times / saturation_counts[self.text], 1)
        )

    def as_lists(self, num_texts: int) -> pa.Array:
        """Return one list of (``term``, ``times``) structs per text."""
        columns = [self.term.astype(np.int32), self.times.astype(np.float32)]
        entries = pa.StructArray.from_arrays(columns, ["term", "times"])
        return lists(
            lengths_to_bounds(np.bincount(self.text, minlength=num_texts)), entries
        )

    @classmethod
    def from_lists(cls, column: pa.ChunkedArray) -> TermCounts:
        entries = pc.list_flatten(column)
        text_ids = bounds_to_segment_ids(
            lengths_to_bounds(pc.list_value_length(column).to_numpy())
        )
        return cls(
            text_ids,
            *(pc.struct_field(entries, name).to_numpy() for name in ("term", "times")),
        )


TERM_LIST_TYPE = "array<struct<term int, times float>>"


def term_prominence(text: Column | str, vocabulary: Sequence[str]) -> Column:
    """Compute each vocabulary term's prominence in a text, as read by ``TermCounts.from_lists``."""

    def compute_prominence(texts: pa.Array) -> pa.Array:
        words = extract_letter_words(texts)
        counts = TermCounts.of(words, find_terms(words, vocabulary))
        return counts.prominence(words).as_lists(len(texts))

    return make_text_udf(compute_prominence, TERM_LIST_TYPE)(text)


def select_discriminative_terms(
    sample: DataFrame, limit: int, min_precision: float
) -> list[str]:
    """Return the terms most associated with a high ``label`` (from 0 to 1), strongest first.

    Each text is weighted by the term's prominence in it. The mean label of the texts containing a
    selected term is at least ``min_precision``. Ties go to the most specific term.
    """
    num_texts, label_sum = sample.agg(count("*"), zeroifnull(F.sum("label"))).first()
    base_rate = (label_sum + 1) / (num_texts + 2)
    partial_stats_df = sample.mapInArrow(
        _compute_term_stats, "term string, texts double, labels double"
    )
    term_stats_df = (
        partial_stats_df.groupBy("term")
        .sum("texts", "labels")
        .toDF(*partial_stats_df.columns)
    )
    score = (col("labels") - base_rate * col("texts")) / sqrt("texts")
    meets_thresholds = (col("labels") > 1.5) & (
        col("labels") >= min_precision * col("texts")
    )
    generality = when(col("term").endswith("*"), 1 / length("term")).otherwise(0)
    ranked_df = term_stats_df.where(meets_thresholds).orderBy(
        F.round(score, 6).desc(), generality, "term"
    )
    return [term for (term,) in ranked_df.select("term").take(limit)]


def _compute_term_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = extract_letter_words(texts)
            terms = expand_terms(words.distinct).dictionary_encode()
            counts = TermCounts.of(words, _reshape_per_word(terms.indices)).prominence(
                words
            )
            weighted_labels = (
                counts.times * batch["label"][rows].to_numpy()[counts.text]
            )
            sums = (
                np.bincount(counts.term, weights).astype(float)
                for weights in (counts.times, weighted_labels)
            )
            yield pa.record_batch(
                [terms.dictionary, *sums], ["term", "texts", "labels"]
            )
