"""Document scoring with a subword language model and a word-level baseline.

Text is ASCII-lowercased and split on ASCII whitespace; its *tokens* are those words plus an
end-of-document token. Pieces never span words, so a document's lattice is a chain of word lattices
and its marginal probability is the product of theirs. Each distinct word is therefore scored once.

The resulting lexicon grows with the corpus. Its most frequent words, up to a fixed byte budget, are
shipped in the task closure and cover most of any text. The rest use a join that has no hot keys.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    floor,
    inline,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    zeroifnull,
)

from cardwatch.llm.batches import (
    lengths_to_bounds,
    lists,
    bounds_to_segment_ids,
    split_words,
    iter_text_slices,
)
from cardwatch.llm.corpus import store_step
from cardwatch.llm.lattice import LatticeBuilder, Vocabulary

FREQUENT_WORD_BYTES = 8 * 2**20

_BYTES_PER_ENTRY = 24
_TOTAL_COLUMNS = ("n_known", "log_counts", "score")


def score_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    train_filter: Column | None = None,
    adaptation_steps: int = 1,
    frequent_word_bytes: int = FREQUENT_WORD_BYTES,
) -> DataFrame:
    """Score every row of ``docs``, training on rows matching ``train_filter`` (default: all).

    ``score`` is the log10 probability of the text, marginalised over all segmentations into
    vocabulary pieces. Each of the ``adaptation_steps`` reweights the pieces by their expected
    counts in the training set; zero steps leaves the scores unchanged. No piece is added or dropped.

    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's count
    in a training set of N tokens (``train_tokens``), V of them distinct. ``n_tokens`` counts all
    tokens and ``n_known`` those with c > 0. A null or empty text has only the end-of-document
    token. Duplicate rows are each counted. ``frequent_word_bytes`` affects only shuffle size.
    """
    is_train = lit(True) if train_filter is None else coalesce(train_filter, lit(False))
    texts_df = docs.select(
        col("doc_id").cast("long"), "text", is_train.alias("learned")
    )
    counts_df = texts_df.mapInArrow(
        _count_words, "word string, uses long, count long"
    ).groupBy("word")
    counts_df = counts_df.agg(
        F.sum("uses").alias("uses"), F.sum("count").alias("count")
    )
    counts_df = store_step(counts_df, "word-counts")
    train_counts_df = counts_df.where(col("count") > 0).select("word", "count")
    n_train_docs = texts_df.where("learned").count()
    n_train_words, n_distinct = train_counts_df.agg(
        zeroifnull(F.sum("count")), F.count("*")
    ).first()

    model = vocabulary
    for _ in range(adaptation_steps):
        model = vocabulary.adapted(
            _compute_expected_piece_counts(train_counts_df, n_train_docs, model),
            len(vocabulary.pieces),
        )
    lexicon_df = store_step(_build_lexicon(counts_df, model), "lexicon")
    totals_df = _aggregate_document_totals(
        texts_df.drop("learned"), lexicon_df, frequent_word_bytes
    )

    n_tokens = col("n_words") + 1
    denominator = n_train_words + n_train_docs + n_distinct + (n_train_docs > 0) + 1
    base_score = (
        col("log_counts")
        + math.log10(n_train_docs + 1)
        - n_tokens * math.log10(denominator)
    )
    return totals_df.select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (col("n_known").cast("long") + int(n_train_docs > 0)).alias("n_known"),
        lit(n_train_words + n_train_docs).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("score") + model.end_score / math.log(10)).alias("score"),
    )


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield per-slice word counts over all texts (``uses``) and training texts (``count``)."""
    for batch in batches:
        is_train = batch["learned"].to_numpy(zero_copy_only=False)
        for rows, texts in iter_text_slices(batch["text"]):
            words = split_words(pc.ascii_lower(texts))
            count_codes = partial(np.bincount, minlength=len(words.distinct))
            train_codes = words.codes[np.repeat(is_train[rows], np.diff(words.bounds))]
            columns = {
                "uses": count_codes(words.codes),
                "count": count_codes(train_codes),
            }
            yield pa.record_batch({"word": words.distinct, **columns})


def _compute_expected_piece_counts(
    train_counts_df: DataFrame, n_train_docs: int, model: Vocabulary
) -> np.ndarray:
    """Return expected piece counts over the training set, collecting only one value per piece."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        builder = None
        totals = np.zeros(len(model.pieces))
        for batch in batches:
            builder = builder or LatticeBuilder(model)
            totals += builder.expected_counts(batch["word"], batch["count"].to_numpy())
        piece_ids = np.flatnonzero(totals)
        yield pa.record_batch({"piece": piece_ids, "uses": totals[piece_ids]})

    piece_counts_df = (
        train_counts_df.mapInArrow(count_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
    )
    counts = np.zeros(len(model.pieces))
    for piece_id, count in piece_counts_df.collect():
        counts[piece_id] = count
    counts[-1] = n_train_docs
    return counts


def _build_lexicon(counts_df: DataFrame, model: Vocabulary) -> DataFrame:
    """Return each ``word`` with its frequency (``uses``) and contribution to document totals."""

    def score_words(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        builder = None
        for words in batches:
            builder = builder or LatticeBuilder(model)
            yield pa.array(builder.log_probabilities(words) / math.log(10))

    return counts_df.select(
        "word",
        "uses",
        (col("count") > 0).cast("double").alias("n_known"),
        log10(col("count") + 1).alias("log_counts"),
        arrow_udf(score_words, "double")("word").alias("score"),
    )


def _aggregate_document_totals(
    texts_df: DataFrame, lexicon_df: DataFrame, frequent_word_bytes: int
) -> DataFrame:
    is_frequent = _build_frequent_word_condition(lexicon_df, frequent_word_bytes)
    frequent = (
        lexicon_df.where(is_frequent)
        .select("word", *_TOTAL_COLUMNS)
        .toArrow()
        .combine_chunks()
    )
    totals_ddl = ", ".join(f"{name} double" for name in _TOTAL_COLUMNS)
    schema = f"doc_id long, n_words long, {totals_ddl}, word array<string>, times array<long>"
    subtotals_df = texts_df.mapInArrow(
        partial(_sum_frequent_words, frequent=frequent), schema
    )
    # Materialise the generated row IDs so they cannot change on a task retry.
    subtotals_df = store_step(
        subtotals_df.withColumn("row", monotonically_increasing_id()), "word-sums"
    )

    rare_df = subtotals_df.select("row", inline(arrays_zip("word", "times")))
    rare_df = rare_df.join(lexicon_df.where(~is_frequent), "word")
    rare_df = rare_df.select(
        "row", *((col(name) * col("times")).alias(name) for name in _TOTAL_COLUMNS)
    )
    combined_df = subtotals_df.drop("word", "times").unionByName(
        rare_df, allowMissingColumns=True
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("n_words", *_TOTAL_COLUMNS))
    return combined_df.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *sum_exprs)


def _build_frequent_word_condition(lexicon_df: DataFrame, max_bytes: int) -> Column:
    """Return a predicate selecting the most frequent words that fit within ``max_bytes``."""
    frequency_bucket = floor(4 * log2("uses"))
    sizes_df = lexicon_df.groupBy(frequency_bucket).agg(
        F.sum(octet_length("word") + _BYTES_PER_ENTRY)
    )
    for bucket, size in sorted(sizes_df.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return frequency_bucket > bucket
    return lit(True)


def _sum_frequent_words(
    batches: Iterable[pa.RecordBatch], frequent: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Yield each document's frequent-word totals, plus its rare words and counts (``times``)."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = split_words(pc.ascii_lower(texts))
            indices = pc.index_in(words.distinct, frequent["word"])
            values = {
                name: frequent[name].take(indices).fill_null(0.0)
                for name in _TOTAL_COLUMNS
            }
            is_rare = indices.is_null().to_numpy(zero_copy_only=False)[words.codes]
            n_distinct = max(len(words.distinct), 1)
            doc_word_keys = (
                bounds_to_segment_ids(words.bounds)[is_rare] * n_distinct
                + words.codes[is_rare]
            )
            doc_word_keys, counts = np.unique(doc_word_keys, return_counts=True)
            bounds = lengths_to_bounds(
                np.bincount(doc_word_keys // n_distinct, minlength=len(texts))
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_words": np.diff(words.bounds),
                    **{
                        name: words.totals(values[name].to_numpy())
                        for name in _TOTAL_COLUMNS
                    },
                    "word": lists(
                        bounds, words.distinct.take(doc_word_keys % n_distinct)
                    ),
                    "times": lists(bounds, counts),
                }
            )
