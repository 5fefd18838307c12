"""Deterministic folds and bounded samples for model training, both independent of row order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    pmod,
    xxhash64,
)

from cardwatch.llm.corpus import store_step
from cardwatch.operators.latest import min_per_key

_HASH_RANGE = 2**53


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. True for a null id."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return coalesce(checksum % num_folds == fold, lit(True))


def hash_to_uniform(*columns: Column | str) -> Column:
    """Hash the given columns to a deterministic pseudo-random number in [0, 1)."""
    return pmod(xxhash64(*columns), lit(_HASH_RANGE)) / _HASH_RANGE


def resolve_labels(labels: DataFrame) -> DataFrame:
    """Return the maximum ``label`` per ``doc_id``, ignoring values other than 0 and 1."""
    valid_df = labels.select("doc_id", col("label").try_cast("double").alias("label"))
    valid_df = valid_df.where(isnotnull("doc_id") & col("label").isin(0, 1))
    return valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))


def sample_texts(docs: DataFrame, candidates: DataFrame, max_docs: int) -> DataFrame:
    """Sample up to ``max_docs`` of the ``candidates`` with their ``text``, one row per ``doc_id``.

    Sampling uses ids only, so just the sampled texts are shuffled. The sample is deduplicated by
    text, keeping the row with the smallest id.
    """
    eligible_df = store_step(
        candidates.join(docs.select("doc_id"), "doc_id", "left_semi"), "ids"
    )
    oversample_fraction = 2 * (max_docs + 32) / max(eligible_df.count(), 1)
    sampled_ids_df = eligible_df.where(
        hash_to_uniform("doc_id") < oversample_fraction
    ).orderBy(hash_to_uniform("doc_id"), "doc_id")
    texts_df = docs.select("doc_id", coalesce("text", lit("")).alias("text"))
    sample_df = texts_df.join(broadcast(sampled_ids_df.limit(max_docs)), "doc_id")
    deduped_df = sample_df.groupBy(*eligible_df.columns).agg(
        F.max("text").alias("text")
    )
    return store_step(min_per_key(deduped_df, ["text"], eligible_df.columns), "sample")
