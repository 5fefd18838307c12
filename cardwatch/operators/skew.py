"""Hot key detection and salted joins for skewed data.

A *chunk* is the maximum number of rows that one key may send to one task: a fraction of an average
shuffle partition, but at least ``spark.cardwatch.minPieceRows``. A key with more rows is *hot*. Hot
keys are detected from a sample whose size depends on the partition count, not the data volume. The
sample affects only how work is distributed, never the results, so it is taken once per table and
key and the outcome is cached for later joins and windows.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import lru_cache, partial
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from cardwatch.session import shuffle_partitions
from cardwatch.sources.files import input_bytes

MIN_CHUNK_ROWS_SETTING = "spark.cardwatch.minPieceRows"
DEFAULT_MIN_CHUNK_ROWS = 100_000
CHUNKS_PER_PARTITION = 4
MAX_CHUNKS = 20_000
SAMPLES_PER_CHUNK = 64

# Approximate Parquet size of a feed row. Inputs too small for two chunks skip the row count.
_BYTES_PER_ROW = 32
_SALTS_PER_CHUNK = 4

#: Hashes of a table's hot keys, grouped by the number of salts they need.
HotKeys = Mapping[int, Sequence[int]]
Answer = TypeVar("Answer")


def memoize_by_plan(
    df: DataFrame, cache_key: Hashable, compute: Callable[[], Answer]
) -> Answer:
    """Return ``compute()``, LRU-cached by query plan, input size, settings and ``cache_key``."""
    spark = df.sparkSession
    settings = shuffle_partitions(spark), spark.conf.get(MIN_CHUNK_ROWS_SETTING, None)
    entry = _get_cache_entry(df.semanticHash(), input_bytes(df), settings, cache_key)
    if not entry:
        entry.append(compute())
    return entry[0]


@lru_cache(maxsize=256)
def _get_cache_entry(*asked: Hashable) -> list:
    return []


def may_be_skewed(df: DataFrame, min_piece_rows: int | None = None) -> bool:
    """Return whether the input files are large enough to hold two chunks."""
    return (
        input_bytes(df)
        >= 2 * _resolve_min_chunk_rows(df, min_piece_rows) * _BYTES_PER_ROW
    )


def _resolve_min_chunk_rows(df: DataFrame, override: int | None) -> int:
    default = str(DEFAULT_MIN_CHUNK_ROWS)
    return override or int(df.sparkSession.conf.get(MIN_CHUNK_ROWS_SETTING, default))


def sample_for_chunking(
    df: DataFrame, min_piece_rows: int | None = None
) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_CHUNK`` rows per chunk, or return None if ``df`` fits one task."""
    row_count = df.count()
    target_chunks = CHUNKS_PER_PARTITION * shuffle_partitions(df.sparkSession)
    num_chunks = min(
        target_chunks,
        row_count // _resolve_min_chunk_rows(df, min_piece_rows),
        MAX_CHUNKS,
    )
    if num_chunks < 2:
        return None
    return df.sample(
        fraction=min(1.0, num_chunks * SAMPLES_PER_CHUNK / row_count), seed=0
    )


def key_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key columns. ``keys`` may be empty."""
    return expr(_key_hash_sql(keys))


def has_key_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    """Return a condition that is true when a row's ``key_hash`` is in ``hashes``."""
    return expr(
        f"{_key_hash_sql(keys)} IN ({', '.join(f'{value}L' for value in hashes)})"
    )


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64(0{''.join(f', `{name}`' for name in keys)})"


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], min_piece_rows: int | None = None
) -> HotKeys:
    """Find the keys with more than one chunk of rows. Returns fewer than ``MAX_CHUNKS`` keys.

    Each key gets several salts per chunk to spread the load evenly across partitions. Salt counts
    are powers of two, which keeps the number of distinct counts to look up small.
    """
    df = df.select(*keys)
    if not may_be_skewed(df, min_piece_rows):
        return {}
    return memoize_by_plan(
        df, ("keys", min_piece_rows), partial(_sample_hot_keys, df, min_piece_rows)
    )


def _sample_hot_keys(keys: DataFrame, min_piece_rows: int | None) -> HotKeys:
    sample_df = sample_for_chunking(keys, min_piece_rows)
    if sample_df is None:
        return {}
    counts_df = sample_df.groupBy(key_hash(keys.columns)).count()
    hot = defaultdict(list)
    for hash_value, count in sorted(
        counts_df.where(col("count") > SAMPLES_PER_CHUNK).collect()
    ):
        hot[_SALTS_PER_CHUNK * 2 ** (count // SAMPLES_PER_CHUNK).bit_length()].append(
            hash_value
        )
    return dict(hot)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a skewed ``df`` to a ``lookup_df`` that has few rows per key; inner or left joins only.

    Adaptive query execution splits a skewed join only when both sides come straight from a shuffle,
    so this does not rely on it. Rows with hot keys are salted, and only the lookup rows for those
    keys are replicated. The salt is derived from the row's content and partition ID, so even
    duplicate rows are spread out, and a retried task assigns the same salts. Every column is
    hashed, so drop unused columns from ``df`` first. Pass ``hot`` if the hot keys are cheaper to
    compute elsewhere.
    """
    if hot is None:
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(lookup_df, list(keys), how)
    salt_counts = (
        when(has_key_hash(keys, hashes), count) for count, hashes in hot.items()
    )
    num_salts = coalesce(*salt_counts, lit(1))
    salt = pmod(F.hash(spark_partition_id(), *_hashable_columns(df)), num_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _hashable_columns(df: DataFrame) -> list[Column]:
    """Return all columns, casting those Spark cannot hash (maps, variants at any depth) to string."""
    return [
        (
            col(name).cast("string")
            if re.search(r"\b(map<|variant\b)", dtype)
            else col(name)
        )
        for name, dtype in df.dtypes
    ]
