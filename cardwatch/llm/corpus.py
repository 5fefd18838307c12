"""Shared helpers for corpus operators: row keys, materialization and skew-aware joins."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    nullif,
    octet_length,
    struct,
    to_json,
    xxhash64,
)

from cardwatch.operators.skew import find_hot_keys, has_key_hash, salted_join
from cardwatch.session import session_settings
from cardwatch.sources.tables import materialize

ROW_KEY = ["doc_rank", "text_hash"]
MAX_BROADCAST_BYTES = 32 * 2**20

_LAST_RANK = 2**63 - 1
_BYTES_PER_FIELD = 16
_MIN_HOT_ROWS = 1000
_FRUGAL_STORAGE = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def row_key() -> list[Column]:
    """Return two non-null key columns that order documents by ID and break ties by text hash."""
    rank = coalesce(col("doc_id").cast("long"), lit(_LAST_RANK))
    return [rank.alias("doc_rank"), xxhash64("text").alias("text_hash")]


def rank_to_doc_id(rank_col: str) -> Column:
    """Convert a ``doc_rank`` column back to its ``doc_id``."""
    return nullif(col(rank_col), lit(_LAST_RANK))


def wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add the row key and nest the original columns in a ``row`` struct to avoid name clashes."""
    return docs.select(*row_key(), struct("*").alias("row"))


def store_step(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize an intermediate result to shared storage and clean up its shuffle files."""
    with session_settings(rows.sparkSession, _FRUGAL_STORAGE):
        return materialize(rows, purpose)


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join large ``rows`` to a ``lookup`` of unknown size; inner, left, semi or anti joins only.

    The lookup is materialized and its size estimated first. If it fits in ``MAX_BROADCAST_BYTES``,
    it is broadcast to avoid a shuffle. Otherwise both sides are shuffled, with hot keys salted.
    """
    row_bytes = octet_length(to_json(struct("*"))) + _BYTES_PER_FIELD * len(
        lookup.columns
    )
    observation = Observation()
    materialized = store_step(
        lookup.observe(observation, F.sum(row_bytes).alias("bytes")), "lookup"
    )
    if (observation.get["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return rows.join(broadcast(materialized), list(keys), how)
    return salted_join(rows, materialized, keys, how)


def skew_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Inner join skewed ``rows`` to a large ``table`` that has one row per key.

    Rows with hot keys use a lookup join to avoid a shuffle. The table is shuffled without salting
    so that another join can reuse the exchange.
    """
    if (is_hot := _build_hot_key_condition(rows, key)) is None:
        return rows.join(table, key)
    hot_joined = join_lookup(rows.where(is_hot), table.where(is_hot), [key])
    # Materialize so that Spark does not propagate this filter to the table and change its plan.
    cold_rows = store_step(rows.where(~is_hot), "ordinary")
    return cold_rows.join(table, key).unionByName(hot_joined)


def with_group_first(rows: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """Add each key's minimum ``order`` struct as ``first`` and its row count as ``group_rows``.

    Regular keys use a window, which takes one shuffle. Hot keys are bounded in number, so they are
    aggregated map-side and the results are broadcast, which avoids shuffling their rows.
    """
    aggs = {"first": F.min(struct(*order)), "group_rows": count("*")}
    window_aggs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()
    }
    if (is_hot := _build_hot_key_condition(rows, key)) is None:
        return rows.withColumns(window_aggs)
    hot_rows = rows.where(is_hot)
    hot_stats = hot_rows.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    cold_rows = rows.where(~is_hot).withColumns(window_aggs)
    return cold_rows.unionByName(hot_rows.join(broadcast(hot_stats), key))


def _build_hot_key_condition(rows: DataFrame, key: str) -> Column | None:
    """Return a predicate for keys with too many rows for one task, or None if there are none."""
    hot_hashes = list(
        chain.from_iterable(find_hot_keys(rows, [key], _MIN_HOT_ROWS).values())
    )
    return has_key_hash([key], hot_hashes) if hot_hashes else None
