"""Deduplicate the denormalised feed to the latest records per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, rank, row_number, struct

from cardwatch.functions.logic import all_not_null
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.schemas import CARD_FEED, Entity

PER_EXTRACT = ("extract_date",)


def get_latest_variants(
    feed: DataFrame, entity: Entity, per: Sequence[str] = PER_EXTRACT
) -> DataFrame:
    """Return the distinct entity records at each key's latest timestamp, ``latest_dt``.

    There is one row per key unless records with that timestamp conflict. Records with a null
    timestamp are ignored.
    """
    valid_df = feed.where(
        all_not_null(entity.fed_from[entity.id_column], entity.event_time)
    )
    records = valid_df.select(*per, entity.event_time, *entity.fed_from.values())
    records = records.toDF(*per, "latest_dt", *entity.fed_from)
    keys = [entity.id_column, *per]
    if hot_keys := find_hot_keys(records, [*keys, "latest_dt"]):
        latest = records.groupBy(*keys).agg(F.max("latest_dt").alias("latest_dt"))
        matched = salted_join(records, latest, latest.columns, "left_semi", hot_keys)
        return matched.select(*records.columns).distinct()
    # Each task shuffles only its own latest rows per key, so a hot key causes no skew unless many
    # of its rows share a timestamp.
    recency_window = Window.partitionBy(*keys).orderBy(desc("latest_dt"))
    latest = records.withColumn("_rank", rank().over(recency_window)).where(
        col("_rank") == 1
    )
    # The rows are already sorted, so deduplicating by row number is cheaper than hashing.
    dedup_window = Window.partitionBy(*keys).orderBy(*entity.attributes)
    is_first_copy = rank().over(dedup_window) == row_number().over(dedup_window)
    return (
        latest.withColumn("_first", is_first_copy)
        .where("_first")
        .select(*records.columns)
    )


def get_latest_per_key(
    feed: DataFrame, entity: Entity, per: Sequence[str] = PER_EXTRACT
) -> DataFrame:
    """Return each key's latest attributes from the feed, using the entity's column names."""
    return get_latest_variants(feed, entity, per).drop("latest_dt")


def max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the maximum tuple of ``order_by`` columns per key, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.max(struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def min_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum tuple of ``order_by`` columns per key, with nulls sorting lowest."""
    return (
        df.groupBy(*keys)
        .agg(F.min(struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def get_current_transactions(feed: DataFrame, *columns: str) -> DataFrame:
    """Return ``trans_id``, ``date`` and ``columns`` for the latest version of each transaction.

    Extracts overlap and contain corrections, so deduplication keeps the latest extract, then the
    latest timestamp, then the greatest of the other columns in schema order. Columns after the
    last requested one cannot affect the result and are not read.
    """
    precedence = [name for name in CARD_FEED.columns if name != "trans_id"]
    order_by = precedence[: max(map(precedence.index, ["date", *columns])) + 1]
    latest = max_per_key(
        feed.where(all_not_null("trans_id", "date")), ["trans_id"], order_by
    )
    return latest.select("trans_id", "date", *columns)
