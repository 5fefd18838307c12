"""Transformations for building and querying the append-only passport blacklist log."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    col,
    collect_list,
    count_distinct,
    isnotnull,
    lit,
    struct,
    transform,
    when,
)

from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_literal, day_of, scheduled_run_time
from cardwatch.operators.skew import salted_join


def to_log_entries(snapshot: DataFrame, run_time: Column) -> DataFrame:
    """Convert a blacklist snapshot to log rows, unfiltered because the log records all input."""
    return snapshot.select(
        col("passport").alias("passport_num"),
        day_of("start_dt").alias("entry_dt"),
        run_time.alias("create_dt"),
        lit(None).cast("timestamp_ntz").alias("update_dt"),
    )


def get_blocked_passports(log: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """Return one row per blocked ``passport``, with the earliest start date from each extract.

    Log entries are treated as always known. ``announced`` has at most one element per extract.
    """
    entries = log.select(
        col("passport_num").alias("passport"),
        day_literal(date.min).alias("known_from"),
        col("entry_dt").alias("start_day"),
    )
    if feed is not None:
        entries = entries.union(
            feed.select("passport", "extract_date", day_of("start_dt"))
        )
    return (
        entries.where(all_not_null("passport", "start_day"))
        .groupBy("passport", "known_from")
        .agg(F.min("start_day").alias("start_day"))
        .groupBy("passport")
        .agg(collect_list(struct("known_from", "start_day")).alias("announced"))
    )


def with_blocked_from(feed: DataFrame, blocked_passports: DataFrame) -> DataFrame:
    """Return blacklisted feed rows, with the earliest block date known as of their extract date."""

    def start_if_known(entry: Column) -> Column:
        return when(entry["known_from"] <= col("extract_date"), entry["start_day"])

    blacklisted = salted_join(
        feed.where(isnotnull("passport")), blocked_passports, ["passport"]
    )
    blocked_from = array_min(transform("announced", start_if_known))
    return blacklisted.withColumn("blocked_from", blocked_from).drop("announced")


def compact(log: DataFrame, feed: DataFrame) -> DataFrame:
    """Aggregate the log and the snapshots not yet logged into one row per passport.

    Each daily extract is a full snapshot, so a passport is ``still_listed`` if it is in the latest.
    """
    logged_at = scheduled_run_time(col("extract_date"))
    latest_run_time = feed.select(F.max(logged_at)).scalar()
    incoming = to_log_entries(feed, logged_at).withColumn(
        "listed", col("create_dt") == latest_run_time
    )
    return (
        incoming.unionByName(log.withColumn("listed", lit(False)))
        .where(isnotnull("passport_num"))
        .groupBy("passport_num")
        .agg(
            F.min("entry_dt").alias("entry_dt"),
            F.min("create_dt").alias("first_logged"),
            F.max("create_dt").alias("last_logged"),
            count_distinct("create_dt").alias("batches"),
            bool_or("listed").alias("still_listed"),
        )
    )
