"""Data quality jobs for the feed and the warehouse."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import feed_quality
from cardwatch.analytics.marts import EntityTables, find_foreign_key_violations
from cardwatch.schemas import CARD_FEED, ENTITIES, TRANSACTIONS
from cardwatch.session import run_in_parallel
from cardwatch.sources.tables import (
    collect_distinct_days,
    read_table,
    read_tables,
    new_scratch_path,
    write_table,
)


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid rows to separate tables and return the quarantined rows.

    The ``reasons`` column lists one or more of ``no_key``, ``no_date``, ``no_amount``,
    ``unknown_result`` and ``too_long``.
    """
    valid_df, invalid_df = feed_quality.split_valid_invalid(
        read_table(spark, data_dir, CARD_FEED)
    )
    output_dir = new_scratch_path(spark, "validation")
    write_jobs = [
        partial(write_table, valid_df, f"{output_dir}/accepted"),
        partial(write_table, invalid_df, f"{output_dir}/quarantine"),
    ]
    _, quarantine_df = run_in_parallel(spark, write_jobs)
    return quarantine_df


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, distinct counts and string lengths per column and extract.

    Comparing profiles with earlier days helps detect a bad delivery. Counts are exact.
    """
    return feed_quality.profile_columns(read_table(spark, data_dir, CARD_FEED))


def latest_row_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find entity keys whose latest rows within an extract have conflicting values.

    A merge breaks these ties by taking the greatest row, which may not be what the source intended.
    """
    return feed_quality.find_latest_conflicts(read_table(spark, data_dir, CARD_FEED))


def extract_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transactions that each extract corrects, withdraws or backfills.

    Each extract is compared with the previous one over their overlapping dates.
    """
    feed_df = read_table(spark, data_dir, CARD_FEED)
    return feed_quality.reconcile_extracts(feed_df, collect_distinct_days(feed_df))


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in operations, locations, hours and amounts between extracts.

    Returns one row per extract and feature, to detect well-formed deliveries with incorrect data.
    """
    feed_df = read_table(spark, data_dir, CARD_FEED)
    return feed_quality.compute_drift(feed_df, collect_distinct_days(feed_df))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of arrival lag, in days, for each extract's new transactions.

    Returns one row per extract and lag. The cumulative shares show how much overlap extracts need.
    """
    return feed_quality.compute_arrival_lags(
        *read_tables(spark, data_dir, CARD_FEED, TRANSACTIONS)
    )


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find warehouse rows that violate any of the four foreign keys, which loads do not enforce.

    The ``problem`` column is ``no_value``, ``dangling`` or ``deleted_parent``.
    """
    return find_foreign_key_violations(
        EntityTables(*read_tables(spark, data_dir, *ENTITIES))
    )
