"""Jobs that detect patterns missed by the daily rules and evaluate rule performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import patterns, rule_tuning
from cardwatch.operators.rules import find_fraud_hits
from cardwatch.schemas import CARD_FEED, CASE_VERDICTS
from cardwatch.sources.tables import read_table, read_tables


def history_sequence_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the sequence rules on the deduplicated history and flag hits the daily runs missed.

    A daily run misses patterns that span extracts or are interrupted by a duplicate row.
    """
    return patterns.find_historical_hits(read_table(spark, data_dir, CARD_FEED))


def client_multi_city_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions within an hour after one by the same client in another city.

    Covers all of the client's accounts. This extends rule 3, which only compares consecutive
    transactions on a single account.
    """
    return patterns.multi_city_hours(read_table(spark, data_dir, CARD_FEED))


def probing_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount-probing sequences of any length and duration.

    Returns one row per successful transaction that follows two or more declines with decreasing
    amounts. By comparison, rule 4 requires three declines within twenty minutes.
    """
    return patterns.find_probing_runs(read_table(spark, data_dir, CARD_FEED))


def account_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its account's rolling counts and turnover.

    Computes declines over 20 minutes, transaction counts over 1 and 24 hours, and successful
    amounts over 24 hours. These are common inputs to limits and models.
    """
    return patterns.account_velocity(read_table(spark, data_dir, CARD_FEED))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find charges duplicated under a new transaction ID within five minutes."""
    return patterns.find_duplicate_charges(read_table(spark, data_dir, CARD_FEED))


def operations_after_phone_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find successful transactions in the 24 hours after a phone change (possible takeovers)."""
    return patterns.find_successes_after_phone_change(
        read_table(spark, data_dir, CARD_FEED)
    )


def rule_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts the sequence rules would raise across a grid of thresholds.

    Returns one row per setting, so a change can be weighed against its review workload.
    """
    return rule_tuning.sweep_thresholds(read_table(spark, data_dir, CARD_FEED))


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall on resolved cases.

    Uses the latest resolved case for each transaction. Returns one row per rule.
    """
    feed, verdicts = read_tables(spark, data_dir, CARD_FEED, CASE_VERDICTS)
    return rule_tuning.compute_precision_recall(find_fraud_hits(feed), feed, verdicts)
