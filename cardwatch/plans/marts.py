"""Jobs that build exact and approximate data marts for analysts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import marts, sketches
from cardwatch.operators.blacklist import compact
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_FEED,
    ENTITIES,
    TERMINALS,
    TRANSACTIONS,
)
from cardwatch.sources.tables import (
    read_table,
    read_tables,
    new_scratch_path,
    write_table,
)


def warehouse_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize the five entity tables and write one row per transaction.

    Transactions with an unmatched foreign key are retained, with nulls for the missing attributes.
    """
    denormalized_df = marts.denormalize_transactions(
        _read_entity_tables(spark, data_dir)
    )
    return write_table(denormalized_df, new_scratch_path(spark, "wide-view"))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up transaction counts, declines and turnover by day, city and terminal type.

    ``depth`` ranges from 0 (grand total) to 3 and distinguishes a subtotal from a null city.
    """
    return marts.turnover_rollup(_read_entity_tables(spark, data_dir))


def blacklist_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a compacted blacklist with one row per passport, leaving the log unchanged.

    The log contains a full snapshot for every day, so it is poorly suited to lookups.
    """
    compacted_df = compact(*read_tables(spark, data_dir, BLACKLIST, BLACKLIST_FEED))
    return write_table(compacted_df, new_scratch_path(spark, "condensed-blacklist"))


def blacklisted_client_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warehouse clients with a blacklisted passport and their turnover since the block.

    Each client has one row summarizing their accounts, cards and successful transactions.
    """
    blacklist = read_table(spark, data_dir, BLACKLIST)
    return marts.compute_blocked_client_exposure(
        _read_entity_tables(spark, data_dir), blacklist
    )


def expiry_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active accounts whose contract or owner's passport expires within 30 days.

    Returns one row per account and reason, with a phone number so the owner can be notified
    before a rule fires.
    """
    return marts.find_expiring_accounts(_read_entity_tables(spark, data_dir))


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write card sketches per city and day, and estimate distinct cards over one and three days.

    Distinct counts are not additive across days, but sketches can be merged. Expect an error of
    about 1%.
    """
    daily_sketches = sketches.card_sketches(read_table(spark, data_dir, CARD_FEED))
    return sketches.active_cards(
        write_table(daily_sketches, new_scratch_path(spark, "card-sketches"))
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per city and operation type.

    Returns the median, 90th and 99th percentiles of successful transaction amounts, as a basis
    for setting limits.
    """
    return sketches.estimate_amount_quantiles(
        *read_tables(spark, data_dir, TRANSACTIONS, TERMINALS)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts, cards, clients and terminals that appear in at least 0.5% of feed rows.

    These heavy hitters are pooled accounts and placeholder values that skew rules and statistics.
    """
    return sketches.find_heavy_hitters(read_table(spark, data_dir, CARD_FEED))


def _read_entity_tables(spark: SparkSession, data_dir: str) -> marts.EntityTables:
    return marts.EntityTables(*read_tables(spark, data_dir, *ENTITIES))
