"""Jobs that normalize the feed into five entities and keep their tables up to date.

``latest_*`` returns the latest records per key in each extract, ``capture_*`` detects changes
against the target table, and ``merge_*`` applies them, writing the table after every extract. See
``cardwatch.operators.merge`` for the merge rules shared by all five entities.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.operators.history import build_version_history
from cardwatch.operators.latest import get_latest_per_key
from cardwatch.operators.merge import (
    INCREMENTAL,
    SNAPSHOT,
    MergePolicy,
    capture_backlog_changes,
    capture_overwritten_values,
)
from cardwatch.schemas import (
    ACCOUNTS,
    CARD_FEED,
    CARDS,
    CLIENTS,
    TERMINALS,
    TRANSACTIONS,
    Entity,
)
from cardwatch.sources.tables import (
    collect_distinct_days,
    read_table,
    read_tables,
    new_scratch_path,
    table_paths,
    write_table,
)
from cardwatch.warehouse.daily import merge_backlog
from cardwatch.warehouse.store import Store


def latest_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each terminal's latest type, city and address per extract."""
    return get_latest_per_key(read_table(spark, data_dir, CARD_FEED), TERMINALS)


def latest_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each card's latest account per extract."""
    return get_latest_per_key(read_table(spark, data_dir, CARD_FEED), CARDS)


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest version per extract."""
    return get_latest_per_key(read_table(spark, data_dir, CARD_FEED), TRANSACTIONS)


def latest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's latest expiry date and owner per extract."""
    return get_latest_per_key(read_table(spark, data_dir, CARD_FEED), ACCOUNTS)


def latest_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's latest name, birth date, passport and phone per extract."""
    return get_latest_per_key(read_table(spark, data_dir, CARD_FEED), CLIENTS)


def capture_terminal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed and missing terminals for each extract."""
    return _capture_entity_changes(spark, data_dir, TERMINALS)


def capture_card_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed and missing cards for each extract."""
    return _capture_entity_changes(spark, data_dir, CARDS)


def capture_transaction_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed and missing transactions for each extract."""
    return _capture_entity_changes(spark, data_dir, TRANSACTIONS)


def capture_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed and missing accounts for each extract."""
    return _capture_entity_changes(spark, data_dir, ACCOUNTS)


def capture_client_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the new, changed and missing clients for each extract."""
    return _capture_entity_changes(spark, data_dir, CLIENTS)


def merge_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into the terminals table and return the result."""
    return _merge_entity(spark, data_dir, TERMINALS)


def merge_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into the cards table and return the result."""
    return _merge_entity(spark, data_dir, CARDS)


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into the transactions table and return the result."""
    return _merge_entity(spark, data_dir, TRANSACTIONS)


def merge_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into the accounts table and return the result."""
    return _merge_entity(spark, data_dir, ACCOUNTS)


def merge_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every extract into the clients table and return the result."""
    return _merge_entity(spark, data_dir, CLIENTS)


def merge_transactions_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each extract's transactions, writing only changes and never deleting missing rows.

    This suits a long history, where transactions simply age out of the extracts.
    """
    return _merge_entity(spark, data_dir, TRANSACTIONS, INCREMENTAL)


def merge_clients_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge clients using null-safe comparison, so changes to or from null are detected.

    The default merge misses these if nothing else changes, e.g. when a first phone number is added.
    """
    return _merge_entity(spark, data_dir, CLIENTS, MergePolicy(null_safe=True))


def client_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each client's details with its validity period (SCD Type 2).

    One row per client and version. A client's periods are contiguous, and the last is open-ended.
    """
    history_df = build_version_history(read_table(spark, data_dir, CARD_FEED), CLIENTS)
    versions_df = history_df.withColumnsRenamed(
        {"version_from": "valid_from", "version_to": "valid_to"}
    )
    return write_table(versions_df, new_scratch_path(spark, "client-history"))


def client_overwrite_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of every client attribute overwritten by a load.

    One row per extract, client and column, for auditing when and how a record changed.
    """
    target_df, feed_df = read_tables(spark, data_dir, CLIENTS, CARD_FEED)
    return capture_overwritten_values(
        target_df, feed_df, CLIENTS, collect_distinct_days(feed_df)
    )


def _capture_entity_changes(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    target_df, feed_df = read_tables(spark, data_dir, entity, CARD_FEED)
    return capture_backlog_changes(
        target_df, feed_df, entity, collect_distinct_days(feed_df)
    )


def _merge_entity(
    spark: SparkSession, data_dir: str, entity: Entity, policy: MergePolicy = SNAPSHOT
) -> DataFrame:
    store = Store(spark, new_scratch_path(spark, entity.name))
    store.create([entity], table_paths(data_dir, entity))
    merge_backlog(store, entity, read_table(spark, data_dir, CARD_FEED), policy)
    return store.read(entity)
