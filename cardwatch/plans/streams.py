"""Jobs that replay a data directory through a streaming query.

Each stream first backfills all days but the last in weekly batches, then stops. It is restarted
from its checkpoint and existing tables to process the last day. Each job returns the output
persisted after both runs.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cardwatch.plans.loads import get_initial_table_paths
from cardwatch.schemas import BLACKLIST_FEED, CARD_FEED, LANDING_FILES, Table
from cardwatch.sources.tables import read_tables, new_scratch_path
from cardwatch.streaming.blocked_passports import BlockedPassportAlerts
from cardwatch.streaming.clients import LiveClients
from cardwatch.streaming.declines import CardDeclineSessions, TerminalDeclinePeriods
from cardwatch.streaming.first_seen import ExpiryAlerts, TransactionVersions
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.job import StreamJob
from cardwatch.streaming.landing_pairs import PairAnnouncements
from cardwatch.streaming.replay import build_delivery_filters, replay
from cardwatch.streaming.sequences import AmountProbingAlerts, CityHopAlerts
from cardwatch.streaming.warehouse_load import WarehouseLoad


def stream_warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each complete extract into the existing warehouse on arrival and return the report."""
    job_factory = partial(WarehouseLoad, existing=get_initial_table_paths(data_dir))
    return _run_stream_job(job_factory, spark, data_dir, CARD_FEED, BLACKLIST_FEED)


def stream_landing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a notification once both workbooks in an office's pair have arrived."""
    return _run_stream_job(
        PairAnnouncements, spark, data_dir, LANDING_FILES, arrival="modified_at"
    )


def stream_transaction_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate transaction versions across overlapping extracts."""
    return _run_stream_job(TransactionVersions, spark, data_dir, CARD_FEED)


def stream_client_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert client records without letting late-arriving rows overwrite newer values."""
    return _run_stream_job(LiveClients, spark, data_dir, CARD_FEED)


def stream_expiry_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert once on each operation with an expired passport or an expired contract."""
    return _run_stream_job(ExpiryAlerts, spark, data_dir, CARD_FEED)


def stream_blocked_passport_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on operations with a blocked passport, even if the blacklist entry arrives later."""
    return _run_stream_job(
        BlockedPassportAlerts, spark, data_dir, CARD_FEED, BLACKLIST_FEED
    )


def stream_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the city-hop rule to the stream, across extract boundaries."""
    return _run_stream_job(CityHopAlerts, spark, data_dir, CARD_FEED)


def stream_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the amount-probing rule continuously, undisturbed by repeated rows."""
    return _run_stream_job(AmountProbingAlerts, spark, data_dir, CARD_FEED)


def stream_terminal_decline_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect terminals with three or more declines in a 20-minute sliding window."""
    return _run_stream_job(TerminalDeclinePeriods, spark, data_dir, CARD_FEED)


def stream_decline_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's declines to detect probing that never succeeds."""
    return _run_stream_job(CardDeclineSessions, spark, data_dir, CARD_FEED)


def _run_stream_job(
    job_factory: Callable[[Inbox, str], StreamJob],
    spark: SparkSession,
    data_dir: str,
    *input_tables: Table,
    arrival: str = "extract_date",
) -> DataFrame:
    input_dfs = read_tables(spark, data_dir, *input_tables)
    delivery_filters = build_delivery_filters(input_dfs[0], arrival)
    return replay(
        job_factory, input_dfs, new_scratch_path(spark, "stream"), delivery_filters
    ).result()
