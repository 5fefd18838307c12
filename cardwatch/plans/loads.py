"""Jobs that load the warehouse and publish its report."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from cardwatch.functions.times import day_of
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_FEED,
    ENTITIES,
    LANDING_FILES,
    LOAD_LOG,
    REPORT,
    TRANSACTIONS,
)
from cardwatch.sources.landing import get_scheduled_run_times
from cardwatch.sources.tables import (
    collect_distinct_days,
    filter_by_extract_date,
    read_table,
    read_tables,
    new_scratch_path,
    table_paths,
    union_all,
)
from cardwatch.warehouse.accounting import compute_table_counts
from cardwatch.warehouse.archive import archive_aged_rows, archive_table
from cardwatch.warehouse.control import CONTROL_TOTALS, record_control_totals
from cardwatch.warehouse.daily import (
    LoadOptions,
    append_blacklist_backlog,
    load_backlog,
    load_day,
    merge_backlog,
    open_warehouse,
)
from cardwatch.warehouse.landing import load_landing
from cardwatch.warehouse.listing import publish_listing
from cardwatch.warehouse.staging import stage_by_day
from cardwatch.warehouse.store import Batch, Store

logger = logging.getLogger(__name__)

_ARCHIVE_STATUS_COLUMNS = ("table_name", "key_value", "archived")


class InjectedFailure(Exception):
    """Raised deliberately to test recovery from a failed load."""


def get_initial_table_paths(data_dir: str) -> dict[str, str]:
    """Return the paths of the initial warehouse tables in ``data_dir``."""
    return table_paths(data_dir, *ENTITIES, BLACKLIST, REPORT)


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the oldest pending extract on top of the initial tables and return the full report.

    Merges the five entity tables, appends to the blacklist log, overwrites the rule dictionary,
    and appends new findings to the report.
    """
    return _load_oldest_extract(spark, data_dir, LoadOptions())


def screened_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load, also reporting transactions on blacklisted passports under rule 1.

    Screening includes the current day's blacklist sheet. A block applies from the start of its
    effective date.
    """
    return _load_oldest_extract(spark, data_dir, LoadOptions(screen_blacklist=True))


def replay_from_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the extracts alone and return its report.

    Days are loaded incrementally, oldest first. Run times are derived from the extract dates, so
    a rebuild after data loss or a rule change is reproducible.
    """
    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_backlog(warehouse, *read_tables(spark, data_dir, CARD_FEED, BLACKLIST_FEED))
    return warehouse.read(REPORT)


def backlog_load_with_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all extracts, fail in the last batch, restart, and return row counts per batch.

    Tests worst-case recovery: the failure is injected after the batch is written but before it
    is logged.
    """
    feed, blacklist_feed = read_tables(spark, data_dir, CARD_FEED, BLACKLIST_FEED)
    staged_feed, days = stage_by_day(feed)
    labels_to_fail = [day.isoformat() for day in days[-1:]]
    root = new_scratch_path(spark, "warehouse")

    def fail_on_last_batch(batch: Batch) -> None:
        if batch.entry.label in labels_to_fail:
            raise InjectedFailure(batch.entry.label)

    try:
        warehouse = open_warehouse(spark, root, get_initial_table_paths(data_dir))
        for day in days:
            daily_feeds = filter_by_extract_date(
                staged_feed, day
            ), filter_by_extract_date(blacklist_feed, day)
            load_day(
                warehouse, day, *daily_feeds, LoadOptions(audit=fail_on_last_batch)
            )
    except InjectedFailure as exc:
        logger.info("Stopped in batch %s as planned; restarting", exc)
    restarted_warehouse = open_warehouse(spark, root)
    load_backlog(restarted_warehouse, feed, blacklist_feed)
    return compute_table_counts(restarted_warehouse)


def landing_folder_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pending workbook pairs into a new warehouse and return its report.

    Pairs from all offices are batched by date. Incomplete, duplicated or unreadable pairs are
    logged with the reason and do not block other pairs.
    """
    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    load_landing(warehouse, *read_tables(spark, data_dir, LANDING_FILES, LOAD_LOG))
    return warehouse.read(REPORT)


def late_office_supplement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate daily 06:00 runs as workbooks arrive and return row counts per batch.

    A pair that arrives after its date was loaded is treated as a supplement: it does not delete
    other offices' rows, and gets the timestamp of the run that picked it up.
    """
    files, load_log = read_tables(spark, data_dir, LANDING_FILES, LOAD_LOG)
    warehouse = open_warehouse(spark, new_scratch_path(spark, "warehouse"))
    for launch_time in get_scheduled_run_times(files, load_log):
        load_landing(warehouse, files, load_log, launch_time=launch_time)
    metadata_columns = ("run_ts", "batch_date", "table_name", "supplement", "pairs")
    return compute_table_counts(warehouse, described_by=metadata_columns)


def load_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each extract's transactions and reconcile source and target row counts and amounts."""
    store = Store(spark, new_scratch_path(spark, "transactions"))
    store.create([TRANSACTIONS], table_paths(data_dir, TRANSACTIONS))
    feed = read_table(spark, data_dir, CARD_FEED)
    merge_backlog(store, TRANSACTIONS, feed, audit=record_control_totals)
    return store.read(CONTROL_TOTALS)


def warehouse_archival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive warehouse rows past their retention period and return each row's archive status.

    Age is measured as of the date of the last load that inserted a transaction.
    """
    root = new_scratch_path(spark, "warehouse")
    archive_root = new_scratch_path(spark, "archive")
    transactions = open_warehouse(spark, root, get_initial_table_paths(data_dir)).read(
        TRANSACTIONS
    )
    (as_of_date,) = transactions.select(F.max(day_of("create_dt"))).first()
    archive_aged_rows(spark, root, archive_root, as_of_date or date.max)
    warehouse = Store(spark, root)
    archive = Store(spark, archive_root)
    return union_all(
        df.select(lit(entity.name), entity.id_column, lit(is_archived)).toDF(
            *_ARCHIVE_STATUS_COLUMNS
        )
        for entity in ENTITIES
        for is_archived, df in {
            False: warehouse.read(entity),
            True: archive.read(archive_table(entity)),
        }.items()
    )


def blacklist_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each daily blacklist sheet to the log and return the log.

    The log is an audit trail of what was sent and when, so it retains resent and invalid entries.
    """
    store = Store(spark, new_scratch_path(spark, "blacklist"))
    store.create([BLACKLIST], table_paths(data_dir, BLACKLIST))
    append_blacklist_backlog(store, read_table(spark, data_dir, BLACKLIST_FEED))
    return store.read(BLACKLIST)


def report_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the report with line numbers, partitioned by report date.

    Rows are ordered by load time, then event time, so line numbers stay stable across loads.
    """
    return publish_listing(
        read_table(spark, data_dir, REPORT), new_scratch_path(spark, "listing")
    )


def _load_oldest_extract(
    spark: SparkSession, data_dir: str, options: LoadOptions
) -> DataFrame:
    feed, blacklist_feed = read_tables(spark, data_dir, CARD_FEED, BLACKLIST_FEED)
    warehouse = open_warehouse(
        spark, new_scratch_path(spark, "warehouse"), get_initial_table_paths(data_dir)
    )
    if day := min(collect_distinct_days(feed), default=None):
        load_backlog(
            warehouse,
            filter_by_extract_date(feed, day),
            filter_by_extract_date(blacklist_feed, day),
            options,
        )
    return warehouse.read(REPORT)
