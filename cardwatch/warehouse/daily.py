"""The daily load: atomically merge an extract and append to the blacklist log and fraud report."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardwatch.functions.times import SECOND, day_literal, due_at, time_literal
from cardwatch.operators import blacklist, report, rules
from cardwatch.operators.merge import SNAPSHOT, MergePolicy, merge, merge_delta
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_SHEET,
    CLIENTS,
    ENTITIES,
    REPORT,
    RULES,
    TRACED_REPORT,
    TRANSACTION_SHEET,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
    Entity,
)
from cardwatch.session import run_in_parallel, unsorted_writes
from cardwatch.sources.tables import filter_by_extract_date, literal_table, materialize
from cardwatch.warehouse.batch_log import LogEntry
from cardwatch.warehouse.control import record_control_totals
from cardwatch.warehouse.deliveries import (
    DELIVERIES,
    SHEET_CHECKSUM_KEY,
    compute_sheet_checksums,
)
from cardwatch.warehouse.staging import stage_by_day
from cardwatch.warehouse.store import Batch, Snapshot, Store

#: Callback that writes to an open batch, given a day and its extract.
DayWriter = Callable[[Batch, date, DataFrame], None]


@dataclass(frozen=True)
class LoadOptions:
    """Options for loading extracts.

    Attributes:
        merge_policy: Determines what counts as a change to an entity.
        rule_settings: Thresholds for the fraud rules.
        screen_blacklist: Whether rule 1 also reports transactions whose passport is in the
            blacklist log.
        control_totals: Whether each load stores control totals and fails if they do not balance.
        run_time: Maps an extract date to the timestamp used in the audit columns and the report.
            The default does not use wall-clock time, so rebuilding a warehouse is deterministic.
        audit: Pre-commit hook called with each batch after its writes. If it raises, the batch is
            aborted and the exception propagates to the caller.
    """

    merge_policy: MergePolicy = SNAPSHOT
    rule_settings: rules.RuleSettings = rules.DEFAULT_RULE_SETTINGS
    screen_blacklist: bool = False
    control_totals: bool = False
    run_time: Callable[[date], datetime] = due_at
    audit: Callable[[Batch], None] | None = None


DEFAULT_LOAD_OPTIONS = LoadOptions()


def open_warehouse(
    spark: SparkSession, root: str, existing: Mapping[str, str] | None = None
) -> Store:
    """Open the warehouse at ``root``. On first use, ``Store.create`` creates its eight tables."""
    return Store(spark, root).create(WAREHOUSE_TABLES, existing)


def load_day(
    warehouse: Store,
    day: date,
    extract: DataFrame,
    blacklist_sheet: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> bool:
    """Load one day's two extracts. Return False without writing if the day is already loaded.

    The extract is scanned several times, so it should be staged separately; see ``stage_by_day``.
    """
    if day in get_loaded_days(warehouse):
        return False
    run_time = next_run_time(warehouse, options.run_time(day))
    with warehouse.batch(day.isoformat()) as batch:
        write_day(batch, day, extract, blacklist_sheet, run_time, options)
    return True


def reload_day(
    warehouse: Store,
    day: date,
    corrected_extract: DataFrame,
    run_time: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> bool:
    """Apply a corrected extract for an already loaded day as a new batch on the current tables.

    Entities are merged and findings reported as usual. Existing report rows are not retracted, and
    the day's blacklist sheet is not logged again. Returns False without writing if the day has
    already been reloaded with this ``run_time``.
    """
    if day not in get_loaded_days(warehouse):
        raise ValueError(f"{day} has not been loaded, so there is nothing to correct")
    label = f"{day} reload {run_time.isoformat()}"
    if label in warehouse.labels:
        return False
    empty_blacklist = literal_table(warehouse.spark, BLACKLIST_SHEET.schema)
    with warehouse.batch(label) as batch:
        batch.entry.notes["reload"] = "true"
        write_day(
            batch,
            day,
            corrected_extract,
            empty_blacklist,
            next_run_time(warehouse, run_time),
            options,
        )
    return True


def is_extract_loaded(warehouse: Snapshot, day: date, extract: DataFrame) -> bool:
    """Return whether an identical extract was loaded for ``day`` and not corrected since."""
    batches = [
        entry for entry, loaded_day in get_daily_batches(warehouse) if loaded_day == day
    ]
    last_reload = max(
        (entry.number for entry in batches if "reload" in entry.notes), default=0
    )
    deliveries = warehouse.read(DELIVERIES).where(col("batch") >= last_reload)
    checksums = compute_sheet_checksums(
        extract.withColumn("extract_date", day_literal(day)), TRANSACTION_SHEET
    )
    if checksums.isEmpty():
        day_deliveries = deliveries.where(col("batch_date") == day_literal(day))
        return (
            bool(batches)
            and day_deliveries.where(col("kind") == TRANSACTION_SHEET.name).isEmpty()
        )
    return checksums.join(deliveries, SHEET_CHECKSUM_KEY, "left_anti").isEmpty()


def load_backlog(
    warehouse: Store,
    feed: DataFrame,
    blacklist_feed: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> list[date]:
    """Load a feed's pending extracts, oldest first, and return their dates.

    Each feed is scanned once, regardless of the number of pending days.
    """
    loaded_days = get_loaded_days(warehouse)
    staging_tasks = (
        partial(stage_by_day, df, loaded_days) for df in (feed, blacklist_feed)
    )
    with unsorted_writes(feed.sparkSession):
        (feed, days), (blacklist_feed, _) = run_in_parallel(
            warehouse.spark, staging_tasks
        )
    for day in days:
        load_day(
            warehouse,
            day,
            filter_by_extract_date(feed, day),
            filter_by_extract_date(blacklist_feed, day),
            options,
        )
    return days


def get_daily_batches(store: Snapshot) -> list[tuple[LogEntry, date]]:
    """Return the log entry and extract date of each daily load, in commit order."""
    loads = (entry for entry in store.log if "day" in entry.notes)
    return [(entry, date.fromisoformat(entry.notes["day"])) for entry in loads]


def get_loaded_days(store: Snapshot) -> list[date]:
    return sorted({day for _, day in get_daily_batches(store)})


def next_run_time(warehouse: Snapshot, requested: datetime) -> datetime:
    """Return ``requested``, advanced if needed so that run times are strictly increasing."""
    previous = warehouse.note("run_time")
    requested = requested.replace(tzinfo=None)
    return (
        max(requested, datetime.fromisoformat(previous) + SECOND)
        if previous
        else requested
    )


def write_day(
    batch: Batch,
    day: date,
    extract: DataFrame,
    blacklist_sheet: DataFrame,
    run_time: datetime,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Write all eight tables for one day to an open batch and record the sheet checksums."""
    extract = extract.withColumn("extract_date", day_literal(day))
    blacklist_sheet = blacklist_sheet.withColumn("extract_date", day_literal(day))
    blacklist_entries = blacklist.to_log_entries(
        blacklist_sheet, time_literal(run_time)
    )
    checksums = compute_sheet_checksums(extract, TRANSACTION_SHEET).union(
        compute_sheet_checksums(blacklist_sheet, BLACKLIST_SHEET)
    )
    blocked_passports = None
    if options.screen_blacklist:
        blocked_passports = blacklist.get_blocked_passports(
            batch.read(BLACKLIST).unionByName(blacklist_entries)
        )

    def write_entity(entity: Entity) -> None:
        _write_merged(batch, entity, extract, run_time, options.merge_policy)
        if entity is TRANSACTIONS and options.control_totals:
            record_control_totals(batch, day, extract)

    def detect_fraud() -> DataFrame:
        hits = rules.find_fraud_hits(
            extract, options.rule_settings, per=(), blocks=blocked_passports
        )
        return materialize(report.get_latest_hits(hits, per=()), "findings")

    def write_clients_and_report() -> None:
        findings, _ = run_in_parallel(
            batch.spark, [detect_fraud, partial(write_entity, CLIENTS)]
        )
        candidates = report.with_client_details(
            findings, batch.read(CLIENTS), time_literal(run_time)
        )
        new_findings = report.unreported(
            candidates, batch.read_since(REPORT, findings.select("event_dt"))
        )
        batch.add(
            TRACED_REPORT, new_findings.withColumn("extract_date", day_literal(day))
        )

    write_tasks = [
        write_clients_and_report,
        *(
            partial(write_entity, entity)
            for entity in ENTITIES
            if entity is not CLIENTS
        ),
        partial(batch.add, BLACKLIST, blacklist_entries),
        partial(
            batch.add,
            DELIVERIES,
            checksums.withColumn("batch", lit(batch.entry.number)),
        ),
        partial(batch.replace, RULES, rules.build_rule_lookup(batch.spark)),
    ]
    with unsorted_writes(extract.sparkSession):
        run_in_parallel(batch.spark, write_tasks)
    batch.entry.notes.update(day=day.isoformat(), run_time=run_time.isoformat())
    if options.audit:
        options.audit(batch)


def merge_backlog(
    store: Store,
    entity: Entity,
    feed: DataFrame,
    policy: MergePolicy = SNAPSHOT,
    audit: DayWriter | None = None,
) -> None:
    """Merge pending extracts into a dedicated store for one entity, one batch per extract.

    ``audit`` is called after each merge and before the batch is committed.
    """

    def write(batch: Batch, day: date, extract: DataFrame) -> None:
        _write_merged(batch, entity, extract, due_at(day), policy)
        if audit:
            audit(batch, day, extract)

    required_columns = dict.fromkeys(
        ["extract_date", entity.event_time, *entity.fed_from.values()]
    )
    _write_pending_days(store, feed.select(*required_columns), write)


def append_blacklist_backlog(store: Store, blacklist_feed: DataFrame) -> None:
    """Append pending sheets to a dedicated blacklist log store, one batch per sheet."""

    def write(batch: Batch, day: date, sheet: DataFrame) -> None:
        batch.add(BLACKLIST, blacklist.to_log_entries(sheet, time_literal(due_at(day))))

    _write_pending_days(store, blacklist_feed, write)


def append_report_backlog(store: Store, candidates: DataFrame) -> None:
    """Append unreported findings to a dedicated report store, one batch per pending extract."""

    def write(batch: Batch, _: date, findings: DataFrame) -> None:
        reported = batch.read_since(REPORT, findings.select("event_dt"))
        batch.add(TRACED_REPORT, report.unreported(findings, reported))

    _write_pending_days(store, candidates, write)


def _write_pending_days(store: Store, feed: DataFrame, write: DayWriter) -> None:
    staged, days = stage_by_day(feed, get_loaded_days(store))
    for day in days:
        with store.batch(day.isoformat()) as batch:
            write(batch, day, filter_by_extract_date(staged, day))
            batch.entry.notes["day"] = day.isoformat()


def _write_merged(
    batch: Batch,
    entity: Entity,
    extract: DataFrame,
    run_time: datetime,
    policy: MergePolicy,
) -> None:
    """Merge an extract into an entity's table.

    ``delete_missing`` updates the timestamp of every missing row, so the table is rewritten.
    Otherwise, only changed rows are written.
    """
    if policy.delete_missing:
        batch.rewrite(
            entity, lambda target: merge(target, extract, entity, run_time, policy)
        )
    else:
        batch.add(
            entity, merge_delta(batch.read(entity), extract, entity, run_time, policy)
        )
