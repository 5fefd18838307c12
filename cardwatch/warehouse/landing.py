"""The daily run: ingest workbooks from the offices' landing folders and update the fraud report.

Files are never moved or renamed. A file pair is marked as processed by a row in the warehouse's
``pair_log``, which is committed atomically with the pair's data, so no pair can be loaded twice.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    current_timestamp,
    isnotnull,
    isnull,
    sort_array,
    when,
)

from cardwatch.functions.times import day_array, day_literal, from_instant, time_literal
from cardwatch.operators.skew import has_key_hash, key_hash
from cardwatch.schemas import (
    BLACKLIST_SHEET,
    LOAD_LOG,
    TEXT,
    TRANSACTION_SHEET,
    Table,
    schema_of,
)
from cardwatch.session import run_in_parallel
from cardwatch.sources.landing import (
    FAILED,
    LOADED,
    PAIR_KEY,
    READY,
    REFUSED,
    with_file_metadata,
    get_unloaded_pairs,
)
from cardwatch.sources.tables import filter_by_extract_date, materialize, union_all
from cardwatch.sources.workbooks import Workbooks
from cardwatch.warehouse.daily import (
    DEFAULT_LOAD_OPTIONS,
    LoadOptions,
    get_daily_batches,
    get_loaded_days,
    next_run_time,
    write_day,
)
from cardwatch.warehouse.deliveries import (
    DELIVERIES,
    SHEET_CHECKSUM_KEY,
    compute_sheet_checksums,
)
from cardwatch.warehouse.store import Store

PAIR_LOG = Table("pair_log", schema_of(**LOAD_LOG.types(), stamp=TEXT, reason=TEXT))
MANUAL_LOAD_REASON = "loaded by hand"

_SHEETS = (TRANSACTION_SHEET, BLACKLIST_SHEET)
_FILES_PER_SCAN = 50_000
_PAIRS_PER_FILTER = 1000


def load_landing(
    warehouse: Store,
    files: DataFrame,
    external_log: DataFrame | None = None,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    launch_time: datetime | None = None,
) -> DataFrame:
    """Load all valid, pending file pairs and return this run's ``PAIR_LOG`` rows.

    All offices' pairs for one date form one batch. If that date or a later one is already loaded,
    the batch is a *supplement* and deletes nothing. A pair that is rejected by file name or fails
    to decode is logged with the reason and retried on the next run, without blocking other pairs.
    A pair whose rows were already ingested by ``load_day`` is only marked as loaded.

    Args:
        files: A ``landing_files`` table, e.g. from ``sources.landing.read_landing_folders``.
        external_log: A ``load_log`` table of earlier attempts made outside this warehouse.
        launch_time: The run time for all batches, overriding ``options.run_time``. Pairs that
            arrive after it, or whose day has not ended, are deferred to a later run.
    """
    log = warehouse.read(PAIR_LOG).select(*LOAD_LOG.columns)
    if external_log is not None:
        log = log.unionByName(external_log)
    pairs = get_unloaded_pairs(files, log)
    if launch_time:
        is_early = col("batch_date") >= day_literal(launch_time.date())
        has_arrived = col("arrived_at") <= time_literal(launch_time)
        pairs = pairs.where(has_arrived & ~is_early.eqNullSafe(True))
        launch_time = next_run_time(warehouse, launch_time)
    pairs = materialize(pairs, "pairs")
    decoded = run_in_parallel(
        warehouse.spark, (partial(_decode_files, files, pairs, s) for s in _SHEETS)
    )
    statuses = _mark_manually_loaded(
        _build_pair_statuses(pairs, decoded), decoded, warehouse
    )
    statuses = materialize(statuses, "outcomes")

    to_load = statuses.where(isnull("reason"))
    skipped = statuses.where(isnotnull("reason"))
    feeds = _exclude_pairs(decoded, skipped.where(col("status") != REFUSED))
    for day, pair_count in sorted(to_load.groupBy("batch_date").count().collect()):
        day_filter = col("batch_date") == day_literal(day)
        sheets = [filter_by_extract_date(feed, day) for feed in feeds]
        run_time = launch_time or next_run_time(warehouse, options.run_time(day))
        is_late = any(loaded_day >= day for loaded_day in get_loaded_days(warehouse))
        start_supplement = partial(warehouse.next_batch, f"{day} supplement")
        with (
            start_supplement() if is_late else warehouse.batch(day.isoformat())
        ) as batch:
            batch.entry.notes.update(
                pairs=str(pair_count), supplement=str(is_late).lower()
            )
            load_task = partial(
                write_day,
                batch,
                day,
                *sheets,
                run_time,
                _get_batch_options(options, is_late),
            )
            run_in_parallel(
                batch.spark,
                [load_task, partial(batch.add, PAIR_LOG, to_load.where(day_filter))],
            )

    if not skipped.isEmpty():
        with warehouse.next_batch("rejections") as batch:
            batch.add(PAIR_LOG, skipped)
    return statuses


def _decode_files(files: DataFrame, pairs: DataFrame, sheet: Table) -> DataFrame:
    """Decode the ready pairs' ``sheet`` files into typed rows, materialized and partitioned by day.

    A file that yields no rows gets a ``failure`` and a null ``extract_date`` instead. Files are
    selected with a literal filter on their path hashes, so no other file is opened or shuffled.
    """
    path_hashes = pairs.where(col("status") == READY).select(
        key_hash([f"{sheet.name}_path"])
    )
    hash_iter = (path_hash for (path_hash,) in path_hashes.toLocalIterator())

    def decode_and_materialize(selected_files: DataFrame) -> DataFrame:
        decoded = with_file_metadata(
            Workbooks.unpack(selected_files, sheet).rows_or_failures()
        )
        extract_date = when(isnull("failure"), col("batch_date")).alias("extract_date")
        feed = decoded.select(*PAIR_KEY, "failure", *sheet.columns, extract_date)
        return materialize(feed, "feed", ["extract_date"])

    chunks = []
    while hashes := list(islice(hash_iter, _FILES_PER_SCAN)):
        chunks.append(
            decode_and_materialize(files.where(has_key_hash(["file_path"], hashes)))
        )
    return union_all(chunks or [decode_and_materialize(files.limit(0))])


def _build_pair_statuses(pairs: DataFrame, decoded: list[DataFrame]) -> DataFrame:
    file_failures = union_all(
        df.where(isnull("extract_date")).select(*PAIR_KEY, "failure") for df in decoded
    )
    # A pair has two files, so collect_list holds at most two failures.
    failure_message = array_join(sort_array(collect_list("failure")), ", ")
    pair_failures = file_failures.groupBy(*PAIR_KEY).agg(
        failure_message.alias("failure")
    )
    is_refused = col("status") != READY
    has_failed = isnotnull("failure")
    return pairs.join(pair_failures, PAIR_KEY, "left").select(
        *PAIR_KEY,
        when(is_refused, REFUSED)
        .when(has_failed, FAILED)
        .otherwise(LOADED)
        .alias("status"),
        from_instant(current_timestamp()).alias("logged_at"),
        "stamp",
        when(is_refused, col("status")).otherwise(col("failure")).alias("reason"),
    )


def _mark_manually_loaded(
    statuses: DataFrame, decoded: list[DataFrame], warehouse: Store
) -> DataFrame:
    """Set ``reason`` on valid pairs whose sheets were all already loaded by ``load_day``."""
    manual_days = sorted(
        {
            day
            for entry, day in get_daily_batches(warehouse)
            if "pairs" not in entry.notes
        }
    )
    if not manual_days:
        return statuses
    manual_checksums = (
        warehouse.read(DELIVERIES).where(isnull("folder")).select(*SHEET_CHECKSUM_KEY)
    )
    landing_checksums = union_all(
        compute_sheet_checksums(
            df.where(array_contains(day_array(manual_days), col("extract_date"))), sheet
        )
        for df, sheet in zip(decoded, _SHEETS)
    )
    new_sheet_counts = (
        landing_checksums.join(manual_checksums, SHEET_CHECKSUM_KEY, "left_anti")
        .groupBy(*PAIR_KEY)
        .count()
    )
    is_loaded = array_contains(day_array(manual_days), col("batch_date")) & isnull(
        "count"
    )
    reason = coalesce("reason", when(is_loaded, MANUAL_LOAD_REASON))
    return (
        statuses.join(new_sheet_counts, PAIR_KEY, "left")
        .withColumn("reason", reason)
        .drop("count")
    )


def _exclude_pairs(decoded: list[DataFrame], pairs: DataFrame) -> list[DataFrame]:
    """Remove the rows that belong to ``pairs``.

    A load scans the result repeatedly, so a filter is used instead of an anti join when the number
    of pairs is small enough.
    """
    pair_key = concat_ws("/", *PAIR_KEY)
    excluded_keys = [
        key for (key,) in pairs.select(pair_key).take(_PAIRS_PER_FILTER + 1)
    ]
    if len(excluded_keys) > _PAIRS_PER_FILTER:
        return [df.join(pairs, PAIR_KEY, "left_anti") for df in decoded]
    return [df.where(~pair_key.isin(excluded_keys)) for df in decoded]


def _get_batch_options(options: LoadOptions, is_supplement: bool) -> LoadOptions:
    """Disable ``delete_missing`` for supplements, as late-arriving data is not a full snapshot."""
    delete_missing = options.merge_policy.delete_missing and not is_supplement
    return replace(
        options,
        merge_policy=replace(options.merge_policy, delete_missing=delete_missing),
    )
