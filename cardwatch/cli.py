"""Load card transactions into a warehouse and report fraud."""

from __future__ import annotations

import argparse
import os
import re
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from cardwatch.functions.times import due_at
from cardwatch.operators.merge import MergePolicy
from cardwatch.operators.report import LISTING_ORDER
from cardwatch.operators.rules import DEFAULT_RULE_SETTINGS, RuleSettings
from cardwatch.plans import discover_jobs
from cardwatch.schemas import (
    BLACKLIST_SHEET,
    REPORT,
    TRACED_REPORT,
    TRANSACTION_SHEET,
    WAREHOUSE_TABLES,
)
from cardwatch.session import build_session
from cardwatch.sources.csv_extracts import CRLF, LINE_FEED, UnreadableExtract
from cardwatch.sources.extracts import read_extract
from cardwatch.sources.files import exists
from cardwatch.sources.landing import LOADED, READY, check_folders, read_landing_folders
from cardwatch.sources.tables import materialize, table_paths, write_table
from cardwatch.streaming.blocked_passports import BlockedPassportAlerts
from cardwatch.streaming.clients import LiveClients
from cardwatch.streaming.declines import CardDeclineSessions, TerminalDeclinePeriods
from cardwatch.streaming.first_seen import ExpiryAlerts, TransactionVersions
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.landing_pairs import PairAnnouncements
from cardwatch.streaming.sequences import AmountProbingAlerts, CityHopAlerts
from cardwatch.streaming.warehouse_load import WarehouseLoad
from cardwatch.warehouse.accounting import (
    ShrinkageGuard,
    ShrinkingWarehouse,
    compute_table_counts,
)
from cardwatch.warehouse.archive import RETENTION_DAYS, archive_aged_rows
from cardwatch.warehouse.control import CONTROL_TOTALS, UnbalancedLoad
from cardwatch.warehouse.daily import (
    LoadOptions,
    is_extract_loaded,
    load_day,
    next_run_time,
    open_warehouse,
    reload_day,
)
from cardwatch.warehouse.deliveries import DELIVERIES
from cardwatch.warehouse.landing import PAIR_LOG, load_landing
from cardwatch.warehouse.listing import publish_listing
from cardwatch.warehouse.store import Snapshot, Store

TABLES = {
    table.name: table
    for table in (*WAREHOUSE_TABLES, PAIR_LOG, DELIVERIES, CONTROL_TOTALS)
}
STREAMS = {
    "warehouse_load": WarehouseLoad,
    "landing_pairs": PairAnnouncements,
    "transaction_dedup": TransactionVersions,
    "client_upsert": LiveClients,
    "expiry_alerts": ExpiryAlerts,
    "blocked_passport_alerts": BlockedPassportAlerts,
    "city_hop": CityHopAlerts,
    "amount_probing": AmountProbingAlerts,
    "terminal_decline_windows": TerminalDeclinePeriods,
    "decline_sessions": CardDeclineSessions,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


class Refusal(Exception):
    """Something that the user has to put right. It is reported in one line, with exit status 1."""


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    try:
        args.command(
            SparkSession.getActiveSession() or build_session(args.master), args
        )
    except (Refusal, ShrinkingWarehouse, UnbalancedLoad, UnreadableExtract) as reason:
        print(f"cardwatch: {reason}", file=sys.stderr)
        return 1
    return 0


def adopt(spark: SparkSession, args: argparse.Namespace) -> None:
    """Start a warehouse from existing dwh_<table>.parquet tables, which must stay in place."""
    if Store(spark, args.warehouse).log:
        raise Refusal(f"there already is a warehouse at {args.warehouse}")
    paths = table_paths(args.data_dir, *WAREHOUSE_TABLES)
    existing = {name: path for name, path in paths.items() if exists(spark, path)}
    if not existing:
        raise Refusal(f"there are no warehouse tables in {args.data_dir}")
    open_warehouse(spark, args.warehouse, existing)
    print(f"Adopted {', '.join(existing)}")


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load one day's transactions and blacklist, given as .xlsx, .parquet or CSV."""
    day = args.date or _parse_filename_date(args.transactions, args.blacklist)
    _require_paths(spark, args.transactions, args.blacklist)
    # A load scans its extract several times, so the extract is parsed once beforehand.
    extract = read_extract(spark, args.transactions, TRANSACTION_SHEET, args.row_end)
    extract = materialize(extract, "extract")
    blacklist = read_extract(spark, args.blacklist, BLACKLIST_SHEET, args.row_end)
    warehouse = open_warehouse(spark, args.warehouse)
    options = _build_load_options(args)
    if load_day(warehouse, day, extract, blacklist, options):
        print(f"Loaded {day}")
    elif is_extract_loaded(warehouse, day, extract):
        print(f"{day} is loaded already; nothing was changed")
    elif args.reload:
        run_time = next_run_time(warehouse, options.run_time(day))
        reload_day(warehouse, day, extract, run_time, options)
        print(f"Reloaded {day}")
    else:
        raise Refusal(
            f"{day} was loaded with other transactions; give --reload to apply these"
        )


def launch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Find, check and load all pairs of workbooks that wait in a landing folder."""
    _require_paths(spark, args.landing)
    files = read_landing_folders(spark, args.landing)
    if args.one_pair and (
        fault := check_folders(files).where(col("status") != READY).first()
    ):
        raise Refusal(f"folder {fault.folder}: {fault.status}")
    warehouse = open_warehouse(spark, args.warehouse)
    outcomes = load_landing(warehouse, files, options=_build_load_options(args))
    _print(
        outcomes.groupBy("status", "reason").count().orderBy("status", "reason"), args
    )
    if not outcomes.where(col("status") != LOADED).isEmpty():
        raise Refusal(
            f"some pairs were not loaded; the table {PAIR_LOG.name} lists them"
        )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Process the Parquet files that have arrived in <inbox>/<table>, once or continuously."""
    inbox = Inbox(spark, args.inbox, args.files_per_trigger)
    streaming_job = STREAMS[args.name](inbox, args.root)
    if args.compact:
        streaming_job.compact()
    if args.every:
        streaming_job.start(processingTime=args.every).awaitTermination()
    else:
        streaming_job.catch_up()
    _print_or_write(streaming_job.result(), args)


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the newest lines of the fraud report, or publish all of it."""
    findings = _open_snapshot(spark, args).read(REPORT)
    if args.output:
        publish_listing(findings, args.output)
    else:
        _print(findings.orderBy(*map(desc, LISTING_ORDER)), args)


def show(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print or export a stored table."""
    _print_or_write(_open_snapshot(spark, args).read(TABLES[args.table]), args)


def status(spark: SparkSession, args: argparse.Namespace) -> None:
    """Account for what the last loads did to each table."""
    order = ("run_ts", "batch_date", "table_name")
    counts = compute_table_counts(_open_snapshot(spark, args), args.loads, order)
    _print_or_write(counts.orderBy(*order).drop("run_ts"), args)


def compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fold what loads have added into whole tables, in buckets if large. No row changes."""
    _open_warehouse(spark, args).compact(
        (TABLES | {REPORT.name: TRACED_REPORT}).values()
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move aged deleted transactions, and deleted rows that nothing refers to, to an archive."""
    root = _open_warehouse(spark, args).root
    archive_aged_rows(spark, root, args.archive, args.today, args.retention_days)


def superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the folders that only earlier versions of the tables need. Nothing is removed."""
    for folder in _open_snapshot(spark, args).superseded_folders():
        print(folder)


def job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one of the ready-made jobs on a folder of Parquet tables."""
    _require_paths(spark, args.data_dir)
    _print_or_write(discover_jobs()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cardwatch", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument("--rows", type=int, default=50, help="the most rows to print")
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Command, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        words = {"help": run.__doc__, "description": run.__doc__}
        own = commands.add_parser(run.__name__, parents=shared, **words)
        own.set_defaults(command=run)
        return own

    loading = _build_load_parser()
    reading = argparse.ArgumentParser(add_help=False)
    reading.add_argument("warehouse", type=_location)
    reading.add_argument(
        "--as-of", metavar="BATCH", help="an earlier batch, such as 2024-03-01"
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output", type=_location, help="write all rows to this new folder"
    )

    own = command(adopt)
    own.add_argument("warehouse", type=_location)
    own.add_argument("data_dir", type=_location)
    own = command(load, loading)
    own.add_argument("transactions", type=_location)
    own.add_argument("blacklist", type=_location)
    own.add_argument(
        "--date", type=date.fromisoformat, help="if the names have no DDMMYYYY stamp"
    )
    own.add_argument(
        "--reload", action="store_true", help="apply a correction to a loaded day"
    )
    crlf = {
        "dest": "row_end",
        "action": "store_const",
        "const": CRLF,
        "default": LINE_FEED,
    }
    own.add_argument("--crlf", **crlf, help="CSV rows end in CRLF, as on Windows")
    own = command(launch, loading)
    own.add_argument("landing", type=_location)
    own.add_argument(
        "--one-pair", action="store_true", help="refuse a folder with a backlog"
    )
    own = command(stream, output)
    own.add_argument("name", choices=STREAMS, metavar="name", help="%(choices)s")
    own.add_argument("inbox", type=_location)
    own.add_argument(
        "root", type=_location, help="where the checkpoint and the results are kept"
    )
    own.add_argument(
        "--every", metavar="INTERVAL", help="keep running, such as '5 minutes'"
    )
    own.add_argument(
        "--files-per-trigger", type=int, metavar="N", help="bound each micro-batch"
    )
    own.add_argument(
        "--compact", action="store_true", help="first fold earlier micro-batches"
    )
    command(report, reading, output)
    command(show, reading, output).add_argument("table", choices=TABLES)
    command(status, reading, output).add_argument(
        "--loads", type=int, default=1, metavar="N"
    )
    command(compact).add_argument("warehouse", type=_location)
    own = command(archive)
    own.add_argument("warehouse", type=_location)
    own.add_argument("archive", type=_location, help="created if it does not exist")
    own.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    own.add_argument("--retention-days", type=int, default=RETENTION_DAYS, metavar="N")
    command(superseded, reading)
    own = command(job, output)
    own.add_argument(
        "name", choices=sorted(discover_jobs()), metavar="name", help="%(choices)s"
    )
    own.add_argument("data_dir", type=_location)
    return parser


def _build_load_parser() -> argparse.ArgumentParser:
    loading = argparse.ArgumentParser(add_help=False)
    loading.add_argument(
        "warehouse", type=_location, help="created if it does not exist"
    )
    for flag, meaning in {
        "--incremental": "absence from an extract deletes nothing",
        "--null-safe": "a value that is only added or cleared counts as a change",
        "--screen-blacklist": "also report operations on blacklisted passports",
        "--control-totals": "store each load's control totals, and refuse it unless they balance",
        "--wall-clock": "stamp rows with the current UTC time, not with the load's due time",
    }.items():
        loading.add_argument(flag, action="store_true", help=meaning)
    for limit in ("hop_minutes", "probing_minutes", "probing_declines"):
        flag = f"--{limit.replace('_', '-')}"
        default = getattr(DEFAULT_RULE_SETTINGS, limit)
        loading.add_argument(
            flag, type=int, default=default, help="default: %(default)s"
        )
    loading.add_argument(
        "--max-shrinkage",
        type=float,
        metavar="SHARE",
        help="refuse a load that leaves an entity with this much fewer live rows, such as 0.3",
    )
    return loading


def _location(path: str) -> str:
    return path.rstrip("/") if "://" in path else os.path.abspath(path)


def _require_paths(spark: SparkSession, *paths: str) -> None:
    for path in paths:
        if not exists(spark, path):
            raise Refusal(f"{path} does not exist")


def _parse_filename_date(*paths: str) -> date:
    names = map(os.path.basename, paths)
    try:
        ((stamp,),) = {tuple(re.findall(r"_([0-9]{8})\b", name)) for name in names}
        return datetime.strptime(stamp, "%d%m%Y").date()
    except ValueError:
        raise Refusal(
            "the two names do not share a DDMMYYYY stamp; give --date"
        ) from None


def _build_load_options(args: argparse.Namespace) -> LoadOptions:
    def now(_: date) -> datetime:
        return datetime.now(UTC).replace(microsecond=0, tzinfo=None)

    return LoadOptions(
        merge_policy=MergePolicy(
            null_safe=args.null_safe, delete_missing=not args.incremental
        ),
        rule_settings=RuleSettings(
            args.hop_minutes, args.probing_minutes, args.probing_declines
        ),
        screen_blacklist=args.screen_blacklist,
        control_totals=args.control_totals,
        run_time=now if args.wall_clock else due_at,
        audit=(
            None if args.max_shrinkage is None else ShrinkageGuard(args.max_shrinkage)
        ),
    )


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Store:
    warehouse = Store(spark, args.warehouse)
    if not warehouse.log:
        raise Refusal(f"there is no warehouse at {args.warehouse}")
    return warehouse


def _open_snapshot(spark: SparkSession, args: argparse.Namespace) -> Snapshot:
    warehouse = _open_warehouse(spark, args)
    if args.as_of and args.as_of not in warehouse.labels:
        raise Refusal(
            f"there is no batch {args.as_of}; the last is {warehouse.labels[-1]}"
        )
    return warehouse.as_of(args.as_of) if args.as_of else warehouse


def _print(rows: DataFrame, args: argparse.Namespace) -> None:
    rows.show(args.rows, truncate=False)


def _print_or_write(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        write_table(rows, args.output)
    else:
        _print(rows, args)
