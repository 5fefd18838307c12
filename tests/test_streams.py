from __future__ import annotations

import shutil
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr

from cardwatch.functions.banking import DECLINE
from cardwatch.plans import streams_sql
from cardwatch.schemas import BLACKLIST_FEED, CARD_FEED, LANDING_FILES, TRANSACTIONS
from cardwatch.session import session_settings
from cardwatch.sources import files
from cardwatch.sources.tables import read_tables
from cardwatch.streaming.blocked_passports import BlockedPassportAlerts
from cardwatch.streaming.clients import LiveClients
from cardwatch.streaming.declines import (
    CLOSED_SESSIONS,
    CardDeclineSessions,
    TerminalDeclinePeriods,
)
from cardwatch.streaming.first_seen import ExpiryAlerts, TransactionVersions
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.landing_pairs import PairAnnouncements
from cardwatch.streaming.replay import build_delivery_filters
from cardwatch.streaming.sequences import (
    LATE_OPERATIONS,
    AmountProbingAlerts,
    CityHopAlerts,
)
from cardwatch.streaming.warehouse_load import RECEIPTS, WarehouseLoad
from tests.support.awkward import EXTRACT_DATES
from tests.support.plans import (
    NO_BROADCAST_OR_COALESCE_CONF,
    count_shuffled_or_written_rows,
)
from tests.support.sql import assert_matches_sql
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
)

STREAMS = {
    PairAnnouncements: (streams_sql.PAIR_NOTIFICATIONS, [LANDING_FILES]),
    TransactionVersions: (streams_sql.TRANSACTION_VERSIONS, [CARD_FEED]),
    LiveClients: (streams_sql.LIVE_CLIENTS, [CARD_FEED]),
    ExpiryAlerts: (streams_sql.EXPIRY_ALERTS, [CARD_FEED]),
    BlockedPassportAlerts: (
        streams_sql.BLOCKED_OPERATIONS,
        [CARD_FEED, BLACKLIST_FEED],
    ),
    CityHopAlerts: (streams_sql.CITY_HOP_ALERTS, [CARD_FEED]),
    AmountProbingAlerts: (streams_sql.PROBING_ALERTS, [CARD_FEED]),
    TerminalDeclinePeriods: (streams_sql.DECLINE_PERIODS, [CARD_FEED]),
    CardDeclineSessions: (streams_sql.DECLINE_SESSIONS, [CARD_FEED]),
}


@pytest.fixture
def restart(spark, tmp_path):
    """Return a factory that creates a new job instance with the same inbox and persisted state."""
    return lambda job_class: job_class(
        Inbox(spark, str(tmp_path / "inbox")), str(tmp_path / "job")
    )


def send_rows(job, *rows):
    job.deliver(make_feed_df(job.spark, *rows))
    job.catch_up()
    return job


def crash_once_stored(publish, *arguments):
    publish(*arguments)
    raise OSError("made-up crash")


@pytest.mark.parametrize("kind", STREAMS, ids=lambda job_class: job_class.__name__)
def test_result_matches_sql_after_split_extract_and_two_crashes(
    spark, awkward_data, restart, kind
):
    """Simulate one crash just before a micro-batch commit and another just after."""
    sql, input_tables = STREAMS[kind]
    input_dfs = read_tables(spark, awkward_data, *input_tables)
    _, second_date, _, last_date = EXTRACT_DATES
    if input_tables == [LANDING_FILES]:
        is_early, is_last = expr(f"modified_at < '{second_date}'"), expr(
            f"modified_at >= '{last_date}'"
        )
    else:
        is_early = expr(f"extract_date < DATE '{second_date}' + pmod(hash(*), 2)")
        is_last = expr(f"extract_date = '{last_date}'")
    crash_scenarios = [
        (is_early, partial(crash_once_stored, lambda *_: None)),
        (~is_early & ~is_last, partial(crash_once_stored, files.publish)),
    ]
    for delivery_filter, failing_publish in crash_scenarios:
        job = restart(kind)
        job.deliver(*(df.where(delivery_filter) for df in input_dfs))
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(files, "publish", failing_publish)
            with pytest.raises(StreamingQueryException, match="made-up crash"):
                job.catch_up()
        restart(kind).catch_up()
    job = restart(kind)
    job.deliver(*(df.where(is_last) for df in input_dfs))
    job.catch_up()
    assert_matches_sql(restart(kind).result(), sql, awkward_data)


def test_long_backlog_is_replayed_in_weekly_batches_covering_all_dates(spark):
    feed_df = make_feed_df(
        spark, *(operation(on=day_number) for day_number in range(2, 36, 2))
    )
    all_dates_df = make_feed_df(
        spark, *(operation(on=day_number) for day_number in range(1, 41))
    )
    delivery_filters = build_delivery_filters(feed_df)
    assert [feed_df.where(predicate).count() for predicate in delivery_filters] == [
        7,
        7,
        2,
        1,
    ]
    assert [
        all_dates_df.where(predicate).count() for predicate in delivery_filters
    ] == [15, 14, 4, 7]


def test_city_hop_alert_is_provisional_until_late_data_cutoff(restart):
    north_row = operation("10:00")
    south_row = operation("10:30", city="South")
    job = send_rows(restart(CityHopAlerts), north_row, south_row)
    assert collect_sorted_column(job.provisional(), "event_dt") == [at("10:30")]
    assert job.store.read(job.alerts).isEmpty()

    within_cutoff_row = operation("10:10", city="South", extract_date=day(3))
    past_cutoff_row = operation("10:05", city="West", extract_date=day(4))
    job = send_rows(restart(CityHopAlerts), within_cutoff_row, past_cutoff_row)
    assert job.provisional().isEmpty()
    assert collect_sorted_column(job.store.read(job.alerts), "event_dt") == [
        at("10:10")
    ]
    assert collect_sorted_column(job.store.read(LATE_OPERATIONS), "city") == ["West"]

    out_of_order_row = operation("10:20", city="East")
    job = send_rows(restart(CityHopAlerts), out_of_order_row)
    assert collect_sorted_column(job.store.read(LATE_OPERATIONS), "city") == [
        "East",
        "West",
    ]


def test_stream_fails_to_resume_without_checkpoint(restart, tmp_path):
    job = send_rows(restart(TransactionVersions), operation())
    shutil.copytree(
        job.store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("checkpoint")
    )
    with pytest.raises(RuntimeError, match="is lost"):
        TransactionVersions(job.inbox, str(tmp_path / "copy")).catch_up()


def test_late_decline_merges_sessions_despite_future_dated_row(restart):
    make_decline = partial(operation, oper_result=DECLINE)
    job = send_rows(
        restart(CardDeclineSessions), make_decline("10:00"), make_decline("10:40")
    )
    send_rows(job, make_decline(on=900, extract_date=day(2)))
    send_rows(job, operation(on=3))
    assert job.result().isEmpty()
    send_rows(job, make_decline("10:20", extract_date=day(3)))
    expected_sessions = {("card-1", at("10:00"), at("10:40"), 3): 1}
    assert collect_multiset(job.result()) == expected_sessions

    for day_number in (4, 5):
        send_rows(job, operation(on=day_number))
    assert (
        collect_multiset(job.store.read(CLOSED_SESSIONS))
        == collect_multiset(job.result())
        == expected_sessions
    )


def test_day_is_loaded_only_when_it_and_all_earlier_days_are_complete(spark, restart):
    def deliver_and_load(rows, row_counts_by_day):
        receipts = [
            {"extract_date": day(day_number), "rows_sent": count}
            for day_number, count in row_counts_by_day.items()
        ]
        extract_dfs = make_feed_df(spark, *rows), make_table_df(spark, BLACKLIST_FEED)
        job = restart(WarehouseLoad)
        job.deliver(*extract_dfs, make_table_df(spark, RECEIPTS, receipts))
        job.catch_up()
        return job.store

    assert deliver_and_load(
        [operation("10:00"), operation(on=2)], {1: 2, 2: 1}
    ).labels == ["opening"]
    warehouse = deliver_and_load([operation("11:00"), operation(on=3)], {})
    assert warehouse.labels == ["opening", str(day(1)), str(day(2))]
    assert collect_multiset(
        warehouse.as_of(str(day(1))).read(TRANSACTIONS), "deleted_flg"
    ) == {(0,): 2}
    with pytest.raises(StreamingQueryException, match="its receipt says 0"):
        deliver_and_load([], {3: 0})


def test_load_started_on_empty_inbox_keeps_running(spark, restart):
    job = restart(WarehouseLoad)
    query = job.start(processingTime="0 seconds")
    try:
        for day_number in (1, 2):
            job.deliver(
                make_feed_df(spark, operation(on=day_number)),
                make_table_df(spark, BLACKLIST_FEED),
            )
            query.processAllAvailable()
            assert job.store.read(TRANSACTIONS).count() == day_number
    finally:
        query.stop()


def test_supports_rocksdb_state_store(spark, restart):
    provider = (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    )
    with session_settings(
        spark, {"spark.sql.streaming.stateStore.providerClass": provider}
    ):
        for times in (["10:00", "10:19"], ["10:10"]):
            declines = (operation(time, oper_result=DECLINE) for time in times)
            job = send_rows(restart(TerminalDeclinePeriods), *declines)
    assert collect_sorted_column(job.result(), "declines") == [3]


def test_open_session_is_visible_while_stream_is_running(spark, restart):
    job = restart(CardDeclineSessions)
    declines = (operation(f"10:0{minute}", oper_result=DECLINE) for minute in range(3))
    job.deliver(make_feed_df(spark, *declines))
    query = job.start(processingTime="0 seconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_column(job.result(), "declines") == [3]
    finally:
        query.stop()


@pytest.mark.parametrize(
    "kind", [ExpiryAlerts, BlockedPassportAlerts, TransactionVersions]
)
def test_small_micro_batch_does_not_shuffle_or_rewrite_history(spark, restart, kind):
    def restart_and_deliver(row_ids):
        id_fields = (
            {"trans_id": str(row_id), "passport": str(row_id)} for row_id in row_ids
        )
        feed_df = make_feed_df(
            spark,
            *(operation(passport_valid_to=day(0), **fields) for fields in id_fields),
        )
        blacklist_df = feed_df.withColumn("start_dt", expr("date - INTERVAL 1000 DAYS"))
        job = restart(kind)
        job.deliver(*[feed_df, blacklist_df][: len(job.inputs)])
        return job

    restart_and_deliver(range(3000)).catch_up()
    job = restart_and_deliver([0, 3000])
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        assert 0 < count_shuffled_or_written_rows(spark, job.catch_up) < 200
    assert job.result().count() == 3001
