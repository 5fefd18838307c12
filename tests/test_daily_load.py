from __future__ import annotations

from datetime import datetime

import pytest

from cardwatch.functions.times import SECOND, due_at
from cardwatch.operators.merge import INCREMENTAL
from cardwatch.operators.rules import RULE_LABELS
from cardwatch.plans import entities_sql
from cardwatch.plans.loads import get_initial_table_paths
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_FEED,
    ENTITIES,
    REPORT,
    RULES,
    TRACED_REPORT,
    TRANSACTIONS,
    WAREHOUSE_TABLES,
)
from cardwatch.session import session_settings
from cardwatch.sources.tables import read_tables
from cardwatch.warehouse.accounting import (
    ShrinkageGuard,
    ShrinkingWarehouse,
    compute_table_counts,
)
from cardwatch.warehouse.daily import (
    LoadOptions,
    load_backlog,
    load_day,
    merge_backlog,
    open_warehouse,
    reload_day,
)
from cardwatch.warehouse.listing import publish_listing
from cardwatch.warehouse.staging import stage_by_day
from tests.support.awkward import EXTRACT_DATES
from tests.support.plans import with_row_counter, collect_stage_metrics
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


def offence(client, extract_day, time="10:00", **overrides):
    """Build a day 1 transaction for a client with an expired passport."""
    identifiers = {
        "trans_id": client,
        "account": client,
        "client": client,
        "passport": client,
    }
    return (
        operation(
            time, extract_date=day(extract_day), passport_valid_to=day(1), **identifiers
        )
        | overrides
    )


@pytest.fixture(scope="module")
def feeds(spark):
    rows = [
        *(offence("resent", extract_day) for extract_day in (1, 2)),
        *(offence("no passport", extract_day, passport=None) for extract_day in (1, 2)),
        *(
            offence("new passport", extract_day, passport=str(extract_day))
            for extract_day in (1, 2)
        ),
        *(offence("three hits", 1, time) for time in ("09:00", "11:00", "10:00")),
        offence("two rules", 1, account_valid_to=day(1)),
        offence("second rule later", 1),
        offence("second rule later", 2, account_valid_to=day(1)),
        offence("new details", 1),
        offence(
            "new details",
            1,
            "18:00",
            passport_valid_to=None,
            phone="new",
            patronymic=None,
        ),
        offence("no client", 1) | {"client": None},
        *(
            operation(trans_id="on and off", extract_date=day(extract_day))
            for extract_day in (1, 3)
        ),
    ]
    entry = {"passport": "0000000001", "start_dt": at("09:30")}
    blacklist_rows = [
        entry | {"extract_date": day(extract_day)} for extract_day in (1, 2)
    ]
    return make_feed_df(spark, *rows), make_table_df(
        spark, BLACKLIST_FEED, blacklist_rows
    )


@pytest.fixture(scope="module")
def warehouse(spark, feeds, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("warehouse"))
    assert load_backlog(open_warehouse(spark, root), *feeds) == [day(1), day(2), day(3)]
    return open_warehouse(spark, root)


def test_new_warehouse_has_eight_empty_tables(warehouse):
    initial_snapshot = warehouse.as_of("opening")
    for table in WAREHOUSE_TABLES:
        table_df = warehouse.spark.read.parquet(
            *initial_snapshot.read(table).inputFiles()
        )
        assert (table_df.schema, table_df.count()) == (table.schema, 0)


def test_reported_events_are_deduplicated_across_loads(warehouse):
    assert collect_multiset(
        warehouse.read(TRACED_REPORT), "client", "rule_id", "extract_date"
    ) == {
        ("resent", 1, day(1)): 1,
        ("no passport", 1, day(1)): 1,
        ("no passport", 1, day(2)): 1,
        ("new passport", 1, day(1)): 1,
        ("new passport", 1, day(2)): 1,
        ("three hits", 1, day(1)): 1,
        ("two rules", 1, day(1)): 1,
        ("two rules", 2, day(1)): 1,
        ("second rule later", 1, day(1)): 1,
        ("new details", 1, day(1)): 1,
    }


def test_finding_uses_latest_hit_and_latest_client_details(warehouse):
    rows_by_passport = {
        row.passport: tuple(row) for row in warehouse.read(REPORT).collect()
    }
    label = RULE_LABELS[1]
    loaded_at = datetime(2021, 6, 2, 6)
    name = "Тестов Тест Тестович"
    phone = "+70000000001"
    assert rows_by_passport["three hits"] == (
        at("11:00"),
        "three hits",
        name,
        phone,
        label,
        loaded_at,
    )
    assert rows_by_passport["new details"] == (
        at("10:00"),
        "new details",
        None,
        "new",
        label,
        loaded_at,
    )


def test_transaction_is_soft_deleted_when_missing_and_restored_when_resent(warehouse):
    def get_audit_values(extract_day):
        df = (
            warehouse.as_of(str(day(extract_day)))
            .read(TRANSACTIONS)
            .where("trans_id = 'on and off'")
        )
        return tuple(df.select("create_dt", "update_dt", "deleted_flg").first())

    created_at, deleted_at, restored_at = (
        due_at(day(extract_day)) for extract_day in (1, 2, 3)
    )
    expected = [
        (created_at, None, 0),
        (created_at, deleted_at, 1),
        (created_at, restored_at, 0),
    ]
    assert [get_audit_values(extract_day) for extract_day in (1, 2, 3)] == expected


def test_loads_append_to_blacklist_without_duplicating_rules(warehouse):
    assert set(collect_multiset(warehouse.read(BLACKLIST))) == {
        ("0000000001", day(1), due_at(day(extract_day)), None) for extract_day in (1, 2)
    }
    assert sorted(warehouse.read(RULES).collect()) == list(RULE_LABELS.items())


def test_already_loaded_day_is_skipped(spark, warehouse, feeds):
    assert load_backlog(warehouse, *feeds) == []
    assert not load_day(warehouse, day(2), *feeds)
    assert len(open_warehouse(spark, warehouse.root).log) == 4


def test_table_counts_can_be_limited_to_latest_load(warehouse):
    counts_df = compute_table_counts(warehouse, last=1).where(
        "table_name = 'transactions'"
    )
    assert collect_multiset(counts_df) == {(day(3), "transactions", 9, 0, 9, 8): 1}


def test_listing_is_partitioned_by_report_day(spark, warehouse, tmp_path):
    publish_listing(warehouse.read(REPORT), str(tmp_path / "listing"))
    partition_df = spark.read.parquet(
        str(tmp_path / "listing" / f"report_day={day(3)}")
    )
    assert collect_multiset(partition_df, "line_no", "passport") == {
        (9, None): 1,
        (10, "2"): 1,
    }


def test_load_options_control_deletes_screening_and_timestamps(spark, feeds, tmp_path):
    now = datetime(2030, 1, 2, 3, 4, 5)
    options = LoadOptions(INCREMENTAL, screen_blacklist=True, run_time=lambda _: now)
    warehouse = open_warehouse(spark, str(tmp_path))
    load_backlog(
        warehouse,
        make_feed_df(spark, operation(on=1), operation(on=3)),
        feeds[1],
        options,
    )
    audit_values = collect_multiset(
        warehouse.read(TRANSACTIONS), "create_dt", "deleted_flg"
    )
    assert audit_values == {(now, 0): 1, (now + SECOND, 0): 1}
    assert collect_sorted_column(warehouse.read(REPORT), "event_dt") == [
        at("12:00", on=1),
        at("12:00", on=3),
    ]


def test_shrinkage_guard_rejects_truncated_extract(spark, feeds, tmp_path):
    card_count_by_day = {1: 6, 2: 3, 3: 1}
    rows = (
        operation(on=n, card=str(card))
        for n in card_count_by_day
        for card in range(card_count_by_day[n])
    )
    warehouse = open_warehouse(spark, str(tmp_path))
    options = LoadOptions(audit=ShrinkageGuard(max_share=0.5))
    with pytest.raises(ShrinkingWarehouse, match="live cards would fall from 3 to 1"):
        load_backlog(warehouse, make_feed_df(spark, *rows), feeds[1], options)
    assert warehouse.labels[-1] == str(day(2))


def test_failed_load_commits_nothing_and_retry_completes(spark, awkward_data, tmp_path):
    feeds = read_tables(spark, awkward_data, CARD_FEED, BLACKLIST_FEED)

    def fail_on_second_day(batch):
        if batch.entry.label == str(EXTRACT_DATES[1]):
            raise RuntimeError("refused")

    warehouse = open_warehouse(
        spark, str(tmp_path), get_initial_table_paths(awkward_data)
    )
    with pytest.raises(RuntimeError, match="refused"):
        load_backlog(warehouse, *feeds, LoadOptions(audit=fail_on_second_day))
    reopened_warehouse = open_warehouse(spark, str(tmp_path))
    assert reopened_warehouse.labels == ["opening", str(EXTRACT_DATES[0])]
    assert load_backlog(reopened_warehouse, *feeds) == EXTRACT_DATES[1:]
    for entity in ENTITIES:
        reference_sql = getattr(entities_sql, f"MERGED_{entity.name.upper()}")
        assert_matches_sql(reopened_warehouse.read(entity), reference_sql, awkward_data)


def test_multi_day_backlog_is_scanned_once(spark, feeds, tmp_path):
    feed_df, rows_read = with_row_counter(feeds[0])
    load_backlog(open_warehouse(spark, str(tmp_path / "all")), feed_df, feeds[1])
    assert rows_read.value == feeds[0].count()
    merge_backlog(open_warehouse(spark, str(tmp_path / "one")), TRANSACTIONS, feed_df)
    assert rows_read.value == 2 * feeds[0].count()


def test_staging_avoids_sort_with_default_session_settings(spark, feeds):
    max_writers_key = "spark.sql.maxConcurrentOutputFileWriters"
    result = []
    with session_settings(spark, {max_writers_key: "0"}):
        spark.conf.unset(max_writers_key)
        original_settings = spark.conf.getAll
        stages = collect_stage_metrics(
            spark, lambda: result.extend(stage_by_day(feeds[0]))
        )
        assert spark.conf.getAll == original_settings
    assert [stage.peakExecutionMemory() for stage in stages] == [0]
    assert (collect_multiset(result[0]), result[1]) == (
        collect_multiset(feeds[0]),
        [day(1), day(2), day(3)],
    )


def test_reload_reruns_merge_and_report_without_appending_to_blacklist(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path))
    blacklist_df = make_table_df(spark, BLACKLIST_FEED, [{}])
    common_rows = [offence("resent", 1), offence("no passport", 1, passport=None)]
    corrected_df = make_feed_df(spark, *common_rows, offence("added", 1))
    reloaded_at = at("18:00", on=2)
    with pytest.raises(ValueError, match="not been loaded"):
        reload_day(warehouse, day(1), corrected_df, reloaded_at)
    load_day(
        warehouse,
        day(1),
        make_feed_df(spark, *common_rows, offence("withdrawn", 1)),
        blacklist_df,
    )
    assert [reload_day(warehouse, day(1), corrected_df, reloaded_at) for _ in "ab"] == [
        True,
        False,
    ]

    passports = collect_sorted_column(warehouse.read(REPORT), "passport")
    assert passports == [None, None, "added", "resent", "withdrawn"]
    deleted_df = warehouse.read(TRANSACTIONS).where("deleted_flg = 1")
    assert collect_multiset(deleted_df, "trans_id", "update_dt") == {
        ("withdrawn", reloaded_at): 1
    }
    assert warehouse.read(BLACKLIST).count() == 1
