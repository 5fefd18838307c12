from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from cardwatch.functions.times import day_literal, due_at
from cardwatch.operators.merge import INCREMENTAL, merge, merge_delta
from cardwatch.schemas import INT, REPORT, TEXT, TRANSACTIONS, Table, schema_of
from cardwatch.session import session_settings
from cardwatch.sources.buckets import MIN_BUCKET_BYTES_SETTING
from cardwatch.sources.tables import new_scratch_path, write_table
from cardwatch.warehouse.batch_log import SUMMARY_INTERVAL
from cardwatch.warehouse.daily import merge_backlog
from cardwatch.warehouse.store import Store
from tests.support.plans import (
    NO_BROADCAST_OR_COALESCE_CONF,
    is_shuffled,
    get_query_plan,
    count_scanned_rows,
)
from tests.support.tables import (
    at,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
)

EVENTS = Table("events", schema_of(name=TEXT, value=INT))
PRICES = Table("prices", EVENTS.schema, key=("name",))


def rows(spark, **values):
    return make_table_df(
        spark,
        EVENTS,
        ({"name": name, "value": value} for name, value in values.items()),
    )


def content(snapshot, table):
    return sorted(map(tuple, snapshot.read(table).collect()))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "the team's store"))


def test_appends_to_unkeyed_tables_and_upserts_into_keyed_tables(spark, store):
    for label, values in {"first": {"a": 9, "b": 1}, "second": {"a": None}}.items():
        with store.batch(label) as batch:
            batch.add(EVENTS, rows(spark, **values).fillna(0))
            batch.add(PRICES, rows(spark, **values))
    reopened_store = Store(spark, store.root)
    assert content(reopened_store, EVENTS) == [("a", 0), ("a", 9), ("b", 1)]
    assert content(reopened_store, PRICES) == [("a", None), ("b", 1)]
    assert content(reopened_store.as_of("first"), PRICES) == [("a", 9), ("b", 1)]


def test_uncommitted_batch_is_isolated_and_can_be_retried(spark, store):
    with pytest.raises(ZeroDivisionError), store.batch("day") as batch:
        batch.add(EVENTS, rows(spark, a=1))
        assert content(batch, EVENTS) == [("a", 1)]
        assert content(Store(spark, store.root), EVENTS) == []
        raise ZeroDivisionError
    with store.batch("day") as batch:
        batch.add(EVENTS, rows(spark, a=1))
    assert content(Store(spark, store.root), EVENTS) == [("a", 1)]
    with pytest.raises(ValueError, match="already"), store.batch("day"):
        pass


def test_conflicting_concurrent_commit_is_rejected(spark, store):
    with pytest.raises(FileExistsError), Store(spark, store.root).batch(
        "slow"
    ) as slow_batch:
        slow_batch.add(EVENTS, rows(spark, slow=1))
        with store.batch("fast") as fast_batch:
            fast_batch.add(EVENTS, rows(spark, fast=1))
    assert content(Store(spark, store.root), EVENTS) == [("fast", 1)]


def test_create_bootstraps_from_existing_tables_and_is_idempotent(
    spark, store, tmp_path
):
    write_table(rows(spark, a=1), str(tmp_path / "old"))
    store.create([EVENTS, PRICES], {"prices": str(tmp_path / "old")})
    reopened_store = Store(spark, store.root).create([EVENTS, PRICES])
    assert (content(reopened_store, PRICES), content(reopened_store, EVENTS)) == (
        [("a", 1)],
        [],
    )
    with reopened_store.batch("next") as batch:
        batch.replace(PRICES, rows(spark, b=2))
    assert reopened_store.superseded_folders() == []


def test_copy_without_superseded_folders_returns_same_rows(spark, store, tmp_path):
    for batch_number, name in enumerate("abac"):
        with store.batch(str(batch_number)) as batch:
            batch.add(PRICES, rows(spark, **{name: batch_number}))
        if batch_number == 2:
            store.compact([PRICES])
    superseded_names = [Path(folder).name for folder in store.superseded_folders()]
    assert len(superseded_names) == 3
    shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns(*superseded_names)
    )
    assert content(Store(spark, str(tmp_path / "copy")), PRICES) == [
        ("a", 2),
        ("b", 1),
        ("c", 3),
    ]


def test_upserts_avoid_rewrites_and_only_recent_commit_markers_are_read(spark, store):
    for batch_number in range(35):
        with store.next_batch("upsert") as batch:
            batch.add(
                PRICES,
                rows(spark, **{str(batch_number % 33): batch_number}).coalesce(1),
            )
            batch.entry.notes[f"note {batch_number}"] = "kept"
    reopened_store = Store(spark, store.root)
    assert content(reopened_store, PRICES) == sorted(
        (str(n % 33), n) for n in range(2, 35)
    )
    assert reopened_store.note("note 0") == "kept"
    assert len(reopened_store.log.known) <= SUMMARY_INTERVAL
    assert not any(entry.replaced for entry in reopened_store.log)
    assert len(content(reopened_store.as_of("upsert 20"), PRICES)) == 21


def test_batch_log_with_gap_is_rejected(spark, store, tmp_path):
    for label in "ab":
        with store.batch(label):
            pass
    shutil.copytree(
        store.root, tmp_path / "copy", ignore=shutil.ignore_patterns("000000.json")
    )
    with pytest.raises(RuntimeError, match="gap"):
        Store(spark, str(tmp_path / "copy"))


def test_read_since_prunes_older_files(spark, store):
    for day_number in range(1, 5):
        with store.batch(str(day_number)) as batch:
            batch.add(
                REPORT,
                make_table_df(spark, REPORT, [{"event_dt": at("09:00", day_number)}]),
            )
    timestamps_df = make_table_df(
        spark, REPORT.only("event_dt"), [{"event_dt": at("18:00", on=3)}, {}]
    )
    assert collect_sorted_column(
        store.read_since(REPORT, timestamps_df), "event_dt"
    ) == [at("09:00", 3), at("09:00", 4)]
    assert count_scanned_rows(store.read_since(REPORT, timestamps_df)) == 2
    assert count_scanned_rows(store.read_since(REPORT, timestamps_df.limit(0))) == 0
    assert (
        len(
            {
                Path(file).parent
                for file in store.read_since(REPORT, timestamps_df).inputFiles()
            }
        )
        == 2
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        store.compact([REPORT])
    assert (
        store.read(REPORT).count(),
        count_scanned_rows(store.read_since(REPORT, timestamps_df)),
    ) == (4, 2)


def transactions(spark, *days):
    return make_feed_df(
        spark, *(operation(on=n, trans_id=f"{n}-{i}") for n in days for i in range(100))
    )


def test_merge_does_not_shuffle_large_bucketed_table(spark, store, as_if_large):
    merge_backlog(store.create([TRANSACTIONS]), TRANSACTIONS, transactions(spark, 1, 2))
    target_df = Store(spark, store.root).read(TRANSACTIONS)
    assert (target_df.count(), len(target_df.inputFiles())) == (200, 8)
    assert spark.catalog.listTables() == []
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        for merge_fn in (merge, merge_delta):
            plan = get_query_plan(
                merge_fn(
                    target_df, transactions(spark, 3), TRANSACTIONS, due_at(day(3))
                )
            )
            assert "Bucketed: true" in plan
            assert plan.count("Exchange") == 1


def test_incremental_merge_does_not_rewrite_or_shuffle_large_history(
    spark, store, as_if_large
):
    store.create([TRANSACTIONS])
    merge_backlog(store, TRANSACTIONS, transactions(spark, 1, 2), INCREMENTAL)
    store.compact([TRANSACTIONS])
    overlapping_df = transactions(spark, 2, 3).withColumn(
        "extract_date", day_literal(day(3))
    )
    merge_backlog(store, TRANSACTIONS, overlapping_df, INCREMENTAL)
    _, first_merge, second_merge, compaction, third_merge = store.log
    assert compaction.buckets == {"transactions": 8}
    for entry in (first_merge, second_merge, third_merge):
        written_df = spark.read.parquet(
            f"{store.root}/transactions/{entry.number:06}-*"
        )
        assert (entry.replaced, written_df.count()) == ({}, 100)
    target_df = store.read(TRANSACTIONS)
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        plan = get_query_plan(
            merge_delta(target_df, transactions(spark, 3), TRANSACTIONS, due_at(day(3)))
        )
    assert is_shuffled(plan, "struct<_batch") and not is_shuffled(
        plan, "Bucketed: true"
    ), plan


def test_bucketing_respects_session_settings(spark, store, as_if_large):
    merge_backlog(store.create([TRANSACTIONS]), TRANSACTIONS, transactions(spark, 1))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        merge_backlog(store, TRANSACTIONS, transactions(spark, 2))
    assert len(store.read(TRANSACTIONS).inputFiles()) == 3
    with session_settings(spark, {MIN_BUCKET_BYTES_SETTING: "-1"}):
        merge_backlog(store, TRANSACTIONS, transactions(spark, 3))
    assert [entry.buckets["transactions"] for entry in store.log] == [0, 8, 3, 0]
    assert store.read(TRANSACTIONS).count() == 300


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    first_path = new_scratch_path(spark, "test")
    second_path = new_scratch_path(spark, "test")
    assert first_path != second_path
    assert first_path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
