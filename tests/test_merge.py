from __future__ import annotations

from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cardwatch.functions.times import due_at
from cardwatch.operators.latest import get_latest_per_key
from cardwatch.operators.merge import (
    DAYS_PER_PASS,
    INCREMENTAL,
    SNAPSHOT,
    MergePolicy,
    capture_backlog_changes,
    capture_changes,
    merge,
    merge_delta,
)
from cardwatch.schemas import (
    CLIENTS,
    TERMINALS,
    TEXT,
    TIMESTAMP,
    Entity,
    Table,
    schema_of,
)
from tests.support.plans import get_query_plan, count_shuffled_or_written_rows
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
)

CREATED = datetime(2021, 1, 1, 6)
NOW = datetime(2021, 6, 2, 6)


def stored(key, deleted_flg=0, **overrides):
    row = {name: operation()[source] for name, source in TERMINALS.fed_from.items()}
    return (
        row
        | {"terminal_id": key, "create_dt": CREATED, "deleted_flg": deleted_flg}
        | overrides
    )


@pytest.fixture
def every_case(spark):
    target_rows = [
        stored("same"),
        stored("moved"),
        stored("cleared"),
        stored("filled", terminal_city=None),
        stored("moved and cleared"),
        stored("back", deleted_flg=1),
        stored("undated"),
        stored("undated and deleted", deleted_flg=1),
        stored("gone"),
        stored("still gone", deleted_flg=1),
    ]
    extract_df = make_feed_df(
        spark,
        operation(terminal="same"),
        operation("11:00", terminal="same", city="Earlier"),
        operation(terminal="moved", city="South"),
        operation(terminal="cleared", city=None),
        operation(terminal="filled"),
        operation(terminal="moved and cleared", city=None, address="2 Side Street"),
        operation(terminal="back"),
        operation(None, terminal="undated", city="South"),
        operation(None, terminal="undated and deleted"),
        operation(terminal="new"),
        operation(None, terminal="undated and unknown"),
        operation(terminal=None),
    )
    return make_table_df(spark, TERMINALS, target_rows), extract_df


def collect_rows_by_key(df):
    columns = ("terminal_id", "terminal_city", "create_dt", "update_dt", "deleted_flg")
    rows = df.select(*columns).collect()
    assert len(rows) == len({row.terminal_id for row in rows})
    return {key: tuple(values) for key, *values in rows}


def test_merge_inserts_updates_soft_deletes_and_restores(every_case):
    assert collect_rows_by_key(merge(*every_case, TERMINALS, NOW)) == {
        "same": ("North", CREATED, None, 0),
        "moved": ("South", CREATED, NOW, 0),
        "cleared": ("North", CREATED, None, 0),
        "filled": (None, CREATED, None, 0),
        "moved and cleared": (None, CREATED, NOW, 0),
        "back": ("North", CREATED, NOW, 0),
        "undated": ("North", CREATED, None, 0),
        "undated and deleted": ("North", CREATED, None, 1),
        "gone": ("North", CREATED, NOW, 1),
        "still gone": ("North", CREATED, NOW, 1),
        "new": ("North", NOW, None, 0),
    }


def test_null_safe_merge_detects_changes_to_and_from_null(every_case):
    merged_rows = collect_rows_by_key(
        merge(*every_case, TERMINALS, NOW, MergePolicy(null_safe=True))
    )
    assert merged_rows["cleared"] == (None, CREATED, NOW, 0)
    assert merged_rows["filled"] == ("North", CREATED, NOW, 0)
    assert merged_rows["same"] == ("North", CREATED, None, 0)


def test_merge_delta_contains_only_new_and_changed_rows(every_case):
    delta_rows = collect_rows_by_key(merge_delta(*every_case, TERMINALS, NOW))
    merged_rows = collect_rows_by_key(merge(*every_case, TERMINALS, NOW, INCREMENTAL))
    assert set(delta_rows) == {"new", "moved", "moved and cleared", "back"}
    assert merged_rows == collect_rows_by_key(every_case[0]) | delta_rows


def test_captured_changes_include_source_values_and_target_audit_columns(every_case):
    changes_df = capture_changes(*every_case, TERMINALS)
    assert set(
        collect_multiset(
            changes_df, "terminal_id", "change_type", "terminal_city", "deleted_flg"
        )
    ) == {
        ("new", "new", "North", None),
        ("moved", "changed", "South", 0),
        ("moved and cleared", "changed", None, 0),
        ("back", "changed", "North", 1),
        ("gone", "missing", None, 0),
        ("still gone", "missing", None, 1),
    }


def test_empty_extract_soft_deletes_all_rows(spark, every_case):
    merged_df = merge(every_case[0], make_feed_df(spark), TERMINALS, NOW)
    assert collect_multiset(merged_df, "update_dt", "deleted_flg") == {(NOW, 1): 10}


def test_latest_keeps_timestamp_ties_and_merge_picks_greatest_value(spark):
    extract_df = make_feed_df(
        spark, *(operation(city=city) for city in ("B", None, "a", "a"))
    )
    assert collect_sorted_column(
        get_latest_per_key(extract_df, TERMINALS), "terminal_city"
    ) == [None, "B", "a"]
    assert collect_sorted_column(
        merge(make_table_df(spark, TERMINALS), extract_df, TERMINALS, NOW),
        "terminal_city",
    ) == ["a"]


def test_hot_key_is_deduplicated_before_shuffle_without_sort_aggregate(spark):
    extract_df = make_feed_df(spark, *(operation(city=f"{i:03}") for i in range(500)))
    merged_df = merge(
        make_table_df(spark, TERMINALS), extract_df.coalesce(2), TERMINALS, NOW
    )
    assert "SortAggregate" not in get_query_plan(merged_df)
    assert count_shuffled_or_written_rows(spark, merged_df.collect) <= 2
    assert collect_sorted_column(merged_df, "terminal_city") == ["499"]


def test_merge_updates_client_when_all_attributes_change(spark):
    before_df = merge(
        make_table_df(spark, CLIENTS),
        make_feed_df(spark, operation()),
        CLIENTS,
        CREATED,
    )
    text_overrides = dict.fromkeys(
        ("last_name", "first_name", "patronymic", "passport", "phone"), "other"
    )
    changed_row = operation(
        **text_overrides, date_of_birth=day(1), passport_valid_to=day(1)
    )
    after_df = merge(before_df, make_feed_df(spark, changed_row), CLIENTS, NOW)
    assert collect_multiset(after_df, "passport_num", "date_of_birth", "update_dt") == {
        ("other", day(1), NOW): 1
    }


def test_merge_supports_entity_with_custom_feed_schema(spark):
    sales = Table(
        "sales", schema_of(**{"shop no": TEXT, "order": TIMESTAMP, "time": TEXT})
    )
    shops = Entity.of("shops", sales, event_time="order", shop="shop no", time="time")
    rows = [
        {"shop no": "1", "order": at(time), "time": time} for time in ("09:00", "10:00")
    ]
    merged_df = merge(
        make_table_df(spark, shops), make_table_df(spark, sales, rows), shops, NOW
    )
    assert collect_multiset(merged_df) == {("1", "10:00", NOW, None, 0): 1}


def compute_expected_changes(rows, extract_dates, policy):
    def nulls_first_key(values):
        return [(value is not None, value) for value in values]

    target, changes = {}, Counter()
    for extract_date in extract_dates:
        for key in {row["terminal"] for row in rows} - {None}:
            key_rows = [
                row
                for row in rows
                if (row["terminal"], row["extract_date"]) == (key, extract_date)
            ]
            timestamped_rows = [
                (row["date"], row["city"], row["address"])
                for row in key_rows
                if row["date"]
            ]
            target_values, create_dt, deleted_flg = target.get(key, (None, None, None))
            if target_values and not key_rows and policy.delete_missing:
                changes[
                    extract_date, key, "missing", None, None, create_dt, deleted_flg
                ] += 1
                target[key] = target_values, create_dt, 1
            elif timestamped_rows:
                source_values = max(timestamped_rows, key=nulls_first_key)[1:]
                value_pairs = [
                    pair
                    for pair in zip(target_values or (), source_values)
                    if policy.null_safe or None not in pair
                ]
                if (
                    not target_values
                    or deleted_flg
                    or any(old != new for old, new in value_pairs)
                ):
                    changes[
                        extract_date,
                        key,
                        "changed" if target_values else "new",
                        *source_values,
                        create_dt,
                        deleted_flg,
                    ] += 1
                    target[key] = source_values, create_dt or due_at(extract_date), 0
    return changes


DAYS = [day(number) for number in range(1, DAYS_PER_PASS + 3)]
OPERATIONS = st.builds(
    operation,
    st.sampled_from(["10:00", "11:00", None]),
    st.integers(1, len(DAYS)),
    terminal=st.sampled_from(["x", "y", "z", None]),
    city=st.sampled_from(["A", "A", "B", None]),
    address=st.sampled_from(["a", None]),
)


@pytest.mark.parametrize(
    "policy", [SNAPSHOT, MergePolicy(null_safe=True, delete_missing=False)]
)
@settings(max_examples=3, deadline=None, derandomize=True, database=None)
@given(
    rows=st.lists(OPERATIONS, min_size=40, max_size=60),
    num_partitions=st.integers(1, 5),
)
def test_multi_pass_backlog_matches_reference_implementation(
    spark, policy, rows, num_partitions
):
    feed_df = make_feed_df(spark, *rows).repartition(num_partitions)
    changes_df = capture_backlog_changes(
        make_table_df(spark, TERMINALS), feed_df, TERMINALS, DAYS, policy
    )
    assert collect_multiset(
        changes_df.drop("terminal_type")
    ) == compute_expected_changes(rows, DAYS, policy)
