"""Tests that hot keys are spread across tasks and results match a regular window or join."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    create_map,
    lag,
    last,
    lead,
    lit,
    parse_json,
    spark_partition_id,
    struct,
    when,
)

from cardwatch.analytics import patterns
from cardwatch.functions.times import HOUR, MINUTE
from cardwatch.operators import rules
from cardwatch.operators.latest import get_latest_per_key
from cardwatch.operators.report import first_reported, with_line_numbers, unreported
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.operators.timeline import RunningSum, Timeline
from cardwatch.schemas import REPORT, TERMINALS, TRACED_REPORT
from cardwatch.session import session_settings
from tests.support.plans import (
    NO_BROADCAST_OR_COALESCE_CONF,
    with_row_counter,
    measure_largest_task_share,
    lose_shuffle_output,
)
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
    make_df,
)

EVENT_SCHEMA = "key STRING, time TIMESTAMP_NTZ, id INT, value INT"
# Without skew handling, the task processing the hot key would get more than 60% of the rows.
MAX_TASK_SHARE = 0.3

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def events():
    rng = Random(0)
    keys = ["hot"] * 60 + [None] * 10 + [str(i) for i in range(30)]
    values = [None, *range(-3, 10)]
    timestamps = [at("00:00") + minutes * MINUTE for minutes in range(900)]
    choice = rng.choice
    return [
        (choice(keys), choice(timestamps), event_id, choice(values))
        for event_id in range(3000)
    ]


def group_events_by_key(events):
    groups = defaultdict(list)
    for key, *rest in events:
        groups[key].append(tuple(rest))
    return [sorted(group) for group in groups.values()]


def test_only_hot_keys_are_salted_according_to_size(spark, events):
    events_df = make_df(spark, EVENT_SCHEMA, events)
    assert [len(hashes) for hashes in find_hot_keys(events_df, ["key"]).values()] == [
        1,
        1,
    ]
    assert not find_hot_keys(events_df, ["id"])


def test_salted_join_supports_map_and_variant_columns(spark, events):
    tags = struct(create_map(lit("id"), "id"))
    nested_columns = {"tags": tags, "payload": parse_json(col("id").cast("string"))}
    events_df = make_df(spark, EVENT_SCHEMA, events).withColumns(nested_columns)
    joined_df = salted_join(
        events_df, make_df(spark, "key STRING", [("hot",)]), ["key"]
    )
    assert collect_multiset(joined_df.select("id")) == collect_multiset(
        events_df.where("key = 'hot'").select("id")
    )


def test_window_functions_span_partition_boundaries(spark, events):
    is_rare = col("id") % 400 == 0

    def build_neighbour_columns(window):
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            "third_before": lag("id", 3).over(window),
            "next": lead("id").over(window),
            "last_rare": last(when(is_rare, col("id")), ignorenulls=True).over(
                preceding_window
            ),
        }

    timeline = Timeline.of(
        make_df(spark, EVENT_SCHEMA, events), ["key"], ["time"], ties=["id"]
    )
    result_df = timeline.with_neighbours(
        build_neighbour_columns, behind=3, ahead=1, kind=is_rare
    ).rows
    expected = Counter()
    for group in group_events_by_key(events):
        ids = [event_id for _, event_id, _ in group]
        last_rare = None
        for event_id, third_before, next_id in zip(
            ids, [None] * 3 + ids, [*ids[1:], None]
        ):
            expected[event_id, third_before, next_id, last_rare] += 1
            last_rare = event_id if event_id % 400 == 0 else last_rare
    assert (
        collect_multiset(result_df, "id", "third_before", "next", "last_rare")
        == expected
    )
    assert measure_largest_task_share(result_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    "pile_share", [0, 0.9], ids=["spread in time", "piled up at one time"]
)
def test_running_totals_span_partition_boundaries(spark, events, pile_share):
    tied_events = [
        (key, at("07:00"), *rest)
        for key, _, *rest in events[: int(pile_share * len(events))]
    ]
    events = tied_events + events[len(tied_events) :]
    durations = {"short": MINUTE, "long": 5 * HOUR, "total": None}
    running_sums = {
        name: RunningSum(col("value"), duration) for name, duration in durations.items()
    }
    timeline = Timeline.of(
        make_df(spark, EVENT_SCHEMA, events), ["key"], ["time"], ties=["id"]
    )
    totals_df = timeline.with_running(running_sums, maxima={"greatest": col("id")}).rows
    expected = Counter()
    for group in group_events_by_key(events):
        for event_time, event_id, _ in group:
            history = [
                (event_time - time, other_id, value or 0)
                for time, other_id, value in group
                if time <= event_time
            ]
            age_limits = [duration or timedelta.max for duration in durations.values()]
            window_sums = [
                sum(value for age, _, value in history if age < limit)
                for limit in age_limits
            ]
            expected[
                event_id, *window_sums, max(other_id for _, other_id, _ in history)
            ] += 1
    assert collect_multiset(totals_df, "id", *durations, "greatest") == expected
    assert measure_largest_task_share(totals_df) < MAX_TASK_SHARE


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, events, how):
    events_df = make_df(spark, EVENT_SCHEMA, events)
    lookup_df = make_df(
        spark, "key STRING, note INT", [("hot", 1), ("hot", 2), ("7", 3), (None, 4)]
    )
    assert collect_multiset(
        salted_join(events_df, lookup_df, ["key"], how)
    ) == collect_multiset(events_df.join(lookup_df, ["key"], how))


def test_salted_join_spreads_duplicate_rows_across_tasks(spark):
    join_key = when(col("id") % 5 < 3, -1).otherwise(col("id")).alias("key")
    skewed_df = spark.range(6000, numPartitions=32).select(join_key)
    joined_df = salted_join(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert measure_largest_task_share(joined_df) < MAX_TASK_SHARE


@pytest.mark.parametrize(
    "operator",
    [
        rules.with_predecessors,
        patterns.account_velocity,
        patterns.multi_city_hours,
        lambda feed_df: get_latest_per_key(feed_df, TERMINALS),
    ],
)
def test_distinct_operations_with_same_timestamp_are_spread_across_tasks(
    spark, operator
):
    rows = (
        operation(trans_id=str(n), address=str(n), city=str(n % 2)) for n in range(3000)
    )
    assert (
        measure_largest_task_share(operator(make_feed_df(spark, *rows)))
        < MAX_TASK_SHARE
    )


def test_duplicates_are_collapsed_before_window_but_all_flagged(spark):
    duplicates = [operation("10:00", passport_valid_to=at("00:00").date())] * 2000
    feed_df = make_feed_df(spark, *duplicates, operation("10:30", city="South"))
    assert rules.with_predecessors(feed_df).count() == 3
    assert collect_multiset(rules.find_fraud_hits(feed_df), "rule_id") == {
        (1,): 2000,
        (3,): 1,
    }


def test_report_line_numbering_is_spread_across_tasks(spark, events):
    report_rows = [
        {"report_dt": at("06:00"), "event_dt": time} for _, time, _, _ in events
    ]
    numbered_df = with_line_numbers(make_table_df(spark, REPORT, report_rows))
    assert collect_sorted_column(numbered_df, "line_no") == list(
        range(1, len(report_rows) + 1)
    )
    assert measure_largest_task_share(numbered_df) < MAX_TASK_SHARE


@pytest.mark.parametrize("lookup", [unreported, first_reported])
def test_findings_with_same_timestamp_and_passport_are_spread_across_tasks(
    spark, lookup
):
    event = {"extract_date": day(1), "event_dt": at("00:00"), "passport": "placeholder"}
    candidates_df = make_table_df(
        spark, TRACED_REPORT, (event | {"client": str(n)} for n in range(3000))
    )
    new_findings_df = lookup(
        candidates_df, make_table_df(spark, REPORT, [event | {"passport": "another"}])
    )
    assert new_findings_df.count() == 3000
    assert measure_largest_task_share(new_findings_df) < MAX_TASK_SHARE


def test_partitioning_is_deterministic_when_shuffle_output_is_recomputed(spark, events):
    """Rows must keep their partition, or a retry after executor loss could drop or duplicate them."""
    events_df = make_df(spark, EVENT_SCHEMA, events).repartition("id")
    joined_df = salted_join(events_df, events_df.groupBy("key").count(), ["key"])
    timeline = Timeline.of(events_df, ["key"], ["time"]).with_running(
        {"hour": RunningSum(lit(1), HOUR)}
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCE_CONF):
        for result_df in (joined_df, timeline.rows):
            with_partition_id_df = result_df.withColumn("task", spark_partition_id())
            expected = collect_multiset(with_partition_id_df)
            lose_shuffle_output(spark)
            assert collect_multiset(with_partition_id_df) == expected
            assert lose_shuffle_output(spark) > 0


def test_table_is_sampled_once_per_key(spark, events):
    events_df, row_counter = with_row_counter(make_df(spark, EVENT_SCHEMA, events))
    for _ in range(3):
        assert find_hot_keys(events_df, ["key"])
        assert row_counter.value == 2 * len(events)
