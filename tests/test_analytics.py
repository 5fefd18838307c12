"""Test analytics jobs against hand-computed results: nulls, empty strings, ties and boundaries."""

from __future__ import annotations

import math
from functools import partial
from random import Random

import pytest

from cardwatch.functions.banking import DECLINE, SUCCESS
from cardwatch.plans import investigation, marts, patterns, quality
from cardwatch.schemas import CARD_FEED
from tests.support.tables import (
    INPUT_TABLES,
    at,
    collect_multiset,
    day,
    operation,
    stored,
    write_data_folder,
)

decline = partial(operation, oper_result=DECLINE)
offence = partial(operation, passport_valid_to=day(0))
make_payment = partial(stored, card_num="k", oper_result=SUCCESS)


@pytest.fixture
def run(spark, tmp_path):
    """Run a job on a feed and other named tables, and return the selected columns as a set of rows."""

    def run_job(job, columns, *feed, **rows_by_table):
        tables = {
            table: rows_by_table.get(table.name, ()) for table in INPUT_TABLES
        } | {CARD_FEED: feed}
        rows = collect_multiset(
            job(spark, write_data_folder(tmp_path, tables)), *columns.split()
        )
        assert set(rows.values()) <= {1}
        return set(rows)

    return run_job


def test_validation_lists_all_errors_and_measures_length_in_characters(run):
    feed = [
        operation(trans_id="sound", address="я" * 128, phone=None),
        operation(
            None, trans_id="", amount=None, oper_result=f"{SUCCESS} ", city="я" * 129
        ),
    ]
    reasons = "no_key,no_date,no_amount,unknown_result,too_long"
    assert run(quality.feed_validation, "trans_id reasons", *feed) == {("", reasons)}


def test_column_profile_distinguishes_null_from_empty_string(run):
    feed = [operation(phone=phone, city=None) for phone in (None, "", "", "ёж")]
    columns = "column_name null_count distinct_count max_length"
    rows = run(quality.feed_column_profile, columns, *feed)
    assert rows > {("phone", 1, 2, 2), ("city", 4, 0, None), ("amount", 0, 1, None)}


def test_conflicts_are_reported_only_at_latest_timestamp(run):
    feed = [operation("09:00", trans_id=city, city=city) for city in ("North", "South")]
    feed += [operation(phone=phone) for phone in (None, "", "")]
    assert run(quality.latest_row_conflicts, "entity variants", *feed) == {
        ("clients", 2)
    }


def test_reconciliation_ignores_aged_out_and_new_transactions(run):
    make_old_row, make_new_row = (
        partial(operation, extract_date=day(extract_day)) for extract_day in (3, 4)
    )
    feed = [
        make_old_row(trans_id="aged"),
        make_old_row(on=2, trans_id="gone"),
        make_new_row(on=4, trans_id="fresh"),
    ]
    feed += [
        make_new_row(on=3, trans_id="late"),
        make_old_row(on=3),
        make_new_row(on=3, card=None, amount=1),
    ]
    assert run(
        quality.extract_reconciliation, "trans_id finding changed_columns", *feed
    ) == {
        ("gone", "withdrawn", None),
        ("late", "backfilled", None),
        ("t3-12:00", "corrected", "card,amount"),
    }


def test_late_arrival_profile_counts_first_arrival_and_allows_negative_lag(run):
    feed = [
        operation(on=event_day, extract_date=day(extract_day))
        for event_day in (1, 2, 4)
        for extract_day in (3, 4)
    ]
    existing_rows = [stored(1, trans_id="t2-12:00")]
    rows = run(
        quality.late_arrival_profile,
        "lag_days cumulative_share",
        *feed,
        transactions=existing_rows,
    )
    assert rows == {(-1, 0.5), (2, 1.0)}


def test_drift_is_detected_in_high_cardinality_column(run):
    feed = [
        operation(on=event_day, city=f"{event_day}-{i}")
        for event_day in (1, 2)
        for i in range(12_000)
    ]
    indices = dict(run(quality.extract_drift, "trait stability_index", *feed))
    assert indices.pop("city") == pytest.approx(math.log(2)) and set(
        indices.values()
    ) == {0}


SNOWFLAKE_SCHEMA_ROWS = {
    "transactions": [
        make_payment(1, trans_id="eve", trans_date=at("23:59:59"), amt=7),
        make_payment(trans_id="dawn", trans_date=at("00:00", 2), terminal="", amt=-2),
    ],
    "cards": [stored(1, card_num="k", account_num="a")],
    "accounts": [stored(account_num="a", client="c", valid_to=day(31))],
    "clients": [
        stored(
            client_id="c", last_name="L", passport_num="p", passport_valid_to=day(32)
        )
    ],
    "blacklist": [
        {"passport_num": "p", "entry_dt": entry_date}
        for entry_date in (None, day(2), day(5))
    ],
}


def test_foreign_key_audit_distinguishes_null_dangling_and_deleted_parents(run):
    assert run(
        quality.foreign_key_audit, "link child_key problem", **SNOWFLAKE_SCHEMA_ROWS
    ) == {
        ("transaction_terminal", "eve", "no_value"),
        ("transaction_terminal", "dawn", "dangling"),
        ("transaction_card", "dawn", "deleted_parent"),
    }


def test_wide_view_joins_through_soft_deleted_parents(run):
    rows = run(
        marts.warehouse_wide_view,
        "passport_num fio terminal deleted_flg",
        **SNOWFLAKE_SCHEMA_ROWS,
    )
    assert rows == {("p", None, None, 1), ("p", None, "", 0)}


def test_rollup_distinguishes_null_city_from_subtotal(run):
    assert run(
        marts.turnover_rollup, "depth trans_day success_amount", **SNOWFLAKE_SCHEMA_ROWS
    ) == {
        (0, None, 5),
        *(
            (depth, day(event_day), amount)
            for depth in (1, 2, 3)
            for event_day, amount in ((1, 7), (2, -2))
        ),
    }


def test_exposure_starts_at_midnight_of_earliest_blacklist_date(run):
    rows = run(
        marts.blacklisted_client_exposure,
        "blocked_from cards success_amount",
        **SNOWFLAKE_SCHEMA_ROWS,
    )
    assert rows == {(day(2), 1, -2)}


def test_expiry_watchlist_looks_ahead_exactly_thirty_days(run):
    rows = run(
        marts.expiry_watchlist, "reason days_left active_cards", **SNOWFLAKE_SCHEMA_ROWS
    )
    assert rows == {("contract", 30, 0)}


def test_city_hop_spanning_two_extracts_is_flagged_as_missed(run):
    feed = [
        operation("23:50"),
        operation("00:10", 2, city="South"),
        operation("00:20", 2),
    ]
    rows = run(patterns.history_sequence_hits, "trans_id missed_daily", *feed)
    assert rows == {("t2-00:10", True), ("t2-00:20", False)}


def test_multi_city_matches_are_simultaneous_or_under_61_minutes_earlier(run):
    times = {"A": "10:00", "B": "10:00", "C": "11:00:59.999999", "D": "11:01"}
    feed = [
        operation(time, trans_id=city, account=city, city=city)
        for city, time in times.items()
    ]
    rows = run(patterns.client_multi_city_hour, "city partners", *feed)
    assert rows == {("A", 1), ("B", 1), ("C", 2), ("D", 1)}


def test_equal_amount_ends_probing_run(run):
    feed = [
        decline(f"0{hour}:00", amount=amount)
        for hour, amount in enumerate((9, 8, 8, 7))
    ]
    rows = run(
        patterns.probing_runs,
        "declines minutes",
        *feed,
        operation("04:00:59", amount=6),
    )
    assert rows == {(2, 120)}


def test_velocity_window_excludes_lower_bound(run):
    feed = [decline("10:00"), operation("10:20", amount=None), operation("11:00")]
    rows = run(
        patterns.account_velocity, "declines_20m count_1h count_24h amount_24h", *feed
    )
    assert rows == {(1, 1, 1, 0), (0, 2, 2, 0), (0, 2, 3, 100)}


def test_duplicate_charges_exclude_resent_and_declined_transactions(run):
    feed = [
        *[operation("10:00")] * 2,
        decline("10:01"),
        operation("10:04"),
        operation("10:10"),
    ]
    assert run(patterns.duplicate_charges, "trans_id", *feed) == {("t1-10:04",)}


def test_phone_change_ignores_null_and_empty_values(run):
    feed = [
        operation(f"0{hour}:00", phone=phone)
        for hour, phone in enumerate(["1", "", "1", None, "2"])
    ]
    feed += [operation(time, 2, phone="") for time in ("03:59:59", "04:00")]
    assert run(
        patterns.operations_after_phone_change, "trans_id old_phone new_phone", *feed
    ) == {
        ("t1-04:00", "1", "2"),
        ("t2-03:59:59", "1", "2"),
    }


def test_threshold_sweep_truncates_to_whole_minutes(run):
    feed = [
        operation("10:00"),
        operation("10:30:59", city="South"),
        operation("11:01:59"),
    ]
    rows = run(
        patterns.rule_threshold_sweep, "rule_id max_minutes declines hits", *feed
    )
    assert len(rows) == 17 and rows > {
        (3, 15, 0, 0),
        (3, 30, 0, 1),
        (3, 60, 0, 2),
        (4, 40, 2, 0),
    }


def test_rule_precision_uses_latest_non_null_verdict(run):
    cases = [
        ("a", 0),
        ("a", 1),
        ("a", None),
        ("b", 0),
        ("c", 1),
        ("not in the feed", 1),
    ]
    verdicts = [
        {"case_id": i, "trans_id": trans_id, "is_fraud": label}
        for i, (trans_id, label) in enumerate(cases)
    ]
    feed = [offence(trans_id="a"), offence(trans_id="b"), operation(trans_id="c")]
    columns = "rule_id precision_rate recall_rate"
    rows = run(patterns.rule_precision, columns, *feed, case_verdicts=verdicts)
    assert rows == {(1, 0.5, 0.5), (2, None, 0.0), (3, None, 0.0), (4, None, 0.0)}


def test_evidence_excludes_later_transactions_and_breaks_ties_by_id(run):
    feed = [offence(trans_id="10"), *[decline(trans_id="9")] * 2, decline("12:00:01")]
    assert run(investigation.finding_evidence, "recency trans_id", *feed) == {
        (1, "9"),
        (2, "10"),
    }


def test_hit_with_corrected_time_or_client_is_not_retracted(run):
    make_resent_hit = partial(offence, extract_date=day(2))
    feed = [
        offence(trans_id=trans_id)
        for trans_id in ("time", "client", "declined", "withdrawn", None)
    ]
    feed += [
        make_resent_hit("12:05", trans_id="time"),
        make_resent_hit(trans_id="client", client="other"),
    ]
    feed += [
        make_resent_hit(trans_id="declined", oper_result=DECLINE),
        make_resent_hit(trans_id=None),
    ]
    feed += [offence("13:00", trans_id=None)]
    assert run(investigation.retracted_hits, "trans_id event_dt", *feed) == {
        ("declined", at("12:00")),
        ("withdrawn", at("12:00")),
        (None, at("13:00")),
    }


def test_client_risk_profile_deduplicates_resent_hits(run):
    feed = [
        offence(),
        offence(extract_date=day(2), amount=5),
        decline("13:00", city=None),
    ]
    columns = "transactions declines success_amount cities rule1_events rule2_events"
    assert run(investigation.client_risk_profile, columns, *feed) == {
        (2, 1, 5, 1, 1, 0)
    }


def test_terminal_ranking_breaks_ties_by_volume_then_id(run):
    feed = [offence(trans_id=terminal, terminal=terminal) for terminal in "abc"]
    feed += [operation(trans_id=terminal * 2, terminal=terminal) for terminal in "ad"]
    rows = run(
        investigation.terminal_risk_ranking, "risk_rank terminal flagged_share", *feed
    )
    assert rows == {(1, "b", 1.0), (2, "c", 1.0), (3, "a", 0.5)}


def test_city_hop_routes_are_directed_and_use_exact_median(run):
    city_by_time = {
        "10:00": "North",
        "10:10": "South",
        "10:15": "North",
        "10:30": "South",
    }
    feed = [
        operation(time, city=city, extract_date=day(n))
        for time, city in city_by_time.items()
        for n in (1, 2)
    ]
    rows = run(investigation.city_hop_routes, "from_city hops median_minutes", *feed)
    assert rows == {("North", 2, 12.5), ("South", 1, 5.0)}


def test_streak_counts_consecutive_calendar_days(run):
    times = [at("23:59:59"), at("00:00", 2), at("00:00", 2), at("12:00", 4)]
    report = [
        {"event_dt": time, "passport": passport}
        for time in times
        for passport in ("", None)
    ]
    rows = run(
        investigation.repeat_finding_streaks,
        "passport streak_days events",
        report=report,
    )
    assert rows == {("", 2, 2)}


@pytest.mark.parametrize("skimmers", [[], ["7"]])
def test_skimmer_is_detected_without_false_positives(run, skimmers):
    rng, feed, verdicts = Random(0), [], []
    for card in map(str, range(2000)):
        visited = [str(terminal) for terminal in rng.sample(range(150), 4)]
        feed += [
            operation(trans_id=f"{card} {terminal}", card=card, terminal=terminal)
            for terminal in visited
        ]
        if rng.random() < (0.6 if set(skimmers) & set(visited) else 0.1):
            feed.append(operation(on=2, trans_id=card, card=card, terminal=visited[0]))
            verdicts.append({"case_id": int(card), "trans_id": card, "is_fraud": 1})
    flagged_terminals = run(
        investigation.common_points_of_purchase,
        "terminal",
        *feed,
        case_verdicts=verdicts,
    )
    assert flagged_terminals == set(zip(skimmers))
