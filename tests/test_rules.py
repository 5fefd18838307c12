"""Edge cases for the four fraud rules. Each scenario uses an account and client named after it."""

from __future__ import annotations

from collections import Counter

import pytest

from cardwatch.functions.banking import DECLINE
from cardwatch.operators import rules
from cardwatch.operators.blacklist import get_blocked_passports
from cardwatch.schemas import BLACKLIST, BLACKLIST_FEED
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
)


def decline(time, amount=100, **overrides):
    return operation(time, amount=amount, oper_result=DECLINE, **overrides)


def make_probing_sequence(*amounts, end="10:10"):
    """Build declines one minute apart from 10:00, then a success at `end` for the last amount."""
    *declined_amounts, success_amount = amounts
    declines = [
        decline(f"10:0{minute}", amount)
        for minute, amount in enumerate(declined_amounts)
    ]
    return [*declines, operation(end, amount=success_amount)]


def assert_rule_matches(spark, rule, positive_cases, negative_cases):
    rows = [
        row | {"client": name, "account": row["account"] and f"{name} {row['account']}"}
        for name, scenario in (positive_cases | negative_cases).items()
        for row in scenario
    ]
    assert Counter(
        collect_sorted_column(rule(make_feed_df(spark, *rows)), "client")
    ) == dict.fromkeys(positive_cases, 1)


@pytest.mark.parametrize(
    ("rule", "expiry"),
    [
        (rules.expired_passport, "passport_valid_to"),
        (rules.expired_account, "account_valid_to"),
    ],
)
def test_expiry_rules_trigger_after_start_of_expiry_date(spark, rule, expiry):
    expiry_override = {expiry: day(1)}
    positive_cases = {
        "a second after midnight": [operation("00:00:01", **expiry_override)]
    }
    negative_cases = {
        "at midnight": [operation("00:00:00", **expiry_override)],
        "no expiry": [operation(**{expiry: None})],
        "no time": [operation(None, **expiry_override)],
        "declined": [decline("12:00", **expiry_override)],
        "result spelled otherwise": [
            operation(oper_result="успешно", **expiry_override)
        ],
    }
    assert_rule_matches(spark, rule, positive_cases, negative_cases)


def test_city_hop(spark):
    north_row = operation("10:00")
    south_row = operation("10:30", city="South")
    positive_cases = {
        "60:59 apart": [north_row, operation("11:00:59", city="South")],
        "a decline between": [north_row, decline("10:10", city="West"), south_row],
        "another card": [north_row, south_row | {"card": "card-2"}],
        "trailing space": [north_row, south_row | {"city": "North "}],
        "repeated rows": [north_row, north_row, south_row, south_row],
        "no account": [north_row | {"account": None}, south_row | {"account": None}],
    }
    negative_cases = {
        "61:00 apart": [north_row, operation("11:01:00", city="South")],
        "another account": [north_row, south_row | {"account": "account-2"}],
        "an unknown city between": [
            north_row,
            operation("10:10", city=None),
            south_row,
        ],
        "declined elsewhere": [north_row, decline("10:30", city="South")],
        "another extract": [north_row, south_row | {"extract_date": day(2)}],
    }
    assert_rule_matches(spark, rules.city_hop, positive_cases, negative_cases)


def test_amount_probing(spark):
    positive_cases = {
        "over 20:59": make_probing_sequence(900, 800, 700, 600, end="10:20:59"),
        "five declines": make_probing_sequence(900, 800, 700, 600, 500, 400),
        "steps of a cent": make_probing_sequence("0.04", "0.03", "0.02", "0.01"),
    }
    negative_cases = {
        "over 21:00": make_probing_sequence(900, 800, 700, 600, end="10:21:00"),
        "two declines": make_probing_sequence(900, 800, 700),
        "equal amounts": make_probing_sequence(900, 800, 800, 600),
        "an unknown amount": make_probing_sequence(900, None, 700, 600),
        "a larger success": make_probing_sequence(900, 800, 700, 750),
        "a repeated decline": [
            *make_probing_sequence(900, 800, 700, 600),
            decline("10:01", 800),
        ],
        "another result between": [
            *make_probing_sequence(900, 800, 700, 600),
            operation("10:05", oper_result=None),
        ],
    }
    assert_rule_matches(spark, rules.amount_probing, positive_cases, negative_cases)


def test_hit_uses_last_operation_time_and_first_operation_client(spark):
    rows = [
        *make_probing_sequence(900, 800, 700, 600),
        operation("10:30", city="South"),
    ]
    feed_df = make_feed_df(
        spark, *(row | {"client": str(i)} for i, row in enumerate(rows))
    )
    assert set(
        collect_multiset(
            rules.find_fraud_hits(feed_df), "rule_id", "client", "event_dt"
        )
    ) == {
        (rules.AMOUNT_PROBING, "0", at("10:10")),
        (rules.CITY_HOP, "3", at("10:30")),
    }


def test_thresholds_and_result_values_are_configurable(spark):
    settings = rules.RuleSettings(
        120, 30, probing_declines=1, success="yes", decline="no"
    )
    feed_df = make_feed_df(
        spark,
        operation("10:00", amount=2, oper_result="no"),
        operation("10:30", amount=1, oper_result="yes"),
        operation("12:30", city="South", oper_result="yes"),
    )
    assert collect_sorted_column(
        rules.find_fraud_hits(feed_df, settings), "rule_id"
    ) == [3, 4]
    with pytest.raises(ValueError, match="at least one decline"):
        rules.RuleSettings(probing_declines=0)


def test_passport_block_applies_from_start_date_known_as_of_extract(spark):
    blacklist_rows = [
        {
            "extract_date": day(2),
            "passport": "0000000001",
            "start_dt": at("18:00", on=2),
        },
        {
            "extract_date": day(3),
            "passport": "0000000001",
            "start_dt": at("18:00", on=1),
        },
    ]
    blocked_passports_df = get_blocked_passports(
        make_table_df(spark, BLACKLIST),
        make_table_df(spark, BLACKLIST_FEED, blacklist_rows * 2),
    )
    day_pairs = [(1, 1), (1, 2), (2, 2), (1, 3)]
    feed_df = make_feed_df(
        spark,
        *(
            operation("00:00", event_day, extract_date=day(extract_day))
            for event_day, extract_day in day_pairs
        ),
    )
    hits_df = rules.blocked_passport(feed_df, blocked_passports_df)
    assert collect_multiset(hits_df, "extract_date", "blocked_from") == {
        (day(2), day(2)): 1,
        (day(3), day(1)): 1,
    }


def test_expired_and_blocked_passport_produces_one_hit_per_operation(spark):
    blacklist_df = make_table_df(
        spark, BLACKLIST, [{"passport_num": "0000000001", "entry_dt": day(1)}]
    )
    feed_df = make_feed_df(
        spark, operation("10:00"), operation("11:00", passport_valid_to=day(1))
    )
    assert collect_sorted_column(rules.find_fraud_hits(feed_df), "event_dt") == [
        at("11:00")
    ]
    screened_hits_df = rules.find_fraud_hits(
        feed_df, blocks=get_blocked_passports(blacklist_df)
    )
    assert collect_sorted_column(screened_hits_df, "event_dt") == [
        at("10:00"),
        at("11:00"),
    ]
