"""Compare sketch estimates with exact results on inputs large enough to force approximation."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from random import Random

from cardwatch.analytics import sketches
from cardwatch.functions.banking import DECLINE, SUCCESS
from cardwatch.plans import marts
from cardwatch.schemas import CARD_FEED, TERMINALS, TRANSACTIONS
from tests.support.tables import at, make_table_df, make_df, write_data_folder


def test_active_card_estimates_are_within_five_percent(spark, tmp_path):
    rng = Random(0)
    valid_rows = [
        (
            "Big",
            at("12:00", day_number),
            str(rng.randrange(day_number * 9000, day_number * 9000 + 30_000)),
        )
        for day_number in (1, 2, 3, 5, 9)
        for _ in range(20_000)
    ]
    valid_rows += [("big", at("00:00"), ""), ("big", at("23:59:59", 3), "1")] * 2
    invalid_rows = [
        (None, at("12:00"), "1"),
        ("Big", None, "1"),
        ("Big", at("12:00", 4), None),
    ]
    cards_by_city_day = defaultdict(set)
    for city, time, card in valid_rows:
        cards_by_city_day[city, time.date()].add(card)
    feed_rows = [
        dict(zip(("city", "date", "card"), row)) for row in valid_rows + invalid_rows
    ]
    data_dir = write_data_folder(tmp_path, {CARD_FEED: feed_rows})

    estimates = marts.approx_active_cards(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(cards_by_city_day)
    for city, day, daily_estimate, three_day_estimate in estimates:
        three_day_cards = set().union(
            *(
                cards_by_city_day[city, day - timedelta(days_ago)]
                for days_ago in range(3)
            )
        )
        assert abs(daily_estimate - len(cards_by_city_day[city, day])) <= 0.05 * len(
            cards_by_city_day[city, day]
        )
        assert abs(three_day_estimate - len(three_day_cards)) <= 0.05 * len(
            three_day_cards
        )


def test_quantile_estimates_are_input_amounts_within_rank_error_bound(spark):
    rng = Random(0)
    cents_by_type = {
        "many": [int(rng.lognormvariate(10, 3)) - 5000 for _ in range(100_000)],
        "huge": [10**18 - 1, 10**18 - 2, -(10**17)],
        "one": [1],
    }
    amounts_by_type = {
        oper_type: sorted(Decimal(cents) / 100 for cents in values)
        for oper_type, values in cents_by_type.items()
    }
    valid_row = {
        "terminal": "t",
        "oper_result": SUCCESS,
        "oper_type": "one",
        "amt": Decimal(7),
    }
    rows = [
        valid_row | {"oper_type": oper_type, "amt": amt}
        for oper_type in amounts_by_type
        for amt in amounts_by_type[oper_type]
    ]
    rows += [valid_row | {name: None} for name in valid_row] + [
        valid_row | {"oper_result": DECLINE}
    ]
    terminals_df = make_table_df(
        spark, TERMINALS, [{"terminal_id": "t", "terminal_city": "North"}]
    )

    estimates = sketches.estimate_amount_quantiles(
        make_table_df(spark, TRANSACTIONS, rows), terminals_df
    ).collect()
    assert sorted(row.oper_type for row in estimates) == sorted(amounts_by_type)
    for row in estimates:
        assert row.transactions == len(amounts_by_type[row.oper_type])
        for name, quantile in sketches.QUANTILES.items():
            ranks = [
                rank
                for rank, amt in enumerate(amounts_by_type[row.oper_type], 1)
                if amt == row[name]
            ]
            rank_error = min(abs(rank - quantile * row.transactions) for rank in ranks)
            assert rank_error <= 0.005 * row.transactions + 1


def test_finds_all_heavy_hitters_in_high_cardinality_input(spark):
    total_rows = 200_000
    frequent_key_counts = Counter(
        {"pooled": 60_000, "": 2000, "at the limit": 1000, "below": 799, None: 9000}
    )
    accounts = [
        *frequent_key_counts.elements(),
        *map(str, range(total_rows - frequent_key_counts.total())),
    ]
    Random(0).shuffle(accounts)
    rows = ((account, str(i), None) for i, account in enumerate(accounts))
    feed_df = make_df(spark, "account STRING, card STRING, client STRING", rows)

    heavy_hitters = sketches.find_heavy_hitters(feed_df, feed_df.columns).collect()
    assert {row.key_column for row in heavy_hitters} == {"account"}
    assert sorted(row.key_value for row in heavy_hitters) == [
        "",
        "at the limit",
        "pooled",
    ]
    assert all(
        abs(row.est_rows - frequent_key_counts[row.key_value]) <= total_rows / 1000
        for row in heavy_hitters
    )
