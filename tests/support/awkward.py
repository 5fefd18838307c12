"""Generate a synthetic dataset with key collisions, skew and other edge cases.

Low-cardinality values produce frequent ties, duplicates and nulls. One account holds a third of
the feed and one row is duplicated hundreds of times. The extracts skip a day, and event times
include the test session time zone's daylight saving gap and the minimum and maximum timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from decimal import Decimal
from random import Random

from cardwatch import schemas
from cardwatch.functions.banking import DECLINE, SUCCESS
from cardwatch.functions.file_names import PREFIXES
from cardwatch.schemas import Entity, Table
from tests.support.tables import Record

EXTRACT_DATES = [date(2024, 3, day) for day in (9, 10, 11, 13)]

_BASE_TIMESTAMP = datetime(2024, 3, 1, 6)
_EXTREME_TIMESTAMPS = [
    datetime.min,
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59),
    datetime.max,
]
_NUM_CLIENTS = 40
# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_CITIES = ["Север"] * 5 + ["Юг", "Юг", "юг", "Юг ", "", None, "Ａ", "\U0001f600"]
_RESULTS = [SUCCESS] * 6 + [DECLINE] * 4 + ["успешно", "", None]
_SURNAMES = [
    "Тестов",
    "ТЕСТОВ ",
    "Тестова",
    "Тстов",
    "Пробин",
    "Пробина",
    "",
    "Ж" * 130,
]
_EXPIRY_DATES = [
    date(2024, 3, 9),
    date(2024, 3, 10),
    date(2024, 3, 31),
    date(2024, 4, 1),
    None,
]


def generate_edge_case_tables(seed: int) -> dict[Table, list[Record]]:
    rng = Random(seed)
    events = _events(rng)
    feed = [row for day in EXTRACT_DATES for row in _generate_extract(rng, events, day)]
    feed += [
        next(row for row in feed if row["date"] and row["oper_result"] == SUCCESS)
    ] * 300
    rng.shuffle(feed)
    skimming_rows, skimming_verdicts = _generate_skimming_scenario(Random(seed))
    return {
        schemas.CARD_FEED: feed + skimming_rows,
        schemas.BLACKLIST_FEED: [_generate_blacklist_sheet_row(rng) for _ in range(30)],
        schemas.BLACKLIST: [_generate_blacklist_log_row(rng) for _ in range(10)],
        schemas.REPORT: _generate_report_rows(rng, events),
        schemas.CASE_VERDICTS: _generate_verdicts(rng, events) + skimming_verdicts,
        schemas.LANDING_FILES: _generate_landing_files(rng),
        schemas.LOAD_LOG: [_generate_load_attempt(rng) for _ in range(16)],
        **{
            entity: _generate_entity_rows(rng, events, entity)
            for entity in schemas.ENTITIES
        },
    }


def generate_edge_case_sheet_rows(seed: int) -> list[Record]:
    """Return spreadsheet-compatible feed rows: no empty strings, fractional seconds or extreme dates."""
    extreme_values = {timestamp.date() for timestamp in _EXTREME_TIMESTAMPS} | set(
        _EXTREME_TIMESTAMPS
    )
    return [
        {name: None if value == "" else value for name, value in row.items()}
        | {"date": row["date"] and row["date"].replace(microsecond=0)}
        for row in generate_edge_case_tables(seed)[schemas.CARD_FEED]
        if extreme_values.isdisjoint(row.values())
    ]


def _make_passport_number(number: int) -> str:
    return f"{number % 31:010}"


def _generate_event(rng: Random) -> Record:
    client_id = 0 if rng.random() < 1 / 3 else rng.randrange(_NUM_CLIENTS)
    account_id = 2 * client_id + (client_id > 0 and rng.random() < 0.2)
    event_time = datetime(2024, 3, rng.randint(6, 13), 1) + timedelta(
        minutes=rng.randrange(150), microseconds=rng.choice([0, 0, 0, 1, 59_999_999])
    )
    return {
        "date": event_time,
        "card": f"k{account_id}",
        "account": f"a{account_id}",
        "account_valid_to": _EXPIRY_DATES[account_id % 5],
        "client": str(client_id),
        "last_name": _SURNAMES[client_id % 8],
        "first_name": ["Тест", " тест", "Проб"][client_id % 3],
        "patronymic": "Тестович",
        "date_of_birth": date(1980, 1, 1 + client_id // 25),
        "passport": _make_passport_number(client_id),
        "passport_valid_to": _EXPIRY_DATES[client_id % 5],
        "phone": "" if client_id % 7 == 6 else f"+7000{client_id // 2}",
        "oper_type": rng.choice(["Покупка", "Взнос"]),
        "amount": Decimal(rng.choice([-500, 0, 1, 99, 100, 10_000, 10**17])) / 100,
        "oper_result": rng.choice(_RESULTS),
        "terminal": str(min(rng.randrange(12), rng.randrange(12))),
        "terminal_type": rng.choice(["POS", "POS", "ATM"]),
        "city": rng.choice(_CITIES),
        "address": rng.choice(["plain", "", ' "a",;\\\r\nb\n', "x" * 129]),
    }


def _generate_amount_probing_events(rng: Random) -> list[Record]:
    """Generate declines with decreasing amounts, then a success, at intervals near the rule's limit."""
    base_event = _generate_event(rng)
    num_declines = rng.randint(2, 5)
    interval = timedelta(seconds=rng.choice([0, 1, 60, 419, 420, 1200]))
    return [
        base_event
        | {
            "date": base_event["date"] + attempt * interval,
            "amount": Decimal(900 - attempt) / 100,
            "oper_result": DECLINE if attempt < num_declines else SUCCESS,
        }
        for attempt in range(num_declines + 1)
    ]


def _events(rng: Random) -> list[Record]:
    events = [_generate_event(rng) for _ in range(900)]
    events += [
        event for _ in range(60) for event in _generate_amount_probing_events(rng)
    ]
    tie_overrides = {"account": "a0", "client": "0", "date": datetime(2024, 3, 9, 2)}
    events += [_generate_event(rng) | tie_overrides for _ in range(100)]
    events += [
        _generate_event(rng) | {"date": timestamp, "date_of_birth": timestamp.date()}
        for timestamp in _EXTREME_TIMESTAMPS * 9
    ]
    return [event | {"trans_id": str(index)} for index, event in enumerate(events)]


def _generate_skimming_scenario(rng: Random) -> tuple[list[Record], list[Record]]:
    """Generate feed rows and fraud verdicts for 20 cards defrauded after using the same terminal."""
    day, rows, verdicts = EXTRACT_DATES[0], [], []
    for card in range(20):
        for hour, terminal in enumerate(["skimmed", f"shop {card}"]):
            id_fields = {
                "trans_id": f"s{card}-{hour}",
                "card": f"s{card}",
                "terminal": terminal,
            }
            date_fields = {
                "extract_date": day,
                "date": datetime.combine(day, time(hour)),
            }
            rows.append(_generate_event(rng) | id_fields | date_fields)
        verdicts.append(
            {"case_id": 10_000 + card, "trans_id": f"s{card}-1", "is_fraud": 1}
        )
    return rows, verdicts


def _corrupt_row(rng: Random, row: Record) -> Record:
    """Copy the row with one random column set to null or to another event's value."""
    column = rng.choice(list(row))
    return row | {column: rng.choice([None, _generate_event(rng).get(column)])}


def _generate_extract(
    rng: Random, events: list[Record], extract_date: date
) -> list[Record]:
    rows = []
    for event in events:
        is_in_window = 0 <= (extract_date - event["date"].date()).days <= 2
        if rng.random() < (
            0.9 if is_in_window or event["date"] in _EXTREME_TIMESTAMPS else 0.03
        ):
            copies = [event] * rng.choice([1] * 8 + [2, 3])
            rows += [
                _corrupt_row(rng, row) if rng.random() < 0.3 else row for row in copies
            ]
    return [row | {"extract_date": extract_date} for row in rows]


def _generate_entity_rows(
    rng: Random, events: list[Record], entity: Entity
) -> list[Record]:
    rows_by_id = {}
    for event in rng.sample(events, 150):
        feed_row = _corrupt_row(rng, event) | {"date": event["date"]}
        row = {name: feed_row[source] for name, source in entity.fed_from.items()}
        rows_by_id[row[entity.id_column]] = row | {
            "create_dt": _BASE_TIMESTAMP,
            "update_dt": rng.choice([None, _BASE_TIMESTAMP + timedelta(days=1)]),
            "deleted_flg": rng.choice([0, 0, 0, 1, 2]),
        }
    return [row for key, row in rows_by_id.items() if key is not None]


def _pick_blacklisted_passport(rng: Random) -> str | None:
    return rng.choice(
        [
            None,
            "",
            " " + _make_passport_number(1),
            *map(_make_passport_number, range(0, 20, 2)),
        ]
    )


def _generate_blacklist_sheet_row(rng: Random) -> Record:
    return {
        "extract_date": rng.choice([*EXTRACT_DATES, date(2024, 3, 12)]),
        "passport": _pick_blacklisted_passport(rng),
        "start_dt": _generate_event(rng)["date"] if rng.random() < 0.9 else None,
    }


def _generate_blacklist_log_row(rng: Random) -> Record:
    return {
        "passport_num": _pick_blacklisted_passport(rng),
        "entry_dt": rng.choice([None, *EXTRACT_DATES]),
        "create_dt": _BASE_TIMESTAMP + timedelta(days=rng.randrange(2)),
    }


def _generate_report_rows(rng: Random, events: list[Record]) -> list[Record]:
    rows = [
        {
            "event_dt": event["date"],
            "passport": rng.choice([event["passport"]] * 5 + [None]),
            "fio": rng.choice([None, "", event["last_name"]]),
            "phone": event["phone"],
            "event_type": rng.choice(["one", "other"]),
            "report_dt": _BASE_TIMESTAMP + timedelta(days=rng.randrange(3)),
        }
        for event in rng.choices(events, k=300)
        if int(event["client"]) % 2 == 0
    ]
    return rows + rows[:1] * 100


def _generate_verdicts(rng: Random, events: list[Record]) -> list[Record]:
    trans_ids = [None, "unknown", *(event["trans_id"] for event in events)]
    return [
        {
            "case_id": case_id,
            "trans_id": trans_id,
            "is_fraud": rng.choice([0, 0, 1, 1, 2, None]),
        }
        for case_id, trans_id in enumerate(rng.choices(trans_ids, k=800))
    ]


def _generate_landing_files(rng: Random) -> list[Record]:
    date_stamps = [f"{day:%d%m%Y}" for day in EXTRACT_DATES]
    file_names = [
        f"{prefix}{stamp}.xlsx" for prefix in PREFIXES.values() for stamp in date_stamps
    ]
    paths = {
        f"o{office}/{name}" for office in range(5) for name in rng.sample(file_names, 7)
    }
    paths |= {f"o0/copies/{name}" for name in file_names[:2]} | {
        file_names[0],
        "notes/readme.txt",
    }
    paths |= {
        f"o1/{file_names[0]}.backup",
        f"o1/~${file_names[0]}",
        "o1/transactions_09032024.XLSX",
    }
    invalid_stamp_pairs = [
        ("30022024",) * 2,
        ("1a234567", "1b234567"),
        ("0903202٤", "09032024"),
    ]
    for office, pair in enumerate(
        [*invalid_stamp_pairs, ("01010000",) * 2, ("0903\n024",) * 2]
    ):
        paths |= {
            f"x{office}/{prefix}{stamp}.xlsx"
            for prefix, stamp in zip(PREFIXES.values(), pair)
        }
    arrival_times = [
        datetime.combine(day, time(2, 30, 0, 500_000)) for day in EXTRACT_DATES
    ]
    return [
        {
            "file_path": path,
            "modified_at": rng.choice([_BASE_TIMESTAMP, *arrival_times]),
            "content": b"",
        }
        for path in sorted(paths)
    ]


def _generate_load_attempt(rng: Random) -> Record:
    return {
        "folder": f"o{rng.randrange(3)}",
        "batch_date": rng.choice(EXTRACT_DATES),
        "status": rng.choice(["loaded", "failed", "failed", "failed", "Loaded"]),
        "logged_at": _BASE_TIMESTAMP + timedelta(hours=rng.randrange(2)),
    }
