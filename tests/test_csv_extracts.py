from __future__ import annotations

from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from cardwatch.schemas import CARD_FEED, TRANSACTION_SHEET
from cardwatch.sources.csv_extracts import (
    CRLF,
    UnreadableExtract,
    read_extracts,
    write_extracts,
)
from cardwatch.warehouse.staging import stage_csv_extracts
from cardwatch.warehouse.store import Store
from tests.support.tables import (
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    operation,
)

HEADER = ",".join(TRANSACTION_SHEET.columns)
# Synthetic values that exercise CSV parser edge cases.
EDGE_CASE_TEXTS = [
    *(None, "", " ", '"', '""', ",", "\\", '\\"', "\\N", "null", "#1", "007", " a\t"),
    *("\n", "\r", "\r\n", 'a\n"b",\r', "\x00", '\x00"'),
    *("\N{BYTE ORDER MARK}", "\N{LINE SEPARATOR}", "й", "и\N{COMBINING BREVE}"),
    *("\U0001f600", "x" * 100_000, HEADER),
]


def test_round_trip_preserves_all_values(spark, tmp_path):
    times = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime.min,
        datetime(1582, 10, 10),
        datetime.max,
    ]
    feed_df = make_feed_df(
        spark,
        *(
            operation(trans_id=text, phone=text, address=text)
            for text in EDGE_CASE_TEXTS * 2
        ),
        *(operation(on=2, date=time, date_of_birth=time.date()) for time in times),
        *(
            operation(amount=amount)
            for amount in (None, 0, "-0.01", "9999999999999999.99")
        ),
        {"extract_date": date(999, 1, 2)},
    )
    write_extracts(feed_df, str(tmp_path))
    actual_df = read_extracts(spark, str(tmp_path))
    assert (
        actual_df.exceptAll(feed_df).isEmpty()
        and feed_df.exceptAll(actual_df).isEmpty()
    )


def test_reads_single_file_extract(spark, tmp_path):
    (tmp_path / "transactions_01062021.csv").write_text(f"{HEADER}\n007{',' * 19}\n")
    assert collect_multiset(
        read_extracts(spark, str(tmp_path)), "extract_date", "trans_id", "card"
    ) == {(day(1), "007", None): 1}


def test_header_only_file_is_empty_extract_and_missing_header_raises(spark, tmp_path):
    (tmp_path / "transactions_01062021.csv").write_text(HEADER)
    assert read_extracts(spark, str(tmp_path)).collect() == []
    (tmp_path / "transactions_02062021.csv").touch()
    with pytest.raises(UnreadableExtract):
        read_extracts(spark, str(tmp_path))


def test_reads_crlf_line_endings_when_configured(spark, tmp_path):
    (tmp_path / "transactions_01062021.csv").write_text(
        f"{HEADER}\r\n1{',' * 19}Main Street\r\n"
    )
    assert collect_sorted_column(
        read_extracts(spark, str(tmp_path), row_end=CRLF), "address"
    ) == ["Main Street"]


@pytest.mark.parametrize(
    ("name", "text"),
    [
        ("transactions_02062021.csv", HEADER.replace("card,account", "account,card")),
        ("transactions_02062021.csv", f"{HEADER}\n1,2021-06-02"),
        ("transactions_02062021.csv", f"{HEADER}\n1,yesterday{',' * 18}"),
        ("transactions_31062021.csv", f"{HEADER}\n1{',' * 19}"),
        ("transactions_02062021.csv", f"{HEADER}\r\n1{',' * 19}\r\n"),
        ("notes.csv", HEADER),
        ("transactions_02062021.csv", ""),
        ("transactions_02062021.csv", "\N{BYTE ORDER MARK}\n\n"),
    ],
    ids=[
        "header",
        "short row",
        "bad time",
        "bad date",
        "CRLF",
        "no extract",
        "no bytes",
        "blank",
    ],
)
def test_invalid_delivery_leaves_staged_feed_unchanged(spark, tmp_path, name, text):
    staging = Store(spark, str(tmp_path / "staging"))
    with staging.batch("before") as batch:
        batch.replace(CARD_FEED, make_feed_df(spark, operation(trans_id="staged")))
    (tmp_path / name).write_text(text)
    with pytest.raises((PySparkException, Py4JJavaError, UnreadableExtract)):
        stage_csv_extracts(staging, str(tmp_path))
    assert collect_sorted_column(
        Store(spark, staging.root).read(CARD_FEED), "trans_id"
    ) == ["staged"]
