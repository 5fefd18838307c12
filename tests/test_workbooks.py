from __future__ import annotations

import io
import zipfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from random import Random

import pytest

from cardwatch.plans import ingest
from cardwatch.schemas import (
    BLACKLIST_SHEET,
    DATE,
    LANDING_FILES,
    MONEY,
    TEXT,
    TIMESTAMP,
    TRANSACTION_SHEET,
    Table,
    schema_of,
)
from cardwatch.sources.workbooks import Workbooks
from tests.support.awkward import generate_edge_case_sheet_rows
from tests.support.tables import at, collect_multiset, make_table_df, write_data_folder
from tests.support.workbooks import (
    RawCell,
    archive,
    make_landing_rows,
    make_sheet_workbook,
    make_workbook,
)

BLACKLIST_NAME = "passports_blacklist_01062021.xlsx"
TRUE, ERROR = RawCell("b", "<v>1</v>"), RawCell("e", "<v>#N/A</v>")
RICH_TEXT_XML = "<is><r><rPr/><t>Те</t></r><r><t>ст</t></r><rPh><t>hint</t></rPh></is>"

# (raw cell value, expected parsed value) pairs for each data type.
CELL_PARSING_CASES = {
    TEXT: [
        (" 007 ", " 007 "),
        ("a\r\nb <&>", "a\r\nb <&>"),
        (4500000001, "4500000001"),
        (12.0, "12"),
        (RawCell("n", "<v>4.08178E+19</v>"), "40817800000000000000"),
        (RawCell("inlineStr", RICH_TEXT_XML), "Тест"),
        (RawCell("str", '<f>"a"</f><v>a</v>'), "a"),
        (1.5, None),
        (TRUE, None),
        (ERROR, None),
    ],
    MONEY: [
        (0.125, Decimal("0.13")),
        (-0.125, Decimal("-0.13")),
        ("1250", Decimal("1250.00")),
        ("2.675", Decimal("2.68")),
        (RawCell("n", "<v>1.5E-2</v>"), Decimal("0.02")),
        ("1 250,00", None),
        ("1e3", None),
        (" 1", None),
        (10**16, None),
    ],
    TIMESTAMP: [
        (44348.5, datetime(2021, 6, 1, 12)),
        (44348.99999999, datetime(2021, 6, 2)),
        (45361.1041666667, datetime(2024, 3, 10, 2, 30)),
        (59, datetime(1900, 2, 28)),
        (61, datetime(1900, 3, 1)),
        ("2021-06-01", datetime(2021, 6, 1)),
        ("2024-03-10 02:30:00", datetime(2024, 3, 10, 2, 30)),
        (60, None),
        (-1, None),
        (3_000_000, None),
        (1e300, None),
        ("2021-02-30", None),
        ("2021-06-01 24:00:00", None),
        ("2021-06-01T12:00:00", None),
        ("44348", None),
    ],
    DATE: [
        (44348.75, date(2021, 6, 1)),
        ("2021-06-01 23:59:59", date(2021, 6, 1)),
        ("never", None),
    ],
}


@pytest.mark.parametrize(
    "kind", CELL_PARSING_CASES, ids=lambda data_type: data_type.typeName()
)
def test_cells_are_parsed_to_column_type_or_rejected(spark, kind):
    raw_values, expected = zip(*CELL_PARSING_CASES[kind])
    content = make_workbook([["value"], *([cell] for cell in raw_values)])
    files_df = make_table_df(
        spark, LANDING_FILES, make_landing_rows({"any name": content})
    )
    sheets = Workbooks.unpack(
        files_df, Table("sheet", schema_of(value=kind))
    ).materialized()
    expected_by_row = dict(enumerate(expected, start=2))
    assert {
        row.sheet_row: row.value for row in sheets.rows().collect()
    } == expected_by_row
    expected_rejects = {
        (row_number, "bad_value")
        for row_number, value in expected_by_row.items()
        if value is None
    }
    assert (
        set(collect_multiset(sheets.rejects(), "sheet_row", "problem"))
        == expected_rejects
    )


def test_feed_round_trips_with_all_workbook_format_options(spark, tmp_path):
    rng = Random(0)
    rows = generate_edge_case_sheet_rows(seed=2)[:300]
    files = {}
    for office, (use_shared_strings, date1904, use_cell_refs) in enumerate(
        product([False, True], repeat=3)
    ):
        header = rng.sample([*TRANSACTION_SHEET.columns, *"abcdefgh"], 28)
        cells = [header, *([row.get(name) for name in header] for row in rows)]
        content = make_workbook(
            cells, shared=use_shared_strings, date1904=date1904, addressed=use_cell_refs
        )
        files[f"{office}/transactions_01062021.xlsx"] = content
    data_dir = write_data_folder(tmp_path, {LANDING_FILES: make_landing_rows(files)})
    assert collect_multiset(
        ingest.read_transaction_workbooks(spark, data_dir)
    ) == Counter(
        (path, row_number, *(row[name] for name in TRANSACTION_SHEET.columns))
        for path in files
        for row_number, row in enumerate(rows, start=2)
    )
    assert ingest.workbook_rejects(spark, data_dir).isEmpty()


def read_zip_members(content):
    with zipfile.ZipFile(io.BytesIO(content)) as zip_file:
        return {name: zip_file.read(name) for name in zip_file.namelist()}


def test_corrupt_files_do_not_fail_job(spark):
    """Simulate corruption by overwriting random bytes in the ZIP archive or its members."""
    rng = Random(0)

    def corrupt_random_byte(content):
        target_offset = rng.randrange(len(content))
        source_offset = rng.randrange(len(content))
        return (
            content[:target_offset]
            + content[source_offset : source_offset + 1]
            + content[target_offset + 1 :]
        )

    valid_workbook = make_sheet_workbook(
        BLACKLIST_SHEET, [{"passport": 7, "start_dt": at("09:00")}] * 3
    )
    members = read_zip_members(valid_workbook)
    contents = [corrupt_random_byte(valid_workbook) for _ in range(4000)]
    contents += [
        archive(members | {name: corrupt_random_byte(members[name])})
        for name in list(members) * 700
    ]
    files_df = make_table_df(
        spark,
        LANDING_FILES,
        make_landing_rows({str(i): content for i, content in enumerate(contents)}),
    )
    sheets = Workbooks.unpack(files_df, BLACKLIST_SHEET).materialized()
    assert sheets.raw.select("file_path").distinct().count() == len(contents)
    assert (
        sheets.rows().toArrow().num_rows > 0 and sheets.rejects().toArrow().num_rows > 0
    )


def truncate_sheet_xml(content):
    """Return a valid ZIP archive whose sheet XML is truncated well after the first rows."""
    members = read_zip_members(content)
    sheet_path = "xl/worksheets/sheet2.xml"
    return archive(members | {sheet_path: members[sheet_path][:-20]})


@pytest.fixture(scope="module")
def mixed_delivery(tmp_path_factory):
    """Write a data folder with a mix of valid and synthetically corrupted workbooks."""
    large_workbook = make_sheet_workbook(
        BLACKLIST_SHEET, [{"passport": "1", "start_dt": at("09:00")}] * 6000
    )
    contents = {
        "gaps": make_workbook(
            [
                ["note", "start_dt", "passport", "passport"],
                [None, at("09:00"), "left", "right"],
                [],
                ["", None, ""],
                ["a note alone", "", ""],
                [None, "soon", 7],
            ]
        ),
        "header only": make_sheet_workbook(BLACKLIST_SHEET, []),
        "wrong header": make_workbook([["Passport", "start_dt"], ["1", "soon"]]),
        "header in row 2": make_workbook([[], BLACKLIST_SHEET.columns, ["1"]]),
        "empty": b"",
        "text": b"passport;start_dt",
        "truncated": large_workbook[: len(large_workbook) // 2],
        "other archive": archive({"notes.txt": "none"}),
        "cut off inside": truncate_sheet_xml(large_workbook),
    }
    files = {
        f"{office}/{BLACKLIST_NAME}": content for office, content in contents.items()
    }
    files[f"archived/{BLACKLIST_NAME}.backup"] = large_workbook
    return write_data_folder(
        tmp_path_factory.mktemp("delivery"), {LANDING_FILES: make_landing_rows(files)}
    )


def test_only_valid_files_produce_rows(spark, mixed_delivery):
    path = f"gaps/{BLACKLIST_NAME}"
    extract_date = date(2021, 6, 1)
    assert collect_multiset(ingest.read_blacklist_workbooks(spark, mixed_delivery)) == {
        (path, 2, extract_date, "left", at("09:00")): 1,
        (path, 5, extract_date, None, None): 1,
        (path, 6, extract_date, "7", None): 1,
    }


def test_workbook_rejects_reports_all_errors(spark, mixed_delivery):
    unreadable_cases = ["empty", "text", "truncated", "other archive", "cut off inside"]
    expected = [
        ("gaps", 6, "start_dt", "bad_value", "soon"),
        ("wrong header", 1, "passport", "missing_column", None),
        ("header in row 2", 1, "passport", "missing_column", None),
        ("header in row 2", 1, "start_dt", "missing_column", None),
        *((office, 0, "", "unreadable", None) for office in unreadable_cases),
    ]
    assert collect_multiset(ingest.workbook_rejects(spark, mixed_delivery)) == Counter(
        (f"{office}/{BLACKLIST_NAME}", *reject_fields)
        for office, *reject_fields in expected
    )
