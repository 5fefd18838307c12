from __future__ import annotations

import io
import zipfile

from cardwatch.plans import loads, loads_sql
from cardwatch.schemas import (
    BLACKLIST,
    CARD_FEED,
    CLIENTS,
    LANDING_FILES,
    LOAD_LOG,
    REPORT,
    TRANSACTIONS,
)
from cardwatch.session import session_settings
from cardwatch.sources.landing import read_landing_folders
from cardwatch.warehouse.daily import open_warehouse
from cardwatch.warehouse.landing import PAIR_LOG, load_landing
from tests.support.awkward import EXTRACT_DATES, generate_edge_case_sheet_rows
from tests.support.sql import assert_matches_sql
from tests.support.tables import (
    at,
    collect_multiset,
    collect_sorted_column,
    day,
    make_table_df,
    operation,
    write_data_folder,
)
from tests.support.workbooks import make_landing_rows, make_workbook_pair, make_workbook


def make_office_files(office, on=1):
    transactions = [operation(on=on, trans_id=f"{office} {on}")]
    return make_workbook_pair(office, day(on), transactions, [{"passport": office}])


def make_landing_files_df(spark, files):
    return make_table_df(spark, LANDING_FILES, make_landing_rows(files))


def test_multi_office_load_matches_reference_report(spark, tmp_path):
    feed_rows = generate_edge_case_sheet_rows(seed=3)
    files = make_workbook_pair("loaded before", EXTRACT_DATES[0], feed_rows[:100])
    for date in EXTRACT_DATES:
        extract_rows = [row for row in feed_rows if row["extract_date"] == date]
        for office in range(3):
            files |= make_workbook_pair(
                f"office {office}", date, extract_rows[office::3]
            )
    log_rows = [
        {"folder": "loaded before", "batch_date": EXTRACT_DATES[0], "status": "loaded"}
    ]
    tables = {
        CARD_FEED: feed_rows,
        LANDING_FILES: make_landing_rows(files),
        LOAD_LOG: log_rows,
    }
    data_dir = write_data_folder(tmp_path, tables)
    report_df = loads.landing_folder_load(spark, data_dir)
    assert assert_matches_sql(report_df, loads_sql.REPORT_FROM_EMPTY, data_dir) > 50


def test_invalid_pairs_are_logged_without_blocking_others_and_load_once_fixed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("cardwatch.warehouse.landing._PAIRS_PER_FILTER", 1)
    offices = ("sound", "half", "doubled", "garbled", "narrow")
    valid_files = {
        path: content
        for office in offices
        for path, content in make_office_files(office).items()
    }
    # These defects are synthetic.
    faulty_files = valid_files | {
        "doubled/copy/transactions_01062021.xlsx": b"",
        "garbled/transactions_01062021.xlsx": b"not a workbook",
        "narrow/passports_blacklist_01062021.xlsx": make_workbook([["passport"]]),
        "undated/transactions_99999999.xlsx": b"",
    }
    del faulty_files["half/transactions_01062021.xlsx"]
    warehouse = open_warehouse(spark, str(tmp_path))

    load_landing(warehouse, make_landing_files_df(spark, faulty_files))
    assert set(
        collect_multiset(warehouse.read(PAIR_LOG), "folder", "status", "reason")
    ) == {
        ("sound", "loaded", None),
        ("half", "refused", "missing_file"),
        ("doubled", "refused", "extra_files"),
        ("undated", "refused", "bad_stamp"),
        ("garbled", "failed", "transactions unreadable"),
        ("narrow", "failed", "blacklist missing_column start_dt"),
    }
    assert collect_sorted_column(warehouse.read(TRANSACTIONS), "trans_id") == [
        "sound 1"
    ]
    assert collect_sorted_column(warehouse.read(BLACKLIST), "passport_num") == ["sound"]

    retry_log_df = load_landing(warehouse, make_landing_files_df(spark, valid_files))
    assert collect_multiset(retry_log_df, "status") == {("loaded",): 4}
    assert collect_multiset(warehouse.read(TRANSACTIONS), "deleted_flg") == {(0,): 5}
    assert collect_sorted_column(warehouse.read(BLACKLIST), "passport_num") == sorted(
        offices
    )

    batch_count = len(warehouse.log)
    assert load_landing(warehouse, make_landing_files_df(spark, valid_files)).isEmpty()
    assert len(open_warehouse(spark, str(tmp_path)).log) == batch_count


def test_batches_load_in_date_order_even_when_empty(spark, tmp_path):
    warehouse = open_warehouse(spark, str(tmp_path))
    load_landing(
        warehouse,
        make_landing_files_df(
            spark, make_workbook_pair("a", day(31)) | make_office_files("a", on=30)
        ),
    )
    assert warehouse.labels == ["opening", "2021-06-30", "2021-07-01"]
    audit_values = collect_multiset(
        warehouse.read(TRANSACTIONS), "update_dt", "deleted_flg"
    )
    assert audit_values == {(at("06:00", on=32), 1): 1}


def test_read_landing_folders_returns_file_paths_and_contents(spark, tmp_path):
    office_paths = ["офис 1/a b+%20.xlsx", "офис 1/x=1/c.xlsx"]
    for path in ["top.txt", *office_paths]:
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_bytes(path.encode())
    files_df = read_landing_folders(spark, str(tmp_path))
    contents = {
        row.file_path: bytes(row.content).decode() for row in files_df.collect()
    }
    assert contents == {"./top.txt": "top.txt", **{path: path for path in office_paths}}


def test_path_filter_prunes_files_from_scan(spark, tmp_path):
    for name in ("a", "b", "c"):
        (tmp_path / name).write_text(name)
    files_df = read_landing_folders(spark, str(tmp_path))
    assert files_df.rdd.getNumPartitions() == 3
    assert files_df.where("file_path = './b'").rdd.getNumPartitions() == 1


def make_corrupt_lzma_zip():
    """Build a synthetic zip file whose members fail to decompress."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(io.BytesIO(make_workbook([["passport"]]))) as source_zip:
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_LZMA) as lzma_zip:
            for name in source_zip.namelist():
                lzma_zip.writestr(name, source_zip.read(name))
    content = bytearray(buffer.getvalue())
    for member in lzma_zip.infolist():
        data_offset = member.header_offset + 30 + len(member.filename) + 9
        content[data_offset : data_offset + 8] = b"\xff" * 8
    return bytes(content)


def test_empty_and_corrupt_files_are_logged_and_only_failed_pairs_are_retried(
    spark, tmp_path
):
    files = (
        make_office_files("sound")
        | make_office_files("empty +1")
        | make_office_files("damaged")
    )
    files["empty +1/transactions_01062021.xlsx"] = b""
    files["damaged/passports_blacklist_01062021.xlsx"] = make_corrupt_lzma_zip()
    for path, content in files.items():
        (tmp_path / "landing" / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "landing" / path).write_bytes(content)
    warehouse = open_warehouse(spark, str(tmp_path / "warehouse"))
    landing_df = read_landing_folders(spark, str(tmp_path / "landing"))
    assert set(
        collect_multiset(load_landing(warehouse, landing_df), "folder", "reason")
    ) == {
        ("sound", None),
        ("empty +1", "transactions unreadable"),
        ("damaged", "blacklist unreadable"),
    }

    # Make the already loaded file exceed maxLength so that rereading it would raise an error.
    with session_settings(spark, {"spark.sql.sources.binaryFile.maxLength": "100000"}):
        (tmp_path / "landing/sound/transactions_01062021.xlsx").write_bytes(
            bytes(200_000)
        )
        retry_log_df = load_landing(
            warehouse, read_landing_folders(spark, str(tmp_path / "landing"))
        )
    assert collect_multiset(retry_log_df, "status") == {("failed",): 2}


def test_late_arriving_pair_keeps_load_timestamps_monotonic(spark, tmp_path):
    def make_expired_passport_files(on):
        return make_workbook_pair(
            "a", day(on), [operation(on=on, phone=str(on), passport_valid_to=day(0))]
        )

    warehouse = open_warehouse(spark, str(tmp_path))
    for files in (
        make_expired_passport_files(5),
        make_expired_passport_files(5) | make_expired_passport_files(1),
    ):
        load_landing(warehouse, make_landing_files_df(spark, files))
    first_load_time = at("06:00", on=6)
    second_load_time = at("06:00:01", on=6)
    assert collect_multiset(warehouse.read(CLIENTS), "create_dt", "update_dt") == {
        (first_load_time, second_load_time): 1
    }
    report_rows = collect_multiset(warehouse.read(REPORT), "event_dt", "report_dt")
    assert set(report_rows) == {
        (at("12:00", on=5), first_load_time),
        (at("12:00"), second_load_time),
    }


def test_each_run_loads_arrived_pairs_for_completed_days(spark, tmp_path):
    arrival_times = {
        ("early", 1): at("01:00"),
        ("on the dot", 1): at("06:00", on=2),
        ("late", 1): at("06:00:00.000001", on=2),
        ("next", 2): at("05:00", on=2),
    }
    landing_rows = [
        row | {"modified_at": arrival_time}
        for (office, on), arrival_time in arrival_times.items()
        for row in make_landing_rows(make_office_files(office, on))
    ]
    counts_df = loads.late_office_supplement(
        spark, write_data_folder(tmp_path, {LANDING_FILES: landing_rows})
    )
    assert sorted(
        collect_multiset(
            counts_df.where("table_name = 'transactions'").drop("table_name")
        )
    ) == [
        (at("06:00", on=2), day(1), False, 2, 2, 2, 0, 0),
        (at("06:00", on=3), day(1), True, 1, 3, 1, 0, 0),
        (at("06:00", on=3), day(2), False, 1, 4, 1, 3, 3),
    ]
