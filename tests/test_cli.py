from __future__ import annotations

import pytest

from cardwatch.cli import main
from cardwatch.operators.rules import CITY_HOP, RULE_LABELS
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_SHEET,
    CLIENTS,
    TRACED_REPORT,
    TRANSACTION_SHEET,
    TRANSACTIONS,
)
from cardwatch.sources.csv_extracts import write_extracts
from cardwatch.sources.tables import read_table
from cardwatch.warehouse.store import Store
from tests.support.tables import (
    collect_multiset,
    collect_sorted_column,
    day,
    make_feed_df,
    make_table_df,
    operation,
)
from tests.support.workbooks import make_workbook_pair, make_workbook

CITY_CHANGE_OPERATIONS = [operation("10:00"), operation("10:30", city="South")]


@pytest.fixture
def cardwatch(spark, capsys):
    """Run a CLI command and return its exit status and combined stdout and stderr."""

    def run_cli(*args):
        status = main([str(arg) for arg in args])
        return status, "".join(capsys.readouterr())

    return run_cli


def deliver(directory, files):
    for path, content in files.items():
        (directory / path).parent.mkdir(parents=True, exist_ok=True)
        (directory / path).write_bytes(content)
    return [directory / path for path in files]


def test_daily_extracts_load_from_any_format_and_can_be_queried(
    spark, cardwatch, tmp_path
):
    root = tmp_path / "warehouse"
    day1_files = deliver(
        tmp_path, make_workbook_pair("in", day(1), CITY_CHANGE_OPERATIONS)
    )
    write_extracts(make_feed_df(spark, operation(on=2)), str(tmp_path))
    make_table_df(spark, BLACKLIST_SHEET).write.parquet(
        str(tmp_path / "blocked.parquet")
    )
    day2_args = [
        tmp_path / "transactions_02062021",
        tmp_path / "blocked.parquet",
        "--date",
        day(2),
    ]

    assert cardwatch("load", root, *day1_files) == (0, "Loaded 2021-06-01\n")
    assert cardwatch("load", root, *day2_args, "--wall-clock") == (
        0,
        "Loaded 2021-06-02\n",
    )
    assert "loaded already" in cardwatch("load", root, *day1_files)[1]

    assert RULE_LABELS[CITY_HOP] in cardwatch("report", root)[1]
    assert "t2-12:00" in cardwatch("show", root, "transactions")[1]
    assert (
        "t2-12:00" not in cardwatch("show", root, "transactions", "--as-of", day(1))[1]
    )
    assert f"{root}/transactions/000001-" in cardwatch("superseded", root)[1]

    cardwatch("report", root, "--output", tmp_path / "listing")
    assert collect_sorted_column(
        spark.read.parquet(str(tmp_path / "listing")), "line_no"
    ) == [1]
    cardwatch("status", root, "--output", tmp_path / "status")
    counts = collect_multiset(spark.read.parquet(str(tmp_path / "status")))
    assert (day(2), "transactions", 3, 1, 2, 2) in counts


# These corrupt files are synthetic.
@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (b"", "empty file"),
        (b"text", "unreadable"),
        (make_workbook([["date"]]), "missing_column"),
    ],
    ids=["empty", "text", "narrow"],
)
def test_unreadable_workbook_is_not_treated_as_empty_extract(
    cardwatch, tmp_path, content, complaint
):
    files = deliver(
        tmp_path,
        make_workbook_pair("in", day(1)) | {"in/transactions_01062021.xlsx": content},
    )
    status, output = cardwatch("load", tmp_path / "warehouse", *files)
    assert status == 1 and complaint in output
    assert cardwatch("report", tmp_path / "warehouse")[0] == 1


@pytest.mark.parametrize(
    ("stamp", "complaint"), [("02062021", "stamp"), ("01062021", "not exist")]
)
def test_load_rejects_mismatched_or_missing_files(
    cardwatch, tmp_path, stamp, complaint
):
    files = ["transactions_01062021.xlsx", f"passports_blacklist_{stamp}.xlsx"]
    status, output = cardwatch("load", tmp_path, *files)
    assert status == 1 and complaint in output


def test_launch_loads_valid_deliveries_and_fails_if_any_are_invalid(
    spark, cardwatch, tmp_path
):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    deliver(
        landing_dir,
        make_workbook_pair(".", day(1), CITY_CHANGE_OPERATIONS)
        | {"transactions_02062021.xlsx": b"half a pair"},
    )
    strict_result = cardwatch("launch", root, landing_dir, "--one-pair")
    assert strict_result == (1, "cardwatch: folder .: extra_files\n")

    status, output = cardwatch("launch", root, landing_dir)
    assert status == 1 and "missing_file" in output
    assert Store(spark, str(root)).read(TRANSACTIONS).count() == 2

    deliver(landing_dir, make_workbook_pair(".", day(2)))
    assert cardwatch("launch", root, landing_dir, "--incremental")[0] == 0
    assert collect_multiset(
        Store(spark, str(root)).read(TRANSACTIONS), "deleted_flg"
    ) == {(0,): 2}


def test_builtin_job_runs_by_name(cardwatch, small_data):
    status, output = cardwatch("--rows", 1, "job", "turnover_rollup", small_data)
    assert status == 0 and "success_amount" in output


def test_adopt_imports_existing_tables_only_once(
    spark, cardwatch, small_data, tmp_path
):
    assert cardwatch("adopt", tmp_path, tmp_path)[0] == 1
    assert cardwatch("adopt", tmp_path, small_data)[0] == 0
    assert cardwatch("adopt", tmp_path, small_data)[0] == 1
    clients_df = Store(spark, str(tmp_path)).read(CLIENTS)
    assert collect_multiset(clients_df) == collect_multiset(
        read_table(spark, small_data, CLIENTS)
    )


def test_stream_processes_new_files_from_external_writers(spark, cardwatch, tmp_path):
    for i, row in enumerate(CITY_CHANGE_OPERATIONS):
        make_feed_df(spark, row).write.mode("append").parquet(
            str(tmp_path / "inbox" / "card_feed")
        )
        status, output = cardwatch(
            "stream", "city_hop", tmp_path / "inbox", tmp_path / "job"
        )
        assert (status, output.count("South")) == (0, i)


def test_bounded_micro_batches_and_compaction_preserve_all_rows(
    spark, cardwatch, tmp_path
):
    for row in CITY_CHANGE_OPERATIONS:
        writer = make_feed_df(spark, row).coalesce(1).write.mode("append")
        writer.parquet(str(tmp_path / "inbox" / "card_feed"))
    command = ["stream", "transaction_dedup", tmp_path / "inbox", tmp_path / "job"]
    assert cardwatch(*command, "--files-per-trigger", 1)[1].count("card-1") == 2
    assert cardwatch(*command, "--compact")[1].count("card-1") == 2
    labels = Store(spark, str(tmp_path / "job")).labels
    assert labels == ["micro-batch 0", "micro-batch 1", "compaction 2"]


def test_empty_csv_fails_without_side_effects_and_valid_retry_loads(
    spark, cardwatch, tmp_path
):
    root = tmp_path / "warehouse"
    header = ",".join(TRANSACTION_SHEET.columns)
    blacklist = {"passports_blacklist_01062021.csv": b"passport,start_dt\r\n"}
    files = deliver(tmp_path, {"transactions_01062021.csv": b""} | blacklist)
    status, output = cardwatch("load", root, *files, "--crlf")
    assert status == 1 and "empty file" in output and not root.exists()
    files[0].write_text(f"{header}\r\n1,2021-06-01 10:00:00{',' * 18}\r\n")
    assert cardwatch("load", root, *files, "--crlf", "--control-totals")[0] == 0
    assert collect_sorted_column(
        Store(spark, str(root)).read(TRANSACTIONS), "trans_id"
    ) == ["1"]
    assert "superseded" in cardwatch("show", root, "control_totals")[1]


def test_files_are_loaded_once_across_load_and_launch(spark, cardwatch, tmp_path):
    root = tmp_path / "warehouse"
    landing_dir = tmp_path / "landing"
    null_passport_rows = [row | {"passport": None} for row in CITY_CHANGE_OPERATIONS]
    manual_files = deliver(
        landing_dir,
        make_workbook_pair("a", day(1), null_passport_rows, [{"passport": "a"}]),
    )
    launch_files = deliver(
        landing_dir,
        make_workbook_pair("b", day(1), [operation(client="b")], [{"passport": "b"}]),
    )
    assert cardwatch("load", root, *manual_files)[0] == 0
    status, output = cardwatch("launch", root, landing_dir)
    assert status == 0 and "loaded by hand" in output
    assert "loaded already" in cardwatch("load", root, *launch_files)[1]

    assert cardwatch("compact", root)[0] == 0
    warehouse = Store(spark, str(root))
    assert collect_sorted_column(warehouse.read(BLACKLIST), "passport_num") == [
        "a",
        "b",
    ]
    assert collect_multiset(warehouse.read(TRACED_REPORT), "rule_id") == {
        (CITY_HOP,): 1
    }


def test_corrected_file_requires_reload_flag_and_is_applied_once(
    spark, cardwatch, tmp_path
):
    root = tmp_path / "warehouse"
    blacklist = [{"passport": "a"}]
    original_files = deliver(
        tmp_path, make_workbook_pair("first", day(1), CITY_CHANGE_OPERATIONS, blacklist)
    )
    corrected_files = deliver(
        tmp_path,
        make_workbook_pair("corrected", day(1), CITY_CHANGE_OPERATIONS[:1], blacklist),
    )
    cardwatch("load", root, *original_files)
    status, output = cardwatch("load", root, *corrected_files)
    assert status == 1 and "--reload" in output
    assert cardwatch("load", root, *corrected_files, "--reload") == (
        0,
        "Reloaded 2021-06-01\n",
    )
    assert "loaded already" in cardwatch("load", root, *corrected_files, "--reload")[1]
    assert cardwatch("load", root, *original_files)[0] == 1

    warehouse = Store(spark, str(root))
    assert collect_sorted_column(warehouse.read(TRANSACTIONS), "deleted_flg") == [0, 1]
    assert (
        warehouse.read(BLACKLIST).count(),
        warehouse.read(TRACED_REPORT).count(),
    ) == (1, 1)

    assert cardwatch("archive", root, tmp_path / "archive", "--today", day(9))[0] == 0
    assert collect_sorted_column(
        Store(spark, str(root)).read(TRANSACTIONS), "deleted_flg"
    ) == [0]
