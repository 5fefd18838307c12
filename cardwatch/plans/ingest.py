"""Jobs that discover, validate and ingest files from the landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import (
    BLACKLIST_SHEET,
    CARD_FEED,
    LANDING_FILES,
    LOAD_LOG,
    TRANSACTION_SHEET,
)
from cardwatch.sources import csv_extracts, landing
from cardwatch.sources.tables import (
    read_table,
    read_tables,
    new_scratch_path,
    union_all,
    write_table,
)
from cardwatch.sources.workbooks import Workbooks
from cardwatch.warehouse.staging import stage_csv_extracts
from cardwatch.warehouse.store import Store


def discover_batch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the pending workbooks in the landing folders, with their file types and date stamps.

    One row per file. ``batch_date`` is null if the stamp is not a valid date.
    """
    return landing.get_waiting_files(read_table(spark, data_dir, LANDING_FILES))


def landing_folder_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each folder contains exactly one pending file pair with matching date stamps.

    One row per folder, with the status ``ready``, ``missing_file``, ``extra_files`` or
    ``stamps_differ``.
    """
    return landing.check_folders(read_table(spark, data_dir, LANDING_FILES))


def validate_batch_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the file pair for each folder and date stamp, marking it ready or rejected.

    The rejection reasons are ``bad_stamp``, ``missing_file`` and ``extra_files``.
    """
    validated_df = landing.check_pairs(read_table(spark, data_dir, LANDING_FILES))
    return validated_df.drop("transactions_path", "blacklist_path", "arrived_at")


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ready file pairs not marked as loaded in the load log, in load order.

    Failed pairs stay pending; use ``failed_attempts`` to identify those that are stuck.
    """
    return landing.get_pending_pairs(
        *read_tables(spark, data_dir, LANDING_FILES, LOAD_LOG)
    )


def read_transaction_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pending transaction workbooks into typed rows.

    Each row includes its source file and sheet position. Cells that do not match the column type
    become null, and corrupt files produce no rows; ``workbook_rejects`` lists both.
    """
    return Workbooks.waiting(
        read_table(spark, data_dir, LANDING_FILES), TRANSACTION_SHEET
    ).rows()


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all pending blacklist workbooks into typed rows, with each file's batch date."""
    blacklist_df = Workbooks.waiting(
        read_table(spark, data_dir, LANDING_FILES), BLACKLIST_SHEET
    ).rows()
    enriched_df = landing.with_file_metadata(blacklist_df)
    return enriched_df.select(
        "file_path", "sheet_row", "batch_date", *BLACKLIST_SHEET.columns
    )


def workbook_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a table of rejected files, columns and cells to report back to their senders.

    One row per error: ``unreadable``, ``missing_column`` or ``bad_value``.
    """
    files_df = read_table(spark, data_dir, LANDING_FILES)
    sheets = (TRANSACTION_SHEET, BLACKLIST_SHEET)
    rejects_df = union_all(
        Workbooks.waiting(files_df, sheet).rejects() for sheet in sheets
    )
    return write_table(rejects_df, new_scratch_path(spark, "rejects"))


def csv_extract_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the feed to date-stamped CSV files, load them into a staging table and return it.

    Use this for daily extracts too large for a spreadsheet. The round trip is lossless.
    """
    scratch_dir = new_scratch_path(spark, "csv")
    staging = Store(spark, f"{scratch_dir}/staging")
    if csv_extracts.write_extracts(
        read_table(spark, data_dir, CARD_FEED), f"{scratch_dir}/extracts"
    ):
        stage_csv_extracts(staging, f"{scratch_dir}/extracts")
    return staging.read(CARD_FEED)
