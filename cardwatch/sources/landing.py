"""Discover files in landing folders, validate file pairs and find the pairs pending load.

Every office sends one *pair* a day: a transaction workbook and a blacklist workbook with the same
date stamp. All checks use file names only and do not read file contents.
"""

from __future__ import annotations

import posixpath
import re
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    date_add,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    row_number,
    substr,
    timestamp_millis,
    url_decode,
    when,
    zeroifnull,
)

from cardwatch.functions.file_names import (
    extract_sender_folder,
    extract_file_kind,
    parse_date_stamp,
    extract_date_stamp,
)
from cardwatch.functions.times import (
    LOAD_DELAY,
    MICROSECOND,
    due_at,
    from_instant,
    interval,
)
from cardwatch.schemas import LONG, TEXT, schema_of
from cardwatch.sources.files import modified_millis
from cardwatch.sources.tables import collect_distinct_days, literal_table

PAIR_KEY = ["folder", "batch_date"]

READY = "ready"
LOADED = "loaded"
FAILED = "failed"
REFUSED = "refused"

_FILE_SYSTEM_PATTERN = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def read_landing_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read all files under ``root``, an absolute path or URI, as a ``landing_files`` table.

    Each folder in ``root`` is one office, and top-level files belong to the office ``.``.
    Filters on ``file_path`` are pushed down to the listing, so excluded files are never opened.
    """
    root_path = posixpath.normpath(re.sub(_FILE_SYSTEM_PATTERN, "", root) or "/")
    if not posixpath.isabs(root_path):
        raise ValueError(f"The landing root must be absolute: {root}")
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(root)
    )
    files_df = _with_empty_files(
        files_df.select("_metadata.file_path", "modificationTime", "content")
    )
    encoded_path = regexp_replace("file_path", _FILE_SYSTEM_PATTERN, "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    rel_path = substr(path, lit(len(root_path.rstrip("/")) + 2))
    office_path = when(rel_path.contains("/"), rel_path).otherwise(
        concat(lit("./"), rel_path)
    )
    return files_df.select(
        office_path.alias("file_path"),
        from_instant(col("modificationTime")).alias("modified_at"),
        "content",
    )


def _with_empty_files(files_df: DataFrame) -> DataFrame:
    """Add a row for each zero-byte file, which Spark lists but omits from the DataFrame."""
    spark = files_df.sparkSession
    input_files = files_df.inputFiles()
    if files_df.count() == len(input_files):
        return files_df
    uri_paths = [(uri, re.sub(_FILE_SYSTEM_PATTERN, "", uri)) for uri in input_files]
    missing_df = literal_table(spark, schema_of(uri=TEXT, path=TEXT), uri_paths).join(
        files_df,
        col("path") == regexp_replace("file_path", _FILE_SYSTEM_PATTERN, ""),
        "left_anti",
    )
    modified_times = [
        (uri, modified_millis(spark, unquote(uri))) for uri, _ in missing_df.collect()
    ]
    empty_files_df = literal_table(
        spark, schema_of(uri=TEXT, millis=LONG), modified_times
    )
    return files_df.union(
        empty_files_df.select("uri", timestamp_millis("millis"), lit(b""))
    )


def with_file_metadata(files_df: DataFrame) -> DataFrame:
    """Add ``folder``, ``kind``, ``stamp`` and ``batch_date``; ``kind`` is null if unrecognized."""
    path = col("file_path")
    metadata = {
        "folder": extract_sender_folder(path),
        "kind": extract_file_kind(path),
        "stamp": extract_date_stamp(path),
    }
    return files_df.withColumns(metadata).withColumn(
        "batch_date", parse_date_stamp(col("stamp"))
    )


def get_waiting_files(files_df: DataFrame) -> DataFrame:
    """Return the workbooks waiting to be loaded, excluding archived, misnamed and lock files."""
    waiting_df = with_file_metadata(files_df).where(isnotnull("kind"))
    return waiting_df.select(
        "file_path", "folder", "kind", "stamp", "batch_date", "modified_at"
    )


def check_folders(files_df: DataFrame) -> DataFrame:
    """Check that each folder has exactly one waiting pair, with matching date stamps.

    This strict check is intended for offices with no backlog.
    """
    stamp_digits = when(
        isnotnull("kind"), regexp_extract_all("stamp", lit("[0-9]+"), 0)
    )
    stamps_differ = (F.min(stamp_digits) != F.max(stamp_digits)).alias("stamps_differ")
    folders_df = (
        with_file_metadata(files_df)
        .groupBy("folder")
        .agg(*_file_counts(), stamps_differ)
    )
    mismatch_error = when(col("stamps_differ"), "stamps_differ")
    status = coalesce(_file_count_error(), mismatch_error, lit(READY))
    return folders_df.withColumn("status", status).drop("stamps_differ")


def check_pairs(files_df: DataFrame) -> DataFrame:
    """Return a ``status`` per folder and date stamp, so one invalid day does not block a backlog.

    The two path columns identify a ready pair's files; ``arrived_at`` is the latest arrival time.
    """
    path_aggs = (
        F.min(when(col("kind") == kind, col("file_path"))).alias(f"{kind}_path")
        for kind in ("transactions", "blacklist")
    )
    grouped_files = get_waiting_files(files_df).groupBy("folder", "stamp", "batch_date")
    stamp_error = when(isnull("batch_date"), "bad_stamp")
    status = coalesce(stamp_error, _file_count_error(), lit(READY))
    arrived_at = F.max("modified_at").alias("arrived_at")
    return grouped_files.agg(*_file_counts(), *path_aggs, arrived_at).withColumn(
        "status", status
    )


def get_unloaded_pairs(files_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return the ``check_pairs`` rows that were never loaded, with their ``failed_attempts``."""
    failed_at = when(col("status") == FAILED, col("logged_at"))
    attempts_df = load_log_df.groupBy(*PAIR_KEY).agg(
        bool_or(col("status") == LOADED).alias("loaded"),
        count_distinct(failed_at).alias("failed_attempts"),
    )
    return (
        check_pairs(files_df)
        .join(attempts_df, PAIR_KEY, "left")
        .where(~col("loaded").eqNullSafe(True))
        .withColumn("failed_attempts", zeroifnull("failed_attempts"))
        .drop("loaded")
    )


def get_pending_pairs(files_df: DataFrame, load_log_df: DataFrame) -> DataFrame:
    """Return the ready pairs that are not yet loaded, numbered by date within each folder."""
    load_order = row_number().over(Window.partitionBy("folder").orderBy("batch_date"))
    ready_df = get_unloaded_pairs(files_df, load_log_df).where(col("status") == READY)
    return ready_df.select(
        *PAIR_KEY,
        "transactions_path",
        "blacklist_path",
        "failed_attempts",
        load_order.alias("load_order"),
    )


def get_scheduled_run_times(
    files_df: DataFrame, load_log_df: DataFrame
) -> list[datetime]:
    """Return each pending pair's earliest eligible daily run time, deduplicated and sorted."""
    ready_df = get_unloaded_pairs(files_df, load_log_df).where(col("status") == READY)
    last_missed_date = (col("arrived_at") - interval(LOAD_DELAY + MICROSECOND)).cast(
        "date"
    )
    due_dates_df = ready_df.select(
        greatest("batch_date", date_add(last_missed_date, 1)).alias("day")
    )
    return [due_at(day) for day in collect_distinct_days(due_dates_df, "day")]


def _file_counts() -> list[Column]:
    return [
        count_if(col("kind") == "transactions").alias("transaction_files"),
        count_if(col("kind") == "blacklist").alias("blacklist_files"),
    ]


def _file_count_error() -> Column:
    count_columns = ("transaction_files", "blacklist_files")
    has_missing = least(*count_columns) == 0
    has_extra = greatest(*count_columns) > 1
    return when(has_missing, "missing_file").when(has_extra, "extra_files")
