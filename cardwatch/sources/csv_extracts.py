"""Read and write CSV extracts, for days that exceed the spreadsheet row limit.

Files are UTF-8 with a header. Quotes are escaped by doubling, and quoted values may span lines. An
unquoted empty field is null and ``""`` is an empty string. The line separator is LF. Reading CRLF
files is opt-in, because Spark then also converts CRLF inside values to LF.

Multiline CSV is not splittable, so a large extract should be a directory of files. The file or
directory is named ``transactions_DDMMYYYY``.
"""

from __future__ import annotations

import uuid
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    substring_index,
)

from cardwatch.functions.file_names import PREFIXES, parse_date_stamp
from cardwatch.schemas import TRANSACTION_SHEET, Table
from cardwatch.session import run_in_parallel
from cardwatch.sources.tables import collect_distinct_days, filter_by_extract_date

LINE_FEED, CRLF = "\n", "\r\n"

_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": LINE_FEED,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_ROWS_PER_FILE = 250_000


class UnreadableExtract(ValueError):
    """Raised for an unreadable extract. Treating it as empty would delete every stored key."""


def write_extracts(
    feed_df: DataFrame, output_dir: str, sheet: Table = TRANSACTION_SHEET
) -> list[date]:
    """Write each extract to a date-stamped directory of CSV files and return the extract dates."""

    def write_extract(day: date) -> None:
        writer = (
            filter_by_extract_date(feed_df, day)
            .select(*sheet.columns)
            .write.options(**_CSV_OPTIONS)
        )
        writer.options(
            timestampNTZFormat=_TIME_FORMAT, maxRecordsPerFile=_ROWS_PER_FILE
        )
        writer.csv(f"{output_dir}/{PREFIXES[sheet.name]}{day:%d%m}{day.year:04}")

    extract_dates = collect_distinct_days(feed_df)
    run_in_parallel(
        feed_df.sparkSession, (partial(write_extract, day) for day in extract_dates)
    )
    return extract_dates


def read_sheet(
    spark: SparkSession,
    path: str,
    sheet: Table = TRANSACTION_SHEET,
    row_end: str = LINE_FEED,
) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed row.

    A header-only file is an empty extract. A file with no header line is rejected immediately.
    """
    _require_headers(spark, path)
    return (
        spark.read.schema(sheet.schema).options(
            **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
        )
        # With Spark's default nullValue, quoted empty strings would also be read as null.
        .csv(path, nullValue=uuid.uuid4().hex, lineSep=row_end)
    )


def read_extracts(
    spark: SparkSession,
    input_dir: str,
    sheet: Table = TRANSACTION_SHEET,
    row_end: str = LINE_FEED,
) -> DataFrame:
    """Read all extracts in a directory as one feed, parsing ``extract_date`` from their names.

    Fails if the directory has no extracts or a date stamp is invalid.
    """
    prefix = PREFIXES[sheet.name]
    df = read_sheet(spark, f"{input_dir}/{prefix}{'?' * 8}{{,.csv}}", sheet, row_end)
    path = col("_metadata.file_path")
    date_stamp = substring_index(path, f"/{prefix}", -1).substr(1, 8)
    date_error = raise_error(concat(lit("No date in the name of "), path))
    return df.select(
        coalesce(parse_date_stamp(date_stamp), date_error).alias("extract_date"),
        *sheet.columns,
    )


def _require_headers(spark: SparkSession, path: str) -> None:
    """Reject empty or blank files, which Spark's header validation silently accepts."""
    lines_df = spark.read.text(path)
    non_blank_df = lines_df.where(col("value").rlike(r"[^\x00-\x20]")).select(
        "_metadata.file_path"
    )
    if non_blank_df.distinct().count() < max(len(lines_df.inputFiles()), 1):
        raise UnreadableExtract(f"{path}: empty file")
