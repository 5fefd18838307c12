"""Read a daily extract from a path in any supported file format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import Table
from cardwatch.sources.csv_extracts import LINE_FEED, UnreadableExtract, read_sheet
from cardwatch.sources.workbooks import Workbooks


def read_extract(
    spark: SparkSession, path: str, sheet: Table, line_sep: str = LINE_FEED
) -> DataFrame:
    """Read typed rows from ``.xlsx``, ``.parquet`` or CSV (the default). ``path`` may be a glob."""
    if path.endswith(".xlsx"):
        return _read_workbooks(spark, path, sheet)
    if path.endswith(".parquet"):
        return spark.read.parquet(path).select(*sheet.columns).to(sheet.schema)
    return read_sheet(spark, path, sheet, line_sep)


def _read_workbooks(spark: SparkSession, path: str, sheet: Table) -> DataFrame:
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("path", "file_path")
    )
    # Spark lists zero-byte files but returns no rows for them.
    if files_df.count() < len(files_df.inputFiles()):
        raise UnreadableExtract(f"{path}: empty file")
    workbooks = Workbooks.unpack(files_df, sheet).materialized()
    if error := workbooks.file_problems().first():
        raise UnreadableExtract(
            f"{error.file_path}: {error.problem} {error.column_name}".strip()
        )
    return workbooks.rows()
