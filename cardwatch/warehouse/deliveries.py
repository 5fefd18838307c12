"""The single record of the sheets loaded into a warehouse, across all ingestion paths.

A sheet is identified by a checksum of its rows, regardless of file name, location or format.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from pyspark.sql.types import DecimalType

from cardwatch.schemas import DATE, INT, TEXT, Table, schema_of

CHECKSUM = DecimalType(38, 0)
#: ``folder`` is the office for a sheet from a landing folder, and null for one passed in directly.
DELIVERIES = Table(
    "deliveries",
    schema_of(batch=INT, batch_date=DATE, kind=TEXT, folder=TEXT, checksum=CHECKSUM),
)
SHEET_CHECKSUM_KEY = ["batch_date", "kind", "checksum"]


def compute_sheet_checksums(df: DataFrame, sheet: Table) -> DataFrame:
    """Return the ``SHEET_CHECKSUM_KEY`` columns and ``folder`` for each non-empty sheet.

    Rows are grouped into sheets by ``extract_date``, plus ``folder`` and ``file_path`` if present.
    """
    missing_columns = {"folder", "file_path"} - set(df.columns)
    df = df.withColumns(dict.fromkeys(missing_columns, lit(None).cast(TEXT)))
    checksum = F.sum(xxhash64(*sheet.columns).cast(CHECKSUM)).alias("checksum")
    by_sheet = df.groupBy(
        col("extract_date").alias("batch_date"), "folder", "file_path"
    )
    return by_sheet.agg(checksum).withColumn("kind", lit(sheet.name)).drop("file_path")
