"""Publish the fraud report for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cardwatch.functions.times import day_of
from cardwatch.operators.report import with_line_numbers
from cardwatch.sources.tables import write_table


def publish_listing(report: DataFrame, path: str) -> DataFrame:
    """Write the report with line numbers, partitioned by ``report_day`` for partition pruning."""
    listing = with_line_numbers(report).withColumn("report_day", day_of("report_dt"))
    return write_table(listing, path, ["report_day"]).drop("report_day")
