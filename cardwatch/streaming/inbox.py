"""Input directories where producers write Parquet files for streaming jobs to read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import Table
from cardwatch.sources.files import make_folder


@dataclass(frozen=True)
class Inbox:
    """One directory per table under ``root``. ``files_per_trigger`` limits the micro-batch size.

    A table with ``partitioned_by`` set has one subdirectory per partition value.
    """

    spark: SparkSession
    root: str
    files_per_trigger: int | None = None

    def deliver(self, table: Table, df: DataFrame) -> None:
        writer = df.select(*table.columns).write.mode("append")
        writer.parquet(self._folder(table), partitionBy=table.partitioned_by)

    def stream(self, table: Table) -> DataFrame:
        """Read the table as a stream, oldest file first."""
        make_folder(self.spark, self._folder(table))
        reader = self.spark.readStream.schema(table.schema)
        if self.files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        return reader.parquet(self._folder(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table's rows delivered so far as a batch DataFrame."""
        return self.spark.read.schema(table.schema).parquet(self._folder(table))

    def _folder(self, table: Table) -> str:
        return f"{self.root}/{table.name}"
