"""Parquet helpers for reading a data directory, writing results and truncating lineage."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from cardwatch.functions.times import day_literal
from cardwatch.schemas import WAREHOUSE_TABLES, Table


def table_path(data_dir: str, table: Table) -> str:
    """Return a table's path in the data directory. Warehouse tables have a ``dwh_`` prefix."""
    prefix = "dwh_" if table in WAREHOUSE_TABLES else ""
    return f"{data_dir}/{prefix}{table.name}.parquet"


def table_paths(data_dir: str, *tables: Table) -> dict[str, str]:
    return {table.name: table_path(data_dir, table) for table in tables}


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    return [read_table(spark, data_dir, table) for table in tables]


def write_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the path already exists."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    stored_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored_df.select(*rows.columns) if partition_by else stored_df


def literal_table(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence[object]] = ()
) -> DataFrame:
    """Build a small literal DataFrame that, unlike ``createDataFrame``, needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(schema.names, row, strict=True)) for row in rows], default=str
    )
    rows_array = from_json(lit(rows_json), ArrayType(schema))
    return spark.range(1, numPartitions=1).select(inline(rows_array))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda left, right: left.unionByName(right), dfs)


def collect_distinct_days(rows: DataFrame, column: str = "extract_date") -> list[date]:
    """Return the distinct non-null dates in a column, sorted.

    Only one value per day is collected to the driver, regardless of table size.
    """
    return sorted(
        day for (day,) in rows.select(column).distinct().collect() if day is not None
    )


def filter_by_extract_date(feed_df: DataFrame, extract_date: date) -> DataFrame:
    return feed_df.where(col("extract_date") == day_literal(extract_date))


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """A path nobody has used yet, in the shared folder that ``spark.checkpoint.dir`` names."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cardwatch-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/cardwatch/{purpose}-{uuid.uuid4().hex}"


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a DataFrame to shared storage so it is computed once and survives executor loss."""
    return write_table(rows, new_scratch_path(rows.sparkSession, purpose), partition_by)


def materialize_counting(
    rows: DataFrame, purpose: str, counted: Column
) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and count the rows matching ``counted`` in the same pass."""
    observation = Observation()
    stored_df = materialize(
        rows.observe(observation, count_if(counted).alias("rows")), purpose
    )
    return stored_df, observation.get["rows"]
