"""Read and write bucketed Parquet tables, which can be joined on their key without a shuffle.

Spark stores bucketing metadata in the catalog. The warehouse is path-based, so each directory is
registered as an external table only while it is being written or opened. Dropping the external
table does not delete its files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import Table
from cardwatch.session import shuffle_partitions
from cardwatch.sources.files import qualify_path, input_bytes

# A negative value disables bucketing, for users without permission to create catalog tables.
MIN_BUCKET_BYTES_SETTING = "spark.cardwatch.minBucketBytes"
DEFAULT_MIN_BUCKET_BYTES = 2**20


def bucket_count(df: DataFrame) -> int:
    """Return a bucket count matching the shuffle partitions, or 0 if files would be too small."""
    spark = df.sparkSession
    min_bucket_bytes = int(
        spark.conf.get(MIN_BUCKET_BYTES_SETTING, str(DEFAULT_MIN_BUCKET_BYTES))
    )
    num_buckets = shuffle_partitions(spark)
    return num_buckets if 0 <= num_buckets * min_bucket_bytes <= input_bytes(df) else 0


def write_bucketed(df: DataFrame, path: str, table: Table, num_buckets: int) -> None:
    """Write ``df`` as Parquet, bucketed by the table key.

    Each task writes one file per bucket it holds, so ``df`` should already be partitioned by key.
    """
    location = qualify_path(df.sparkSession, path)
    with _temp_table_name(df.sparkSession) as name:
        df.write.bucketBy(num_buckets, *table.key).saveAsTable(
            name, "parquet", path=location
        )


def read_bucketed(
    spark: SparkSession, path: str, table: Table, num_buckets: int
) -> DataFrame:
    bucket_columns = ", ".join(f"`{column}`" for column in table.key)
    location = qualify_path(spark, path).replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as name:
        spark.sql(f"""
            CREATE TABLE {name} ({table.schema.toDDL()}) USING parquet
            CLUSTERED BY ({bucket_columns}) INTO {num_buckets} BUCKETS LOCATION '{location}'
        """)
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cardwatch_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
