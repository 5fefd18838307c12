"""Parquet tables that are updated together in atomic batches.

Parquet cannot be updated in place, so a batch writes new folders, ``<root>/<table>/<batch>``, and
then a commit marker that lists them. Readers only read committed folders, so a partially written
batch is never visible, and its retry writes to new folders. Nothing is ever overwritten or deleted,
and incremental writes are compacted only when ``Store.compact`` is called. Supports concurrent
readers, but only one writer at a time.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    isnull,
    lit,
    unix_date,
)
from pyspark.sql.types import StructType

from cardwatch.functions.times import day_of
from cardwatch.operators.latest import max_per_key
from cardwatch.schemas import DATE, INT, Table, schema_of
from cardwatch.session import run_in_parallel
from cardwatch.sources import files
from cardwatch.sources.buckets import bucket_count, read_bucketed, write_bucketed
from cardwatch.sources.tables import literal_table
from cardwatch.warehouse.batch_log import BatchLog, LogEntry

logger = logging.getLogger(__name__)

OPENING = "opening"

_ROOT_PREFIX = "<root>/"
# Sentinel in days since the Unix epoch, beyond the range of any timestamp.
_MAX_EPOCH_DAY = 2**27

Transform = Callable[[DataFrame], DataFrame]


class Snapshot:
    """A view of the tables after a sequence of batches."""

    def __init__(self, log: BatchLog) -> None:
        self.spark = log.spark
        self.root = log.root
        self.log = log

    @property
    def labels(self) -> list[str]:
        return [entry.label for entry in self.log]

    def as_of(self, label: str) -> Snapshot:
        """Return a snapshot of the tables immediately after the given batch."""
        if label not in self.labels:
            raise ValueError(f"There is no batch {label} in {self.root}")
        return Snapshot(self.log.up_to(self.labels.index(label) + 1))

    def note(self, name: str) -> str | None:
        """Return the latest metadata value that any batch recorded under ``name``."""
        return self.log.notes().get(name)

    def read(self, table: Table, key_filter: Transform = lambda df: df) -> DataFrame:
        """Read a table's latest full version plus later additions; empty if it was never written.

        In a keyed table, an added row replaces earlier rows with the same key. This requires a
        shuffle, so callers that need only some keys should select them with ``key_filter``.
        """
        folders = self.log.folders(table.name)
        if not table.key:
            return key_filter(self._scan([*folders.full, *folders.added], table.schema))
        if folders.buckets:
            base_df = read_bucketed(
                self.spark, self._path(*folders.full), table, folders.buckets
            )
        else:
            base_df = self._scan(folders.full, table.schema)
        if not folders.added:
            return key_filter(base_df)
        key_cols = list(table.key)
        value_cols = [name for name in table.columns if name not in key_cols]
        upserts_df = key_filter(
            self._scan(folders.added, schema_of(_batch=INT, **table.types()))
        )
        latest_df = max_per_key(upserts_df, key_cols, ["_batch", *value_cols]).select(
            *table.columns
        )
        return latest_df.unionByName(
            key_filter(base_df).join(upserts_df, key_cols, "left_anti")
        )

    def read_since(self, table: Table, timestamps_df: DataFrame) -> DataFrame:
        """Read an append-only table, skipping rows before the earliest date in ``timestamps_df``.

        Appended folders that end before that date are pruned without being listed. Rows are also
        stored with a date column, since Spark skips files using statistics for dates but not for
        timestamps without a time zone.
        """
        folders, start_day = self.log.folders(table.name), _MAX_EPOCH_DAY
        if folders.full or folders.added:
            (start_day,) = timestamps_df.select(
                _to_epoch_day(F.min(day_of(*timestamps_df.columns)), start_day)
            ).first()
        recent_folders = (
            name
            for name, last_day in folders.added.items()
            if last_day is None or last_day >= start_day
        )
        df = self._scan(
            [*folders.full, *recent_folders], schema_of(_day=DATE, **table.types())
        )
        is_recent = col("_day") >= date_from_unix_date(lit(start_day))
        # Rows from external Parquet paths have no ``_day`` value and are always read.
        return df.where(isnull("_day") | is_recent).drop("_day")

    def superseded_folders(self) -> list[str]:
        """List folders used only by older snapshots, safe to delete once those have no readers."""
        written = [
            item
            for entry in self.log
            for item in (*entry.replaced.items(), *entry.added.items())
        ]
        current = map(self.log.folders, {name for name, _ in written})
        referenced = {
            folder for folders in current for folder in (*folders.full, *folders.added)
        }
        managed = (folder for _, folder in written if folder.startswith(_ROOT_PREFIX))
        return [self._path(folder) for folder in managed if folder not in referenced]

    def _scan(self, folders: Iterable[str], schema: StructType) -> DataFrame:
        if paths := [self._path(folder) for folder in folders]:
            return self.spark.read.schema(schema).parquet(*paths)
        return literal_table(self.spark, schema).limit(0)

    def _path(self, folder: str) -> str:
        """Resolve a folder path. Commit markers use root-relative paths so a store can be moved."""
        is_relative = folder.startswith(_ROOT_PREFIX)
        return (
            f"{self.root}/{folder.removeprefix(_ROOT_PREFIX)}"
            if is_relative
            else folder
        )


class Batch(Snapshot):
    """An uncommitted batch whose writes are visible only to itself.

    Different tables can be written from different threads.
    """

    @property
    def entry(self) -> LogEntry:
        return self.log[-1]

    @property
    def before(self) -> Snapshot:
        """The snapshot without this batch's writes."""
        return Snapshot(self.log.up_to(self.entry.number))

    def replace(self, table: Table, df: DataFrame) -> None:
        """Write a new full version of a table."""
        self._replace(table, df, buckets=0)

    def rewrite(self, table: Table, transform: Transform) -> None:
        """Replace a table with the result of ``transform``, which may join or group only on its key.

        A large table is bucketed by key. From then on each bucket is read, transformed and
        written by one task, and the table is not shuffled again.
        """
        current_df = self.read(table)
        buckets = bucket_count(current_df)
        if buckets:
            # Spark skips this shuffle if the table already has the same number of buckets.
            current_df = current_df.repartition(buckets, *table.key)
        self._replace(table, transform(current_df), buckets)

    def add(self, table: Table, df: DataFrame) -> None:
        """Append rows, or upsert them if the table has a key. Existing files are not modified."""
        if table.name in self.entry.replaced or table.name in self.entry.added:
            raise ValueError(
                f"Batch {self.entry.label} has already written {table.name}"
            )
        folder = self._new_folder(table)
        batch_df = _with_day_column(df, table).withColumn(
            "_batch", lit(self.entry.number)
        )
        if table.dated_by:
            observation = Observation()
            batch_df = batch_df.observe(
                observation, _to_epoch_day(F.max("_day"), -_MAX_EPOCH_DAY).alias("last")
            )
        batch_df.write.parquet(self._path(folder))
        if table.dated_by:
            self.entry.last_days[table.name] = observation.get["last"]
        self.entry.added[table.name] = folder

    def added(self, table: Table) -> DataFrame:
        """Return only the rows that this batch added to a table."""
        return self._scan([self.entry.added[table.name]], table.schema)

    def _replace(self, table: Table, df: DataFrame, buckets: int) -> None:
        folder = self._new_folder(table)
        df = df.select(*table.columns, *({"_day"} & set(df.columns)))
        if buckets:
            write_bucketed(df, self._path(folder), table, buckets)
        else:
            df.write.parquet(self._path(folder))
        self.entry.buckets[table.name] = buckets
        self.entry.replaced[table.name] = folder

    def _new_folder(self, table: Table) -> str:
        return f"{_ROOT_PREFIX}{table.name}/{self.entry.number:06}-{uuid.uuid4().hex}"


class Store(Snapshot):
    """The current tables under a root folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(BatchLog.open(spark, root))

    def create(
        self, tables: Iterable[Table], existing: Mapping[str, str] | None = None
    ) -> Store:
        """Create the tables unless the store is already initialized.

        ``existing`` maps table names to Parquet paths with initial data. These are read in place,
        not copied, so they must not be moved or deleted. The other tables start empty.
        """
        if not self.log:
            with self.batch(OPENING) as batch:
                for name, path in (existing or {}).items():
                    batch.entry.replaced[name] = files.qualify_path(self.spark, path)
                missing = [
                    table for table in tables if table.name not in batch.entry.replaced
                ]
                writes = [
                    partial(batch.replace, table, self.read(table)) for table in missing
                ]
                run_in_parallel(self.spark, writes)
        return self

    def batch(self, label: str) -> AbstractContextManager[Batch]:
        """Open a batch that is committed only if its ``with`` block exits without error.

        Labels must be unique. Callers check ``labels`` to skip work that is already done. If
        another job has committed a batch in the meantime, the commit raises ``FileExistsError``.
        """
        if label in self.labels:
            raise ValueError(f"Batch {label} is already in {self.root}")
        return self._batch(label)

    def next_batch(self, label_prefix: str) -> AbstractContextManager[Batch]:
        """Open a batch labelled with its sequence number, which avoids reading the log history."""
        return self._batch(f"{label_prefix} {len(self.log)}")

    def compact(self, tables: Iterable[Table]) -> None:
        """Rewrite tables in full, without changing their rows, to speed up reads.

        Large keyed tables are bucketed, and dated tables without a key are sorted by time.
        """
        with self.next_batch("compaction") as batch:
            for table in tables:
                if table.key:
                    batch.rewrite(table, lambda df: df)
                elif table.dated_by:
                    range_cols = table.dated_by, F.hash(*table.columns)
                    partitioned_df = _with_day_column(
                        self.read(table), table
                    ).repartitionByRange(*range_cols)
                    batch.replace(
                        table, partitioned_df.sortWithinPartitions(table.dated_by)
                    )
                else:
                    batch.replace(table, self.read(table))

    @contextmanager
    def _batch(self, label: str) -> Iterator[Batch]:
        batch = Batch(self.log.with_draft(label))
        yield batch
        batch.log.publish_draft()
        self.log = batch.log
        logger.info("Stored batch %s in %s", label, self.root)


def _to_epoch_day(day: Column, default: int) -> Column:
    return coalesce(unix_date(day), lit(default))


def _with_day_column(df: DataFrame, table: Table) -> DataFrame:
    day_cols = [day_of(table.dated_by).alias("_day")] if table.dated_by else []
    return df.select(*table.columns, *day_cols)
