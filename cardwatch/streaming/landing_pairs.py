"""Emit a notification as soon as both workbooks in an office's pair have arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, struct, when
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.file_names import PREFIXES
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import SECOND, elapsed
from cardwatch.operators.prefilter import build_key_prefilter
from cardwatch.schemas import (
    DATE,
    LANDING_FILES,
    LONG,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from cardwatch.sources.landing import PAIR_KEY, get_waiting_files
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.store import Batch

PAIR_NOTIFICATIONS = Table(
    "announcements",
    schema_of(
        folder=TEXT,
        batch_date=DATE,
        transactions_path=TEXT,
        blacklist_path=TEXT,
        ready_at=TIMESTAMP,
        wait_seconds=LONG,
    ),
    key=tuple(PAIR_KEY),
)
_ARRIVAL_SCHEMA = schema_of(modified_at=TIMESTAMP, file_path=TEXT)
FIRST_ARRIVALS = Table(
    "first_arrivals",
    schema_of(folder=TEXT, batch_date=DATE, **dict.fromkeys(PREFIXES, _ARRIVAL_SCHEMA)),
    key=tuple(PAIR_KEY),
)


class PairAnnouncements(StreamJob):
    """Tracks the first file of each kind per folder and date, ignoring later duplicates.

    Ties on arrival time go to the lowest path, even across micro-batches. A pair may be completed
    or duplicated at any time, so this state is kept in a table rather than a state store.
    """

    inputs = (LANDING_FILES.only("file_path", "modified_at"),)
    tables = (FIRST_ARRIVALS, PAIR_NOTIFICATIONS)

    def writer(self, files: DataFrame) -> DataStreamWriter:
        return self._once_per_batch(
            get_waiting_files(files).where(all_not_null("batch_date")),
            _write_notifications,
        )

    def result(self) -> DataFrame:
        return self.store.read(PAIR_NOTIFICATIONS)


def _write_notifications(batch: Batch, files: DataFrame) -> None:
    arrival = struct(*_ARRIVAL_SCHEMA.names)
    incoming = files.select(
        *PAIR_KEY, *(when(col("kind") == kind, arrival) for kind in PREFIXES)
    )
    existing = batch.read(FIRST_ARRIVALS, build_key_prefilter(files.select(*PAIR_KEY)))
    earliest = (
        existing.union(incoming)
        .groupBy(*PAIR_KEY)
        .agg(*(F.min(k).alias(k) for k in PREFIXES))
    )
    batch.add(FIRST_ARRIVALS, earliest.subtract(existing))

    time_cols = [f"{kind}.modified_at" for kind in PREFIXES]
    pairs = (
        batch.added(FIRST_ARRIVALS)
        .where(all_not_null(*PREFIXES))
        .select(
            *PAIR_KEY,
            *(col(f"{kind}.file_path").alias(f"{kind}_path") for kind in PREFIXES),
            greatest(*time_cols).alias("ready_at"),
            elapsed(least(*time_cols), greatest(*time_cols), SECOND).alias(
                "wait_seconds"
            ),
        )
    )
    batch.add(PAIR_NOTIFICATIONS, pairs)
