"""Load the warehouse incrementally from a stream of extracts.

Rows missing from an extract are treated as deleted, so loading a partial extract would delete the
rest. The sender therefore adds a *receipt* for each day with the total row count of its two
extracts. The stream counts incoming rows across files and micro-batches, and loads a day once the
expected count is reached and no earlier day is incomplete.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, count, lit
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_FEED,
    DATE,
    ENTITIES,
    LONG,
    REPORT,
    TRACED_REPORT,
    WAREHOUSE_TABLES,
    Table,
    schema_of,
)
from cardwatch.sources.tables import filter_by_extract_date
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.daily import DEFAULT_LOAD_OPTIONS, LoadOptions, load_day
from cardwatch.warehouse.deliveries import DELIVERIES


def _partition_by_day(feed: Table) -> Table:
    """Partition a feed table by ``extract_date`` so that a load reads only that day's files."""
    reordered = feed.only(*feed.columns[1:], "extract_date")
    return Table(feed.name, reordered.schema, partitioned_by="extract_date")


EXTRACTS = _partition_by_day(CARD_FEED)
BLACKLIST_SHEETS = _partition_by_day(BLACKLIST_FEED)
RECEIPTS = Table("receipts", schema_of(extract_date=DATE, rows_sent=LONG))


def build_receipts(feed: DataFrame, blacklist_feed: DataFrame) -> DataFrame:
    """Build receipts from complete daily feeds, skipping days that have only a blacklist sheet."""
    by_day = _select_extract_dates(feed, blacklist_feed).groupBy("extract_date")
    counts = by_day.agg(
        count("*").alias("rows_sent"), bool_or("opens_day").alias("is_day")
    )
    return counts.where("is_day").drop("is_day")


class WarehouseLoad(StreamJob):
    """Run the daily load for each complete day. ``root`` is the warehouse root path."""

    inputs = (EXTRACTS, BLACKLIST_SHEETS, RECEIPTS)
    tables = (*ENTITIES, BLACKLIST, TRACED_REPORT, DELIVERIES)

    def __init__(
        self,
        inbox: Inbox,
        root: str,
        existing: Mapping[str, str] | None = None,
        options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    ) -> None:
        super().__init__(inbox, root)
        self.store.create(WAREHOUSE_TABLES, existing)
        self.options = options

    def deliver(
        self,
        feed: DataFrame,
        blacklist_feed: DataFrame,
        receipts: DataFrame | None = None,
    ) -> None:
        """Deliver the feeds. If ``receipts`` is omitted, each day is assumed to be complete."""
        if receipts is None:
            receipts = build_receipts(feed, blacklist_feed)
        super().deliver(feed, blacklist_feed, receipts)

    def writer(
        self, feed: DataFrame, blacklist_feed: DataFrame, receipts: DataFrame
    ) -> DataStreamWriter:
        extract_dates = _select_extract_dates(feed, blacklist_feed)
        combined = extract_dates.unionByName(receipts, allowMissingColumns=True)
        counts = combined.groupBy("extract_date").agg(
            count("opens_day").alias("rows_arrived"),
            F.max("rows_sent").alias("rows_sent"),
            bool_or(coalesce("opens_day", lit(True))).alias("is_day"),
        )
        daily_counts = counts.where("is_day").drop("is_day")
        return daily_counts.writeStream.outputMode("complete").foreachBatch(
            self._load_whole_days
        )

    def result(self) -> DataFrame:
        return self.store.read(REPORT)

    def _load_whole_days(self, daily_counts: DataFrame, _: int) -> None:
        """Load complete days in date order. ``daily_counts`` has one row per day.

        Days that are already loaded are skipped, so this is idempotent.
        """
        feed = self.inbox.read(EXTRACTS)
        blacklist_feed = self.inbox.read(BLACKLIST_SHEETS)
        for day, actual, expected in sorted(daily_counts.collect()):
            if day.isoformat() in self.store.labels:
                continue
            if expected is None or actual < expected:
                return
            if actual > expected:
                raise ValueError(
                    f"{actual} rows arrived for {day}, but its receipt says {expected}"
                )
            extracts = filter_by_extract_date(feed, day), filter_by_extract_date(
                blacklist_feed, day
            )
            load_day(self.store, day, *extracts, self.options)


def _select_extract_dates(feed: DataFrame, blacklist_feed: DataFrame) -> DataFrame:
    feed_dates = feed.select("extract_date", lit(True).alias("opens_day"))
    return feed_dates.union(blacklist_feed.select("extract_date", lit(False)))
