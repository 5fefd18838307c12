"""Detect bursts of declines using sliding windows per terminal and session windows per card."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, isnull, lit, session_window
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.banking import coverage_start, is_decline, is_late
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import (
    MICROSECOND,
    MINUTE,
    elapsed,
    from_instant,
    interval,
    to_instant,
)
from cardwatch.schemas import CARD_FEED, LONG, TEXT, TIMESTAMP, Table, schema_of
from cardwatch.session import run_in_parallel
from cardwatch.streaming.horizon import advance_watermark, get_watermark
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.store import Batch, Snapshot

MIN_DECLINES = 3
PERIOD_MINUTES, SLIDE_MINUTES = 20, 5
SESSION_GAP_MINUTES = 20

DECLINE_PERIODS = Table(
    "decline_periods",
    schema_of(
        terminal=TEXT,
        period_start=TIMESTAMP,
        declines=LONG,
        first_dt=TIMESTAMP,
        last_dt=TIMESTAMP,
    ),
    key=("terminal", "period_start"),
)
CLOSED_SESSIONS = Table(
    "closed_sessions",
    schema_of(card=TEXT, first_dt=TIMESTAMP, last_dt=TIMESTAMP, declines=LONG),
)
RECENT_SESSIONS = Table("recent_sessions", CLOSED_SESSIONS.schema)
RECENT_DECLINES = Table(
    "recent_declines", CARD_FEED.only("card", "trans_id", "date").schema
)

_COLUMNS = ("extract_date", "trans_id", "date", "oper_result")
_SETTINGS = {**StreamJob.settings, "spark.sql.streaming.multipleWatermarkPolicy": "max"}


def deduplicate_declines(feed: DataFrame, key: str) -> DataFrame:
    """Deduplicate on-time declines per ``key``, with event time in the watermarked column ``at``.

    A single future-dated row would advance an event-time watermark and cause valid rows to be
    dropped. That watermark is therefore delayed indefinitely, and a second branch that emits no
    rows derives one from the extract dates. ``_SETTINGS`` makes Spark use the maximum of the two.
    """

    def with_watermark(df: DataFrame, timestamp: Column, delay: str) -> DataFrame:
        return df.select(
            key, "trans_id", to_instant(timestamp).alias("at")
        ).withWatermark("at", delay)

    on_time = feed.where(
        is_decline() & all_not_null(key, "trans_id", "date") & ~is_late()
    )
    locally_deduplicated = _deduplicate_before_shuffle(
        on_time.select(key, "trans_id", "date")
    )
    declines = with_watermark(locally_deduplicated, col("date"), "10000 years")
    watermark_source = with_watermark(
        feed, coverage_start(col("extract_date")), "1 second"
    )
    return declines.union(watermark_source.where(isnull("at"))).dropDuplicates()


class TerminalDeclinePeriods(StreamJob):
    """Upserts a window when it reaches ``MIN_DECLINES``, and again whenever its count increases."""

    inputs = (CARD_FEED.only(*_COLUMNS, "terminal"),)
    tables = (DECLINE_PERIODS,)
    settings = _SETTINGS

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        window = F.window("at", f"{PERIOD_MINUTES} minutes", f"{SLIDE_MINUTES} minutes")
        bursts = (
            deduplicate_declines(feed, "terminal")
            .groupBy("terminal", window)
            .agg(
                count("*").alias("declines"),
                from_instant(F.min("at")).alias("first_dt"),
                from_instant(F.max("at")).alias("last_dt"),
            )
            .where(col("declines") >= MIN_DECLINES)
            .withColumn("period_start", from_instant(col("window.start")))
        )
        upsert_writer = self._once_per_batch(
            bursts, lambda batch, df: batch.add(DECLINE_PERIODS, df)
        )
        return upsert_writer.outputMode("update")

    def result(self) -> DataFrame:
        return self.store.read(DECLINE_PERIODS)


class CardDeclineSessions(StreamJob):
    """Appends a session once no on-time decline can extend it, and updates the open sessions.

    Both writes happen in the same micro-batch, so the result is complete while the stream runs.
    This requires keeping open sessions and deduplication state in tables, not in the state store.
    """

    inputs = (CARD_FEED.only(*_COLUMNS, "card"),)
    tables = (CLOSED_SESSIONS,)
    # Merge sessions before the shuffle to avoid skew from high-volume cards.
    settings = {
        **StreamJob.settings,
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return self._once_per_batch(feed, _update_sessions)

    def result(self) -> DataFrame:
        """Return the closed and open sessions with at least ``MIN_DECLINES`` declines."""
        open_sessions = self.store.read(RECENT_SESSIONS).where(
            _is_session_open(self.store)
        )
        sessions = self.store.read(CLOSED_SESSIONS).union(open_sessions)
        return sessions.where(col("declines") >= MIN_DECLINES)


def _update_sessions(batch: Batch, arrivals: DataFrame) -> None:
    is_recent = col("date") >= get_watermark(batch)
    on_time = arrivals.where(
        is_decline() & all_not_null("card", "trans_id") & ~is_late() & is_recent
    )
    existing_declines = batch.read(RECENT_DECLINES).where(is_recent)
    new_declines = on_time.select(*RECENT_DECLINES.columns).subtract(existing_declines)
    new_sessions = new_declines.selectExpr(
        "card", "date AS first_dt", "date AS last_dt", "1L AS declines"
    )
    unmerged_sessions = new_sessions.union(
        batch.read(RECENT_SESSIONS).where(_is_session_open(batch))
    )
    (latest_extract_date,), *_ = run_in_parallel(
        batch.spark,
        [
            arrivals.select(F.max("extract_date")).first,
            partial(
                batch.replace, RECENT_DECLINES, new_declines.union(existing_declines)
            ),
            partial(batch.replace, RECENT_SESSIONS, _merge_sessions(unmerged_sessions)),
        ],
    )
    advance_watermark(batch, latest_extract_date)
    closed_sessions = batch.read(RECENT_SESSIONS).where(~_is_session_open(batch))
    batch.add(CLOSED_SESSIONS, closed_sessions.where(col("declines") >= MIN_DECLINES))


def _merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each card's sessions that are at most ``SESSION_GAP_MINUTES`` apart."""
    gap_duration = concat(
        elapsed(col("first_dt"), _session_deadline(), MICROSECOND), lit(" microseconds")
    )
    window = session_window(to_instant(col("first_dt")), gap_duration)
    return sessions.groupBy("card", window).agg(
        F.min("first_dt").alias("first_dt"),
        F.max("last_dt").alias("last_dt"),
        F.sum("declines").alias("declines"),
    )


def _session_deadline() -> Column:
    """Return the latest event time at which a decline still extends a session."""
    return col("last_dt") + interval(SESSION_GAP_MINUTES * MINUTE)


def _is_session_open(snapshot: Snapshot) -> Column:
    return _session_deadline() >= get_watermark(snapshot)


def _deduplicate_before_shuffle(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch; otherwise a stream shuffles all copies of a row to one task."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(batch.schema.names).aggregate(
                []
            ).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
