"""Join the operations stream with the blocked passports stream.

A block can arrive any time after the operation, so a stream-stream join could never evict state
and would hold all rows for a skewed passport key in one task. Instead, both sides are stored as
tables, and each micro-batch joins only the new rows on each side with the other side. The other
side is scanned once and prefiltered to the affected passports.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.banking import is_success
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_of, midnight
from cardwatch.operators.prefilter import build_key_prefilter
from cardwatch.operators.skew import salted_join
from cardwatch.schemas import (
    BLACKLIST_FEED,
    CARD_FEED,
    TEXT,
    TIMESTAMP,
    Table,
    schema_of,
)
from cardwatch.session import run_in_parallel
from cardwatch.sources.tables import materialize
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.store import Batch

OPERATIONS = Table(
    "operations",
    schema_of(trans_id=TEXT, event_dt=TIMESTAMP, passport=TEXT),
    dated_by="event_dt",
)
ALERTS = Table("blocked_passport_alerts", OPERATIONS.schema)
# A passport's periods never overlap: a backdated block ends at the previous earliest start.
BLOCKED_PERIODS = Table(
    "blocked_periods", schema_of(passport=TEXT, start=TIMESTAMP, end=TIMESTAMP)
)


class BlockedPassportAlerts(StreamJob):
    """Appends one alert per successful operation on a blocked passport, in any arrival order."""

    inputs = (
        CARD_FEED.only("trans_id", "date", "passport", "oper_result"),
        BLACKLIST_FEED.only("passport", "start_dt"),
    )
    tables = (OPERATIONS, BLOCKED_PERIODS, ALERTS)

    def writer(self, feed: DataFrame, blacklist_feed: DataFrame) -> DataStreamWriter:
        successes = feed.where(
            is_success() & all_not_null("trans_id", "date", "passport")
        )
        operations = successes.select(
            "trans_id", col("date").alias("event_dt"), "passport"
        )
        valid_entries = blacklist_feed.where(all_not_null("passport", "start_dt"))
        blocks = valid_entries.select(
            "passport", midnight(day_of("start_dt")).alias("start")
        )
        arrivals = operations.unionByName(blocks, allowMissingColumns=True)
        return self._once_per_batch(arrivals, _write_alerts)

    def result(self) -> DataFrame:
        return self.store.read(ALERTS)


def _write_alerts(batch: Batch, arrivals: DataFrame) -> None:
    operations = arrivals.where(isnull("start")).select(*OPERATIONS.columns)
    existing_ops = batch.read_since(OPERATIONS, operations.select("event_dt"))
    existing_ops = existing_ops.transform(build_key_prefilter(operations))
    new_ops = operations.distinct().join(existing_ops, OPERATIONS.columns, "left_anti")
    passport_filter = build_key_prefilter(arrivals.select("passport"))
    existing_periods = batch.read(BLOCKED_PERIODS, passport_filter)
    new_periods = _get_new_blocked_periods(
        arrivals.where(isnotnull("start")), existing_periods
    )
    run_in_parallel(
        batch.spark,
        [
            partial(batch.add, OPERATIONS, new_ops),
            partial(batch.add, BLOCKED_PERIODS, new_periods),
        ],
    )
    immediate_alerts = _join_blocked_periods(
        batch.added(OPERATIONS), batch.read(BLOCKED_PERIODS, passport_filter)
    )
    added_periods = batch.added(BLOCKED_PERIODS)
    affected_ops = batch.before.read_since(OPERATIONS, added_periods.select("start"))
    affected_ops = affected_ops.transform(
        build_key_prefilter(added_periods.select("passport"))
    )
    retroactive_alerts = _join_blocked_periods(
        materialize(affected_ops, "operations"), added_periods
    )
    batch.add(ALERTS, immediate_alerts.union(retroactive_alerts))


def _get_new_blocked_periods(
    blocks: DataFrame, existing_periods: DataFrame
) -> DataFrame:
    starts = blocks.groupBy("passport").agg(F.min("start").alias("start"))
    ends = existing_periods.groupBy("passport").agg(F.min("start").alias("end"))
    periods = starts.join(ends, "passport", "left")
    return periods.where(isnull("end") | (col("start") < col("end")))


def _join_blocked_periods(operations: DataFrame, periods: DataFrame) -> DataFrame:
    event_time = col("event_dt")
    is_blocked = (event_time >= col("start")) & (
        isnull("end") | (event_time < col("end"))
    )
    return salted_join(operations, periods, ["passport"]).where(is_blocked)
