"""Evaluate the two sequence rules on a stream, across extract boundaries.

An operation can arrive out of order until the extracts have moved past its date. The *watermark*
is the start of the period covered by the latest extract. Hits before it are final and are appended
to the alerts. Hits at or after it are provisional and are recomputed in each micro-batch from a
table of recent operations. Using a table instead of per-account state allows reuse of the batch
operators, which distribute a pooled account's rows across many tasks.
"""

from __future__ import annotations

from abc import abstractmethod
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.banking import is_late
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import interval
from cardwatch.operators import rules
from cardwatch.operators.latest import min_per_key
from cardwatch.schemas import CARD_FEED, MONEY, TEXT, TIMESTAMP, Table, schema_of
from cardwatch.session import run_in_parallel
from cardwatch.streaming.horizon import advance_watermark, get_watermark
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.store import Batch

_OPERATIONS = CARD_FEED.only("extract_date", "account", *rules.SEQUENCE_ORDER)
_DEDUP_KEY = ("account", "date", "trans_id")
_ALERT_COLUMNS = {
    "account": TEXT,
    "event_dt": TIMESTAMP,
    "trans_id": TEXT,
    "client": TEXT,
}

RECENT_OPERATIONS = Table("recent_operations", _OPERATIONS.schema)
LATE_OPERATIONS = Table("late_operations", _OPERATIONS.schema)


class SequenceAlerts(StreamJob):
    """Runs one sequence rule. Late rows are routed to ``LATE_OPERATIONS`` and not evaluated."""

    inputs = (_OPERATIONS,)
    #: Output table for finalized alerts.
    alerts: ClassVar[Table]
    #: Sort columns for deduplication; the row that sorts first is kept for each operation.
    precedence: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        inbox: Inbox,
        root: str,
        limits: rules.RuleSettings = rules.DEFAULT_RULE_SETTINGS,
    ) -> None:
        super().__init__(inbox, root)
        self.limits = limits
        self.recent_hits = Table("recent_hits", self.alerts.schema)

    @abstractmethod
    def hits(self, operations: DataFrame) -> DataFrame:
        """Return the rule's hits for the deduplicated operations."""

    def is_relevant(self) -> Column:
        return all_not_null(*_DEDUP_KEY)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        return self._once_per_batch(feed.where(self.is_relevant()), self._advance)

    def result(self) -> DataFrame:
        """Return finalized and provisional alerts: the complete result if no more data arrives."""
        return self.store.read(self.alerts).union(self.provisional())

    def provisional(self) -> DataFrame:
        return self.store.read(self.recent_hits).where(
            col("event_dt") >= get_watermark(self.store)
        )

    def _advance(self, batch: Batch, arrivals: DataFrame) -> None:
        prev_watermark = get_watermark(batch)
        in_lookback = col("date") >= prev_watermark - interval(
            self.limits.longest_pattern
        )
        # An out-of-order extract can also contain rows from an already finalized period.
        is_too_late = is_late() | (col("date") < prev_watermark)
        combined = (
            batch.read(RECENT_OPERATIONS)
            .where(in_lookback)
            .union(arrivals.where(~is_too_late))
        )
        operations = min_per_key(combined, _DEDUP_KEY, self.precedence)
        (latest_extract_date,), *_ = run_in_parallel(
            self.spark,
            [
                arrivals.select(F.max("extract_date")).first,
                partial(batch.add, LATE_OPERATIONS, arrivals.where(is_too_late)),
                partial(batch.replace, RECENT_OPERATIONS, operations),
            ],
        )
        advance_watermark(batch, latest_extract_date)

        hits = self.hits(batch.read(RECENT_OPERATIONS))
        batch.replace(self.recent_hits, hits.where(col("event_dt") >= prev_watermark))
        finalized = batch.read(self.recent_hits).where(
            col("event_dt") < get_watermark(batch)
        )
        batch.add(self.alerts, finalized)


class CityHopAlerts(SequenceAlerts):
    alerts = Table(
        "city_hop_alerts", schema_of(**_ALERT_COLUMNS, from_city=TEXT, to_city=TEXT)
    )
    tables = (alerts, LATE_OPERATIONS)
    precedence = ("extract_date", "city", "client", "oper_result", "amount")

    def is_relevant(self) -> Column:
        return super().is_relevant() & self.limits.succeeded()

    def hits(self, operations: DataFrame) -> DataFrame:
        return rules.city_hop(operations, self.limits, per=())


class AmountProbingAlerts(SequenceAlerts):
    alerts = Table(
        "probing_alerts", schema_of(**_ALERT_COLUMNS, first_dt=TIMESTAMP, amount=MONEY)
    )
    tables = (alerts, LATE_OPERATIONS)
    precedence = ("extract_date", "oper_result", "amount", "client", "city")

    def hits(self, operations: DataFrame) -> DataFrame:
        return rules.amount_probing(operations, self.limits, per=())
