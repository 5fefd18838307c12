"""Base class for streaming jobs: storage layout, restarts and idempotent micro-batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardwatch.schemas import Table
from cardwatch.session import run_in_parallel, session_settings
from cardwatch.sources.files import exists
from cardwatch.streaming.inbox import Inbox
from cardwatch.warehouse.store import Batch, Store

_MICRO_BATCH = "micro-batch"


class StreamJob(ABC):
    """Streams from an inbox to output tables, storing its checkpoint and tables under ``root``.

    A job recreated with the same ``root`` resumes where the previous run stopped.
    """

    #: Input tables, projected to the columns the job needs.
    inputs: ClassVar[Sequence[Table]]
    #: Tables that the micro-batches append or upsert to.
    tables: ClassVar[Sequence[Table]]
    #: Session settings scoped to this stream. Output never waits for Spark's watermark, so
    #: no-data micro-batches that only advance it are unnecessary.
    settings: ClassVar[Mapping[str, str]] = {
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    }

    def __init__(self, inbox: Inbox, root: str) -> None:
        self.spark = inbox.spark
        self.inbox = inbox
        self.checkpoint = f"{root}/checkpoint"
        self.store = Store(self.spark, root)

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the job's stream writer from one streaming DataFrame per input."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result for all data processed so far."""

    def deliver(self, *dfs: DataFrame) -> None:
        """Write one DataFrame per input to the inbox, as a producer would."""
        deliveries = zip(self.inputs, dfs, strict=True)
        run_in_parallel(
            self.spark,
            (partial(self.inbox.deliver, table, df) for table, df in deliveries),
        )

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the stream. Keyword arguments are passed to ``DataStreamWriter.trigger``."""
        if self.store.note(_MICRO_BATCH) and not exists(self.spark, self.checkpoint):
            # Batch IDs would restart at zero, so new batches would be skipped as already committed.
            raise RuntimeError(
                f"{self.checkpoint} is lost; replay the inbox into a new root"
            )
        writer = self.writer(*map(self.inbox.stream, self.inputs))
        if trigger:
            writer = writer.trigger(**trigger)
        with session_settings(self.spark, self.settings):
            return writer.option("checkpointLocation", self.checkpoint).start()

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start(availableNow=True).awaitTermination()

    def compact(self) -> None:
        """Compact the micro-batch writes of each table. Call only while the job is stopped."""
        self.store.compact(self.tables)

    def _once_per_batch(
        self, stream: DataFrame, write_batch: Callable[[Batch, DataFrame], None]
    ) -> DataStreamWriter:
        """Build an idempotent sink that skips committed micro-batches replayed after a crash."""

        def process_batch(df: DataFrame, batch_id: int) -> None:
            if batch_id <= int(self.store.note(_MICRO_BATCH) or -1):
                # The batch must still be evaluated to rebuild the streaming state.
                df.write.format("noop").mode("append").save()
                return
            with self.store.next_batch(_MICRO_BATCH) as batch:
                write_batch(batch, df)
                batch.entry.notes[_MICRO_BATCH] = str(batch_id)

        return stream.writeStream.foreachBatch(process_batch)
