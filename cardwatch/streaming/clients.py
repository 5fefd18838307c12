"""Maintain a live client table in which late-arriving rows never overwrite newer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.logic import all_not_null
from cardwatch.schemas import CARD_FEED, CLIENTS, TIMESTAMP, Table, schema_of
from cardwatch.streaming.job import StreamJob

LIVE_CLIENTS = Table(
    "live_clients",
    schema_of(
        **CLIENTS.types(*CLIENTS.fed_from), first_seen=TIMESTAMP, last_seen=TIMESTAMP
    ),
    key=CLIENTS.key,
)


class LiveClients(StreamJob):
    """Keeps one state row per client and upserts the clients present in each micro-batch.

    Rows are ranked by event time, so the result does not depend on arrival order.
    """

    inputs = (CARD_FEED.only("date", "extract_date", *CLIENTS.fed_from.values()),)
    tables = (LIVE_CLIENTS,)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        records = feed.toDF("last_seen", "extract_date", *CLIENTS.fed_from)
        latest_record = F.max(struct("last_seen", "extract_date", *CLIENTS.attributes))
        clients = (
            records.where(all_not_null("client_id", "last_seen"))
            .groupBy("client_id")
            .agg(latest_record.alias("newest"), F.min("last_seen").alias("first_seen"))
            .select("client_id", "newest.*", "first_seen")
        )
        upsert_writer = self._once_per_batch(
            clients, lambda batch, df: batch.add(LIVE_CLIENTS, df)
        )
        return upsert_writer.outputMode("update")

    def result(self) -> DataFrame:
        return self.store.read(LIVE_CLIENTS)
