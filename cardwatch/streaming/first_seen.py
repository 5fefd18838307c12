"""Streaming deduplication with unbounded lateness.

With no limit on lateness, a state store could never evict entries. Previously emitted records are
looked up in the output table instead, which keeps no state in executor memory. The scan is
prefiltered to rows that may match the current micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.streaming import DataStreamWriter

from cardwatch.functions.logic import all_not_null
from cardwatch.operators.latest import min_per_key
from cardwatch.operators.prefilter import build_key_prefilter
from cardwatch.operators.rules import find_expiry_hits
from cardwatch.schemas import (
    CARD_FEED,
    DATE,
    INT,
    TEXT,
    TIMESTAMP,
    TRANSACTIONS,
    Table,
    schema_of,
)
from cardwatch.streaming.job import StreamJob
from cardwatch.warehouse.store import Batch

_VERSION = list(TRANSACTIONS.fed_from)

TRANSACTION_VERSIONS = Table(
    "transaction_versions",
    schema_of(**TRANSACTIONS.types(*_VERSION), first_extract=DATE),
    dated_by="trans_date",
)
EXPIRY_ALERTS = Table(
    "expiry_alerts",
    schema_of(
        trans_id=TEXT, rule_id=INT, extract_date=DATE, event_dt=TIMESTAMP, client=TEXT
    ),
    key=("trans_id", "rule_id"),
)


class TransactionVersions(StreamJob):
    """Appends each distinct transaction version, with the extract date it was first seen in."""

    inputs = (CARD_FEED.only(*TRANSACTIONS.fed_from.values(), "extract_date"),)
    tables = (TRANSACTION_VERSIONS,)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        def append_new_versions(batch: Batch, df: DataFrame) -> None:
            # Use a struct as the join key for null-safe equality.
            version = struct(*_VERSION).alias("version")
            incoming = df.groupBy(version).agg(
                F.min("extract_date").alias("first_extract")
            )
            existing = batch.read_since(TRANSACTION_VERSIONS, df.select("trans_date"))
            existing = existing.transform(build_key_prefilter(df.select("trans_id")))
            new_versions = incoming.join(
                existing.select(version), "version", "left_anti"
            )
            batch.add(
                TRANSACTION_VERSIONS, new_versions.select("version.*", "first_extract")
            )

        valid_df = feed.where(all_not_null("trans_id", "date"))
        return self._once_per_batch(
            valid_df.toDF(*_VERSION, "extract_date"), append_new_versions
        )

    def result(self) -> DataFrame:
        return self.store.read(TRANSACTION_VERSIONS)


class ExpiryAlerts(StreamJob):
    """Writes one alert per transaction and expiry rule. Later corrections never retract it.

    Each alert holds the earliest row that violates the rule. An earlier row can arrive later only
    if an extract is delivered in parts, in which case it replaces the stored row.
    """

    inputs = (
        CARD_FEED.only(
            "extract_date",
            "trans_id",
            "date",
            "client",
            "oper_result",
            "passport_valid_to",
            "account_valid_to",
        ),
    )
    tables = (EXPIRY_ALERTS,)

    def writer(self, feed: DataFrame) -> DataStreamWriter:
        def upsert_alerts(batch: Batch, hits: DataFrame) -> None:
            key_cols = list(EXPIRY_ALERTS.key)
            order_cols = ["extract_date", "event_dt", "client"]
            existing = batch.read(
                EXPIRY_ALERTS, build_key_prefilter(hits.select("trans_id"))
            )
            existing = existing.select(*key_cols, struct(*order_cols).alias("raised"))
            alerts = min_per_key(hits, key_cols, order_cols).join(
                existing, key_cols, "left"
            )
            is_new_or_earlier = isnull("raised") | (struct(*order_cols) < col("raised"))
            batch.add(EXPIRY_ALERTS, alerts.where(is_new_or_earlier))

        return self._once_per_batch(
            find_expiry_hits(feed.where(all_not_null("trans_id"))), upsert_alerts
        )

    def result(self) -> DataFrame:
        return self.store.read(EXPIRY_ALERTS)
