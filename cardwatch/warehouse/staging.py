"""Staging: parse input and partition it by day once, since a load scans it repeatedly."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set

from cardwatch.functions.times import day_sql
from cardwatch.schemas import CARD_FEED
from cardwatch.session import unsorted_writes
from cardwatch.sources.csv_extracts import LINE_FEED, read_extracts
from cardwatch.sources.tables import materialize
from cardwatch.warehouse.store import Store


def stage_by_day(
    feed: DataFrame, skipped: Sequence[date] = (), split_by: Sequence[str] = ()
) -> tuple[DataFrame, list[date]]:
    """Stage a feed in a single scan, partitioned by day and excluding the ``skipped`` dates.

    Each day is subpartitioned by the ``split_by`` columns so that each value can be read
    separately. Returns the staged DataFrame and its sorted dates.
    """
    if skipped:
        feed = feed.where(f"extract_date NOT IN ({', '.join(map(day_sql, skipped))})")
    observation = Observation()
    observed_feed = feed.observe(observation, collect_set("extract_date").alias("days"))
    with unsorted_writes(feed.sparkSession):
        staged = materialize(observed_feed, "staging", ["extract_date", *split_by])
    return staged, sorted(observation.get.get("days", ()))


def stage_csv_extracts(store: Store, folder: str, line_sep: str = LINE_FEED) -> None:
    """Overwrite a store's ``CARD_FEED`` with the CSV extracts in a folder.

    If a file is rejected, the exception propagates and the previously staged feed is unchanged.
    """
    with store.next_batch("staging") as batch:
        batch.replace(CARD_FEED, read_extracts(store.spark, folder, row_end=line_sep))
