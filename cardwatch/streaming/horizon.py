"""Track a watermark based on extract dates. Incoming operations dated before it are late."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column

from cardwatch.functions.banking import coverage_start
from cardwatch.functions.times import day_literal
from cardwatch.warehouse.store import Batch, Snapshot


def get_watermark(snapshot: Snapshot) -> Column:
    """Return the start of the period covered by the latest extract seen so far."""
    return coverage_start(day_literal(_get_latest_extract_date(snapshot)))


def advance_watermark(batch: Batch, extract_date: date | None) -> None:
    batch.entry.notes["newest_extract"] = str(
        max(extract_date or date.min, _get_latest_extract_date(batch))
    )


def _get_latest_extract_date(snapshot: Snapshot) -> date:
    stored_date = snapshot.note("newest_extract")
    return date.fromisoformat(stored_date) if stored_date else date.min
