"""Build fraud report rows from rule hits."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
)

from cardwatch.functions.banking import full_name
from cardwatch.functions.times import day_literal, scheduled_run_time
from cardwatch.operators.latest import PER_EXTRACT
from cardwatch.operators.merge import get_states_per_extract
from cardwatch.operators.rules import rule_label
from cardwatch.operators.skew import salted_join
from cardwatch.operators.timeline import RunningSum, Timeline
from cardwatch.schemas import CLIENTS, REPORT
from cardwatch.sources.tables import materialize

# A reported event is identified by timestamp and passport, regardless of which rule matched.
EVENT_KEY = ["event_dt", "passport"]

LISTING_ORDER = ("report_dt", "event_dt", "passport", "fio", "phone", "event_type")


def count_hits_per_client(
    hits: DataFrame, per: Sequence[str] = PER_EXTRACT
) -> DataFrame:
    """Return the hit count and latest ``event_dt`` per rule and client, including null clients."""
    return hits.groupBy(*per, "client", "rule_id").agg(
        F.max("event_dt").alias("event_dt"), count("*").alias("hits")
    )


def get_latest_hits(hits: DataFrame, per: Sequence[str] = PER_EXTRACT) -> DataFrame:
    """Return the findings to report: the latest hit per rule for each non-null client."""
    return count_hits_per_client(hits.where(isnotnull("client")), per)


def with_client_details(
    findings: DataFrame, clients: DataFrame, report_dt: Column, per: Sequence[str] = ()
) -> DataFrame:
    """Build report rows from findings, with details from ``clients``, not from the transaction."""
    details = clients.select(
        *per,
        col("client_id").alias("client"),
        col("passport_num").alias("passport"),
        full_name().alias("fio"),
        "phone",
    )
    enriched = findings.join(details, [*per, "client"]).withColumns(
        {"event_type": rule_label(col("rule_id")), "report_dt": report_dt}
    )
    return enriched.select(*per, "client", "rule_id", *REPORT.columns)


def build_backlog_candidates(
    findings: DataFrame, clients: DataFrame, feed: DataFrame, days: Sequence[date]
) -> DataFrame:
    """Build report rows for multiple extracts, using client details as of each extract date."""
    client_states = get_states_per_extract(clients, feed, CLIENTS, days)
    report_dt = scheduled_run_time(col("extract_date"))
    return with_client_details(findings, client_states, report_dt, PER_EXTRACT)


def unreported(candidates: DataFrame, report: DataFrame) -> DataFrame:
    """Return candidates whose event is not yet in the report. Null passports never match."""
    reported = report.select(*EVENT_KEY).distinct()
    return salted_join(candidates, reported, EVENT_KEY, "left_anti").select(
        *candidates.columns
    )


def first_reported(candidates: DataFrame, report: DataFrame) -> DataFrame:
    """Deduplicate candidates across extracts, as if ``unreported`` ran on each in order.

    An event is kept only in the earliest extract that contains it, so no loop is needed.
    """
    candidates = materialize(candidates, "candidates")
    reported = report.select(*EVENT_KEY, day_literal(date.min))
    occurrences = candidates.select(*EVENT_KEY, "extract_date").union(reported)
    first_seen = occurrences.groupBy(*EVENT_KEY).agg(
        F.min("extract_date").alias("first_seen")
    )
    is_first = isnull("first_seen") | (col("extract_date") == col("first_seen"))
    new_events = salted_join(candidates, first_seen, EVENT_KEY, "left").where(is_first)
    return new_events.select(*candidates.columns)


def with_line_numbers(report: DataFrame) -> DataFrame:
    """Add a gapless ``line_no`` to the report, following ``LISTING_ORDER``.

    Duplicates are counted first and numbered as a block, and the running count is partitioned,
    so neither the whole report nor a large group of duplicates goes through a single task.
    """
    counts = report.groupBy(*LISTING_ORDER).agg(count("*").alias("copies"))
    timeline = Timeline.of(
        counts, [], LISTING_ORDER, derived_from=report, min_piece_rows=1
    )
    blocks = timeline.with_running({"last_line": RunningSum(col("copies"))}).rows
    first = col("last_line") - col("copies") + 1
    last = col("last_line")
    chunk_size = 10_000
    chunks = blocks.withColumn("start", explode(sequence(first, last, lit(chunk_size))))
    line_numbers = sequence("start", least(col("start") + chunk_size - 1, last))
    return chunks.select(explode(line_numbers).alias("line_no"), *REPORT.columns)
