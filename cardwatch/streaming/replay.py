"""Replay stored tables through a streaming job for backfills or test runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from cardwatch.functions.times import day_literal, day_of
from cardwatch.session import session_settings
from cardwatch.sources.files import task_count
from cardwatch.sources.tables import collect_distinct_days
from cardwatch.streaming.inbox import Inbox
from cardwatch.streaming.job import StreamJob

_BYTES_PER_STATE_STORE = 16 * 2**20


def replay(
    job_factory: Callable[[Inbox, str], StreamJob],
    input_dfs: Sequence[DataFrame],
    root: str,
    delivery_filters: Sequence[Column],
) -> StreamJob:
    """Deliver one DataFrame per job input in chunks, processing each chunk before the next.

    ``delivery_filters`` are predicates that split the rows, in arrival order. The job is recreated
    for each delivery, so only the state persisted under ``root`` carries over.
    """
    inbox = Inbox(input_dfs[0].sparkSession, f"{root}/inbox")
    # Streaming shuffle partitions are never coalesced, so size them from the known input.
    num_partitions = task_count(input_dfs[0], _BYTES_PER_STATE_STORE)
    with session_settings(
        inbox.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    ):
        for delivery_filter in delivery_filters:
            job = job_factory(inbox, f"{root}/job")
            job.deliver(*(df.where(delivery_filter) for df in input_dfs))
            job.catch_up()
    return job


def build_delivery_filters(
    df: DataFrame, arrival_col: str = "extract_date"
) -> list[Column]:
    """Build filters that simulate a job going live: the backlog, then the latest day on its own.

    The backlog is split into weekly chunks so old state can be evicted during the backfill. Every
    date matches exactly one filter, including dates that appear only in the job's other inputs.
    """
    day = day_of(arrival_col)
    later_days = collect_distinct_days(df.select(day), arrival_col)[1:]
    boundaries = sorted({*later_days[6::7], *later_days[-1:]})
    lower_bounds = [
        lit(True),
        *(day >= day_literal(boundary) for boundary in boundaries),
        lit(False),
    ]
    return [start & ~end for start, end in pairwise(lower_bounds)]
