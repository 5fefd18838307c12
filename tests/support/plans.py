"""Helpers for inspecting Spark query plans and execution metrics."""

from __future__ import annotations

import io
from collections.abc import Callable
from contextlib import redirect_stdout, suppress

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from cardwatch.operators.skew import MIN_CHUNK_ROWS_SETTING
from cardwatch.session import session_settings
from cardwatch.sources.buckets import MIN_BUCKET_BYTES_SETTING

# Force small tables through the large-input code paths: hot key handling and bucketing.
SIMULATE_LARGE_INPUT_CONF = {MIN_CHUNK_ROWS_SETTING: "1", MIN_BUCKET_BYTES_SETTING: "0"}
# Disable automatic broadcast joins and partition coalescing to mimic plans for large tables.
NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_query_plan(df: DataFrame) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "10000"}
    ):
        with redirect_stdout(io.StringIO()) as buffer:
            df.explain()
    return buffer.getvalue()


def measure_largest_task_share(df: DataFrame) -> float:
    """Return the fraction of rows produced by the largest task in the final stage."""
    with session_settings(df.sparkSession, NO_BROADCAST_OR_COALESCE_CONF):
        partition_ids = df.withColumn("_task", spark_partition_id()).toArrow()["_task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows read from files. Assumes the plan has a single scan."""
    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator[int]]:
    """Return a pass-through DataFrame and an accumulator counting the rows all jobs read from it."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def collect_stage_metrics(
    spark: SparkSession, action: Callable[[], object]
) -> list[JavaObject]:
    """Run an action and return the metrics for each of its stages."""
    jvm_context = spark.sparkContext._jsc.sc()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    action()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    status_store = jvm_context.statusStore()
    stages = {}
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    for job in filter(None, jobs):
        stage_ids = set(job.stageIds)
        for stage_id in stage_ids:
            # Spark evicts skipped stages immediately in long sessions. Completed stages must be present.
            with suppress(Py4JJavaError):
                stages[stage_id] = status_store.lastStageAttempt(stage_id)
        completed_ids = [
            n
            for n in stage_ids & stages.keys()
            if stages[n].status().name() == "COMPLETE"
        ]
        assert len(completed_ids) >= status_store.job(job.jobId).numCompletedStages()
    return list(stages.values())


def count_shuffled_or_written_rows(
    spark: SparkSession, action: Callable[[], object]
) -> int:
    """Run an action and return the total number of rows its jobs shuffle or write."""
    stages = collect_stage_metrics(spark, action)
    return sum(stage.shuffleWriteRecords() + stage.outputRecords() for stage in stages)


def is_shuffled(plan: str, scan: str) -> bool:
    """Return whether the first operator that mentions ``scan`` has an Exchange ancestor."""
    lines = plan[: plan.index(scan)].splitlines()
    depth = len(plan)
    for line in reversed(lines):
        indent = len(line) - len(line.lstrip(" :+-"))
        if indent < depth and "Exchange" in line:
            return True
        depth = min(depth, indent)
    return False


def lose_shuffle_output(spark: SparkSession) -> int:
    """Simulate executor loss by unregistering all shuffle map outputs, and return their count."""
    spark_env = spark.sparkContext._jsc.sc().env()
    tracker = spark_env.mapOutputTracker()
    shuffle_ids = tracker.shuffleStatuses().keysIterator()
    num_outputs = 0
    while shuffle_ids.hasNext():
        num_outputs += tracker.getNumAvailableOutputs(shuffle_ids.next())
    tracker.removeOutputsOnExecutor(spark_env.executorId())
    return num_outputs
