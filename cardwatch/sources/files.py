"""File utilities that call into Spark's JVM for operations the DataFrame API does not expose.

They work on any file system accessible to the session.
"""

from __future__ import annotations

import posixpath
import uuid
from contextlib import closing

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from cardwatch.session import core_count, shuffle_partitions


def input_bytes(rows: DataFrame) -> int:
    """Return a DataFrame's input size from plan statistics, without running a job.

    Spark reports a very large value when the size is unknown.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def task_count(rows: DataFrame, bytes_per_task: int) -> int:
    """Return a task count for work that AQE cannot size.

    Uses one task per core, or more for large inputs, capped at the number of shuffle partitions.
    """
    spark = rows.sparkSession
    target_tasks = max(core_count(spark), input_bytes(rows) // bytes_per_task)
    return min(target_tasks, shuffle_partitions(spark))


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether any file or directory matches a path or glob."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return bool(file_system.globStatus(hadoop_path))


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the directory entries matching a glob, or return 0 if the directory does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, folder)
    glob_filter = getattr(spark._jvm, "org.apache.hadoop.fs.GlobFilter")(pattern)
    return (
        len(file_system.listStatus(hadoop_path, glob_filter))
        if file_system.exists(hadoop_path)
        else 0
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file into a string."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def modified_millis(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, which is independent of the working directory."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def make_folder(spark: SparkSession, path: str) -> None:
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def publish(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file atomically, failing if it already exists."""
    file_system, target_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{posixpath.dirname(path)}/_{uuid.uuid4().hex}"
    )
    with closing(file_system.create(temp_path)) as stream:
        stream.write(text.encode())
    if file_system.exists(target_path) or not file_system.rename(
        temp_path, target_path
    ):
        raise FileExistsError(path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
