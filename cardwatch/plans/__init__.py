"""Predefined jobs over a data directory, each a function ``(spark, data_dir) -> DataFrame``.

A data directory contains one ``<table>.parquet`` per input table. Jobs treat it as read-only and
write any output to a new directory under ``spark.checkpoint.dir``. To store results permanently,
call the job's underlying library functions with your own output path.

Most modules have a companion ``*_sql`` module with a reference implementation in plain DuckDB SQL.
The tests compare job results against it.
"""

from __future__ import annotations

import pkgutil
from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction, signature

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return all jobs in this package, keyed by name."""
    return {
        name: function
        for module in pkgutil.iter_modules(__path__, f"{__name__}.")
        for name, function in getmembers(import_module(module.name), isfunction)
        if name[0] != "_"
        and list(signature(function).parameters) == ["spark", "data_dir"]
    }
