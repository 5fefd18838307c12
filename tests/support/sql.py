"""Helpers for running DuckDB SQL on a data folder and comparing a DataFrame with the result."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.sources.tables import table_path
from tests.support.tables import INPUT_TABLES


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in INPUT_TABLES:
            path = table_path(data_dir, table)
            connection.execute(
                f"CREATE TABLE {Path(path).stem} AS FROM read_parquet(?)", [path]
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that columns and rows match the query, including duplicates. Return the row count."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert actual.column_names == expected.column_names, actual.column_names
    extra = _to_multiset(actual) - _to_multiset(expected)
    missing = _to_multiset(expected) - _to_multiset(actual)
    assert (
        not extra and not missing
    ), f"extra: {list(extra)[:5]}, missing: {list(missing)[:5]}"
    return actual.num_rows


def _to_multiset(table: pa.Table) -> Counter[tuple]:
    """Convert rows to a multiset, rounding floats because summation order differs between engines."""
    return Counter(
        tuple(
            f"{value:.9e}" if isinstance(value, float) else value
            for value in row.values()
        )
        for row in table.to_pylist()
    )
