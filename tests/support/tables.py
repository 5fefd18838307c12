"""Helpers for building small test tables from dictionaries and collecting their rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cardwatch import schemas
from cardwatch.functions.banking import SUCCESS
from cardwatch.schemas import CARD_FEED, Table
from cardwatch.sources.tables import table_path

Record = dict[str, object]

INPUT_TABLES = (
    *schemas.ENTITIES,
    schemas.BLACKLIST,
    schemas.REPORT,
    schemas.CARD_FEED,
    schemas.BLACKLIST_FEED,
    schemas.LANDING_FILES,
    schemas.LOAD_LOG,
    schemas.CASE_VERDICTS,
)


def day(day_number: int) -> date:
    return date(2021, 6, 1) + timedelta(days=day_number - 1)


def at(time_of_day: str, on: int = 1) -> datetime:
    return datetime.fromisoformat(f"{day(on)} {time_of_day}")


def operation(time: str | None = "12:00", on: int = 1, **changes: object) -> Record:
    """Build a synthetic, non-fraudulent card feed row, extracted on its transaction date."""
    row = {
        "extract_date": day(on),
        "trans_id": f"t{on}-{time}",
        "date": time and at(time, on),
        "card": "card-1",
        "account": "account-1",
        "account_valid_to": date(2099, 1, 1),
        "client": "client-1",
        "last_name": "Тестов",
        "first_name": "Тест",
        "patronymic": "Тестович",
        "date_of_birth": date(1980, 1, 1),
        "passport": "0000000001",
        "passport_valid_to": date(2099, 1, 1),
        "phone": "+70000000001",
        "oper_type": "Покупка",
        "amount": 100,
        "oper_result": SUCCESS,
        "terminal": "terminal-1",
        "terminal_type": "POS",
        "city": "North",
        "address": "1 Main Street",
    } | changes
    return row | {
        "amount": None if row["amount"] is None else Decimal(str(row["amount"]))
    }


def stored(deleted_flg: int = 0, **values: object) -> Record:
    """Build an entity table row created on day 1."""
    return {"create_dt": at("06:00"), "deleted_flg": deleted_flg} | values


def make_arrow_table(schema: StructType, rows: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from records, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_table_df(
    spark: SparkSession, table: Table, rows: Iterable[Record] = ()
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table.schema, rows), table.schema)


def make_feed_df(spark: SparkSession, *rows: Record) -> DataFrame:
    return make_table_df(spark, CARD_FEED, rows)


def make_df(spark: SparkSession, columns: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(columns)
    return make_table_df(
        spark, Table("", schema), (dict(zip(schema.names, row)) for row in rows)
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Collect rows as a multiset, ignoring order and counting duplicates."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def collect_sorted_column(df: DataFrame, column: str) -> list:
    """Collect a column's values in ascending order, nulls first."""
    values = (value for (value,) in df.select(column).collect())
    return sorted(values, key=lambda value: (value is not None, value))


def write_data_folder(
    data_dir: Path, rows_by_table: Mapping[Table, list[Record]]
) -> str:
    """Write all input tables as Parquet and return the folder path. Omitted tables are empty."""
    for table in INPUT_TABLES:
        arrow_table = make_arrow_table(table.schema, rows_by_table.get(table, ()))
        pq.write_table(arrow_table, table_path(str(data_dir), table))
    return str(data_dir)
