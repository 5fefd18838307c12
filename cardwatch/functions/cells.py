"""Type casting for spreadsheet cells. Invalid values become null instead of raising an error."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when
from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    StringType,
    TimestampNTZType,
)

from cardwatch.functions.times import SECOND, interval, time_literal

# Cell storage types: text, number, or other (boolean or error).
TEXT_CELL, NUMBER_CELL, OTHER_CELL = "t", "n", "o"

_ISO_TIME_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
)
_DECIMAL_PATTERN = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"

# Epoch of Excel's 1900 date system, valid for serial dates after the nonexistent 29 February 1900
# (Excel's leap year bug). The 1904 date system starts 1462 days later.
_EXCEL_EPOCH = datetime(1899, 12, 30)
_EXCEL_LEAP_BUG_SERIAL = 60
_DAYS_TO_1904 = 1462
_SECONDS_PER_DAY = 86_400
_MAX_SERIAL_SECONDS = (datetime.max - _EXCEL_EPOCH) // SECOND


def cast_cell(
    value: Column, cell_type: Column, date1904: Column, dtype: DataType
) -> Column:
    """Cast a raw cell ``value`` to a string, decimal, date or timestamp based on ``cell_type``."""
    if isinstance(dtype, StringType):
        from_text = value
        from_number = _format_numeric_id(value)
    elif isinstance(dtype, DecimalType):
        from_number = value.try_cast(dtype)
        from_text = when(value.rlike(_DECIMAL_PATTERN), from_number)
    elif isinstance(dtype, DateType | TimestampNTZType):
        from_text = when(
            value.rlike(_ISO_TIME_PATTERN), value.try_cast("timestamp_ntz")
        )
        from_number = _serial_to_timestamp(value, date1904)
    else:
        raise TypeError(f"Cells cannot be read as {dtype.simpleString()}")
    return (
        when(cell_type == TEXT_CELL, from_text)
        .when(cell_type == NUMBER_CELL, from_number)
        .cast(dtype)
    )


def _format_numeric_id(number: Column) -> Column:
    """Format an id stored as a number, without a trailing ``.0`` or scientific notation."""
    is_integer = number.try_cast("double") % 1 == 0
    return when(is_integer, number.try_cast("decimal(38,0)").cast("string"))


def _serial_to_timestamp(number: Column, date1904: Column) -> Column:
    """Convert an Excel serial date to a timestamp, rounded to the second to remove float error."""
    serial = number.try_cast("decimal(24,16)")
    days = serial + (
        when(serial < 0, None)
        .when(date1904, _DAYS_TO_1904)
        .when(serial < _EXCEL_LEAP_BUG_SERIAL, 1)
        .when(serial >= _EXCEL_LEAP_BUG_SERIAL + 1, 0)
    )
    seconds = F.round(days * _SECONDS_PER_DAY).cast("long")
    timestamp = time_literal(_EXCEL_EPOCH) + interval(SECOND) * seconds
    return when(seconds <= _MAX_SERIAL_SECONDS, timestamp)
