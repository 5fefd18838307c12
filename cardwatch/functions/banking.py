"""Banking expressions for the transaction feed: operation results, turnover and client names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, date_sub, lit, when

from cardwatch.functions.times import midnight

# The two recognized oper_result values, exactly as they appear in the source data.
SUCCESS = "Успешно"
DECLINE = "Отказ"

# An extract covers its own date and this many days before it.
OVERLAP_DAYS = 2


def coverage_start(extract_date: Column) -> Column:
    """Return the start of an extract's coverage window. Earlier rows are late-arriving."""
    return midnight(date_sub(extract_date, OVERLAP_DAYS))


def is_late() -> Column:
    return col("date") < coverage_start(col("extract_date"))


def is_success() -> Column:
    return col("oper_result") == SUCCESS


def is_decline() -> Column:
    return col("oper_result") == DECLINE


def money_total(total: Column) -> Column:
    """Cast a monetary total to the reporting decimal type, replacing null with zero."""
    return coalesce(total, lit(0)).cast("decimal(28,2)")


def turnover(amount_col: str) -> Column:
    """Return an aggregate that sums the signed amounts of successful operations."""
    return money_total(F.sum(when(is_success(), col(amount_col))))


def full_name() -> Column:
    """Concatenate last name, first name and patronymic. The result is null if any part is null."""
    space = lit(" ")
    return concat("last_name", space, "first_name", space, "patronymic")
