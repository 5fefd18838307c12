"""Helpers for combining boolean column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, isnotnull, lit, when


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(*columns: str) -> Column:
    """Check that all columns are non-null. Unlike ``dropna``, this supports predicate pushdown."""
    return all_of(isnotnull(name) for name in columns)


def true_condition_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions in order, or an empty string."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )
