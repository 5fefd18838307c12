"""Distributed workbook reader. Workbooks are not splittable, so work is partitioned by file."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    col,
    concat_ws,
    explode,
    expr,
    get,
    isnotnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    substring,
    transform,
    trim,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import from_arrow_schema

from cardwatch.functions.cells import cast_cell
from cardwatch.functions.file_names import extract_file_kind
from cardwatch.schemas import Table
from cardwatch.sources import xlsx
from cardwatch.sources.files import task_count
from cardwatch.sources.tables import materialize

# Serialize the parser with each task so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

_BYTES_PER_TASK = 8 * 2**20


@dataclass(frozen=True)
class Workbooks:
    """The first sheet of every workbook of one kind, read with that kind's declared schema."""

    sheet: Table
    raw: DataFrame

    @classmethod
    def unpack(cls, files: DataFrame, sheet: Table) -> Workbooks:
        """Parse ``file_path`` and ``content`` rows without filtering by file name."""
        # Parsing costs far more than shuffling the compressed bytes, so repartition to balance it.
        num_partitions = task_count(files, _BYTES_PER_TASK)
        repartitioned = files.select("file_path", "content").repartition(
            num_partitions, "file_path"
        )
        parse_files = partial(xlsx.unpack, columns=sheet.columns)
        return cls(
            sheet,
            repartitioned.mapInArrow(parse_files, from_arrow_schema(xlsx.RAW_ROWS)),
        )

    @classmethod
    def waiting(cls, files: DataFrame, sheet: Table) -> Workbooks:
        """Parse the ``landing_files`` whose file name matches the kind of ``sheet``."""
        return cls.unpack(
            files.where(extract_file_kind(col("file_path")) == sheet.name), sheet
        )

    def materialized(self) -> Workbooks:
        """Return a materialized copy so later reads do not parse the files again."""
        return replace(self, raw=materialize(self.raw, "workbooks"))

    def rows(self) -> DataFrame:
        """Return ``file_path``, ``sheet_row`` and the typed columns for rows of valid files."""
        typed = self._with_typed_cells(self.raw.where(_is_data_row()))
        return typed.select("file_path", "sheet_row", *self.sheet.columns)

    def rows_or_failures(self) -> DataFrame:
        """Return data rows with a null ``failure``, plus one error message row per invalid file."""

        def format_error(column: Column) -> Column:
            return trim(concat_ws(" ", lit(self.sheet.name), _reject_reason(), column))

        messages = transform(self._file_faults(), format_error)
        failure = when(~_is_data_row(), array_join(sort_array(messages), ", "))
        data_or_errors = self.raw.where(
            _is_data_row() | (size(self._file_faults()) > 0)
        )
        typed = self._with_typed_cells(data_or_errors)
        return typed.select("file_path", failure.alias("failure"), *self.sheet.columns)

    def file_problems(self) -> DataFrame:
        """Return the errors that reject a whole file: ``unreadable`` or ``missing_column``."""
        return self._problems(self.raw.where(~_is_data_row()), self._file_faults())

    def rejects(self) -> DataFrame:
        """Return file-level errors, plus a ``bad_value`` per non-empty cell that casts to null."""
        failed_casts = (
            expr(f"if(cells[{index}] IS NOT NULL AND `{name}` IS NULL, '{name}', NULL)")
            for index, name in enumerate(self.sheet.columns)
        )
        errors = when(_is_data_row(), array(*failed_casts)).otherwise(
            self._file_faults()
        )
        return self._problems(self._with_typed_cells(self.raw), errors)

    def _file_faults(self) -> Column:
        missing = array_except(lit(self.sheet.columns), "cells")
        return when(col("sheet_row") == xlsx.HEADER_ROW, missing).otherwise(lit([""]))

    def _problems(self, df: DataFrame, invalid_columns: Column) -> DataFrame:
        cells_by_name = map_from_arrays(lit(self.sheet.columns), "cells")
        errors = df.withColumn("column_name", explode(invalid_columns))
        return errors.where(isnotnull("column_name")).select(
            "file_path",
            "sheet_row",
            "column_name",
            _reject_reason().alias("problem"),
            try_element_at(cells_by_name, "column_name").alias("cell_text"),
        )

    def _with_typed_cells(self, raw: DataFrame) -> DataFrame:
        """Add the sheet's typed columns, sharing one large cast expression per data type."""
        indices_by_type = defaultdict(list)
        projections = []
        for index, (name, dtype) in enumerate(self.sheet.types().items()):
            projections.append(
                f"`_{dtype.simpleString()}`[{len(indices_by_type[dtype])}] AS `{name}`"
            )
            indices_by_type[dtype].append(index)
        casts = {
            f"_{dtype.simpleString()}": _cast_cells(dtype, indices)
            for dtype, indices in indices_by_type.items()
        }
        return raw.withColumns(casts).selectExpr(*raw.columns, *projections)


def _cast_cells(dtype: DataType, indices: list[int]) -> Column:
    def cast_at_index(index: Column) -> Column:
        kind = substring("kinds", index + 1, 1)
        return cast_cell(get("cells", index), kind, col("date1904"), dtype)

    return transform(lit(indices), cast_at_index)


def _reject_reason() -> Column:
    return (
        when(_is_data_row(), "bad_value")
        .when(col("sheet_row") == xlsx.HEADER_ROW, "missing_column")
        .otherwise("unreadable")
    )


def _is_data_row() -> Column:
    return col("sheet_row") > xlsx.HEADER_ROW
