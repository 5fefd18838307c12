"""Range partitioning of hot keys into contiguous chunks of roughly equal size.

Split points are sampled once and embedded in the query plan as literals, so chunk assignment is
deterministic across tasks and retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_json,
    get,
    lit,
    row_number,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from cardwatch.operators.skew import (
    MAX_CHUNKS,
    SAMPLES_PER_CHUNK,
    has_key_hash,
    key_hash,
    may_be_skewed,
    sample_for_chunking,
    memoize_by_plan,
)

_TIMESTAMP_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class SplitPoints:
    """The (keys, order) boundaries that split a table's hot keys into chunks.

    Attributes:
        levels: The split points as a binary search tree, with one constant array per level.
        is_hot: Whether a row's key has any split points.
        has_pile: Whether more than a chunk's worth of rows tie on one point and cannot be split.
    """

    levels: Sequence[Column]
    is_hot: Column
    has_pile: bool

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        min_piece_rows: int | None,
    ) -> SplitPoints | None:
        """Compute split points from a sample, or return None if there are no hot keys."""
        rows = rows.select(*keys, *order)
        if not may_be_skewed(rows, min_piece_rows):
            return None
        sample_fn = partial(_sample_split_points, rows, keys, order, min_piece_rows)
        boundaries = memoize_by_plan(
            rows, ("cuts", tuple(keys), tuple(order), min_piece_rows), sample_fn
        )
        if not boundaries:
            return None
        hashes, points = (list(dict.fromkeys(column)) for column in zip(*boundaries))

        def build_level(stride: int) -> Column:
            points_json = f"[{','.join(points[stride - 1 :: 2 * stride])}]"
            return from_json(
                lit(points_json), ArrayType(rows.schema), _TIMESTAMP_JSON_OPTIONS
            )

        levels = [
            build_level(2**power) for power in reversed(range(len(points).bit_length()))
        ]
        return cls(levels, has_key_hash(keys, hashes), len(points) < len(boundaries))

    def locate(self, rows: DataFrame, point: Column, chunk_column: str) -> DataFrame:
        """For hot-key rows, set ``chunk_column`` to the number of split points before ``point``.

        ``point`` is a (keys, order) struct. The binary search uses one projection per level, which
        Spark compiles together with the scan.
        """
        search_columns = {"_point": point, "_node": lit(0)}
        rows = rows.withColumns(
            {name: when(self.is_hot, value) for name, value in search_columns.items()}
        )
        for level in self.levels:
            branch = when(get(level, "_node") < col("_point"), 1).otherwise(0)
            rows = rows.withColumn("_node", col("_node") * 2 + branch)
        # The explode stops Spark from inlining the whole search into each downstream chunk filter.
        return rows.withColumn(
            chunk_column, explode(array(coalesce("_node", chunk_column)))
        ).drop(*search_columns)


def _sample_split_points(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    min_piece_rows: int | None,
) -> list[Row]:
    """Return the upper bound of each hot-key chunk, in order, as (key hash, JSON point) rows."""
    sample = sample_for_chunking(rows, min_piece_rows)
    if sample is None:
        return []
    position = row_number().over(Window.partitionBy(key_hash(keys)).orderBy(*order))
    return (
        sample.withColumn("_position", position)
        .where(col("_position") % SAMPLES_PER_CHUNK == 0)
        .orderBy(*keys, *order)
        .select(key_hash(keys), to_json(struct(*keys, *order), _TIMESTAMP_JSON_OPTIONS))
        .take(MAX_CHUNKS)
    )
