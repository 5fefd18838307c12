"""Ordered per-key windows that handle data skew and return exact results.

A regular window sends all rows of a key to one task, and a pooled account can hold a third of the
feed. ``Timeline`` splits hot keys into consecutive chunks and partitions its windows by key and
chunk. Each chunk needs only a few boundary rows or one row of totals from the others, and these are
propagated separately. If there are no hot keys, a single regular window is used.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    greatest,
    isnull,
    lead,
    lit,
    row_number,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    zeroifnull,
)

from cardwatch.functions.logic import all_of
from cardwatch.functions.times import MICROSECOND, epoch_micros, interval
from cardwatch.operators.cuts import SplitPoints
from cardwatch.operators.skew import key_hash, salted_join
from cardwatch.sources.tables import materialize

# A hot key's chunks have consecutive IDs. Any other key is one chunk, identified by its hash.
_CHUNK_COLUMN = "_piece"
# Flags a row that was replicated into another chunk.
_OVERLAP_COLUMN = "_borrowed"
# On a row replicated for running sums, the span for which the row expires in the target chunk.
_EXPIRY_COLUMN = "_leaves"


@dataclass(frozen=True)
class RunningSum:
    """A per-key sum of ``value`` up to and including the current row and its ties; 0 if empty.

    With a ``span``, a row expires once it reaches that age. Its ``value`` is then subtracted from
    the sum, or ``leaving`` if provided.
    """

    value: Column
    span: timedelta | None = None
    leaving: Column | None = None

    @property
    def taken_out(self) -> Column:
        return self.value if self.leaving is None else self.leaving


RunningSums = Mapping[str, RunningSum]
RunningMaxima = Mapping[str, Column]


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Operations can be chained and share one shuffle."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _ties: Sequence[str]
    _cuts: SplitPoints | None
    _cuts_ties: bool

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        *,
        ties: Sequence[str] = (),
        derived_from: DataFrame | None = None,
        copies_needed: int | None = None,
        min_piece_rows: int | None = None,
    ) -> Timeline:
        """Partition ``df`` by ``keys`` (null is a valid key) and sort by ``order_by`` (nulls first).

        Args:
            ties: Tie-breaker columns for rows with equal ``order_by`` values. Tied rows still
                share the same running totals.
            derived_from: A table with a similar distribution of keys and sort values, for when
                ``df`` is expensive to compute. Hot keys are detected there. If any are found,
                ``df`` is materialized, because chunk boundaries are read in a separate pass.
            copies_needed: The maximum number of rows with the same keys and sort values that can
                affect the caller's result. A large group of duplicates, which no split point can
                divide, is then limited to this many rows.
            min_piece_rows: Overrides the session's minimum chunk size.
        """
        source_df = df if derived_from is None else derived_from
        split_points = SplitPoints.find(source_df, keys, order_by, min_piece_rows)
        splits_ties = bool(split_points and split_points.has_pile and ties)
        split_by = [*order_by, *ties] if splits_ties else order_by
        if splits_ties:
            split_points = SplitPoints.find(source_df, keys, split_by, min_piece_rows)
        # A short hash separates a task's keys well enough and adds little shuffle overhead.
        df = df.withColumn(_CHUNK_COLUMN, shiftrightunsigned(key_hash(keys), 44))
        if split_points is not None:
            if copies_needed and split_points.has_pile:
                duplicate_window = Window.partitionBy(
                    _CHUNK_COLUMN, *keys, *order_by
                ).orderBy(*order_by)
                df = _limit_per_partition(df, duplicate_window, copies_needed)
            df = split_points.locate(df, struct(*keys, *split_by), _CHUNK_COLUMN)
            if derived_from is not None:
                df = materialize(df, "timeline")
        return cls(df, keys, order_by, ties, split_points, splits_ties)

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_CHUNK_COLUMN)

    def where(self, condition: Column) -> Timeline:
        return replace(self, _rows=self._rows.where(condition))

    def with_neighbours(
        self,
        columns: Callable[[WindowSpec], dict[str, Column]],
        *,
        behind: int = 0,
        ahead: int = 0,
        kind: Column | None = None,
    ) -> Timeline:
        """Add window columns that read at most ``behind`` preceding and ``ahead`` following rows.

        With ``kind``, a low-cardinality expression, the limits apply to each of its values,
        regardless of distance: for example, the last success before any number of declines.
        """
        window = self._partition().orderBy(*self._order, *self._ties)
        if self._cuts is None:
            return replace(self, _rows=self._rows.withColumns(columns(window)))
        df = self._rows.withColumn(_OVERLAP_COLUMN, lit(False))
        for num_rows, direction in ((behind, 1), (ahead, -1)):
            if num_rows:
                df = df.unionByName(self._border_rows(num_rows, direction, kind))
        df = (
            df.withColumns(columns(window))
            .where(~col(_OVERLAP_COLUMN))
            .drop(_OVERLAP_COLUMN)
        )
        return replace(self, _rows=df)

    def with_running(
        self, sums: RunningSums | None = None, maxima: RunningMaxima | None = None
    ) -> Timeline:
        """Add running sums and maxima. Sums with a span require ordering by a single time column.

        A sum over a span is the cumulative sum minus the cumulative sum of expired rows. Both use
        expanding frames, so the cost per row is constant, whereas a sliding frame would
        re-aggregate the whole span for every row.
        """
        sums, maxima = sums or {}, maxima or {}
        if self._cuts is None:
            result_df = self._running_within_pieces(self._rows, sums, maxima)
        elif self._cuts_ties:
            result_df = self._running_by_moment(sums, maxima)
        else:
            result_df = self._running_across_pieces(sums, maxima)
        return replace(
            self, _rows=result_df.select(*self._rows.columns, *sums, *maxima)
        )

    def _partition(self) -> WindowSpec:
        """Partition by chunk, then keys, so most sort comparisons resolve on the first column."""
        return Window.partitionBy(_CHUNK_COLUMN, *self._keys)

    def _border_rows(
        self, num_rows: int, direction: int, kind: Column | None
    ) -> DataFrame:
        """Replicate each chunk's boundary rows into the later (+1) or earlier (-1) chunks.

        A row is copied to every chunk up to the one where ``num_rows`` closer rows supersede it,
        so nothing is lost across a chunk that has too few rows of a given ``kind``.
        """
        kind_cols = [] if kind is None else [kind]
        forward, reverse = (asc, desc) if direction > 0 else (desc, asc)
        order_by = [*self._order, *self._ties]
        boundary_window = Window.partitionBy(
            _CHUNK_COLUMN, *self._keys, *kind_cols
        ).orderBy(*map(reverse, order_by))
        boundary_df = _limit_per_partition(
            self._rows.where(self._cuts.is_hot), boundary_window, num_rows
        )

        position = col(_CHUNK_COLUMN) * direction
        kind_window = Window.partitionBy(*self._keys, *kind_cols).orderBy(
            *map(forward, order_by)
        )
        superseded_at = lead(position, num_rows).over(kind_window)
        last_position = coalesce(
            superseded_at, F.max(position).over(Window.partitionBy(*self._keys))
        )
        target_chunks = sequence(
            col(_CHUNK_COLUMN) + direction, col("_reach") * direction
        )
        return (
            boundary_df.withColumn("_reach", last_position)
            .where(col("_reach") > position)
            .withColumns(
                {_CHUNK_COLUMN: explode(target_chunks), _OVERLAP_COLUMN: lit(True)}
            )
            .drop("_reach")
        )

    def _running_within_pieces(
        self, df: DataFrame, sums: RunningSums, maxima: RunningMaxima
    ) -> DataFrame:
        order_by = self._order
        if any(spec.span for spec in sums.values()):
            df, order_by = df.withColumn("_clock", epoch_micros(col(*order_by))), [
                "_clock"
            ]

        def cumulative_window(offset: timedelta = timedelta(0)) -> WindowSpec:
            window = self._partition().orderBy(*order_by)
            return window.rangeBetween(
                Window.unboundedPreceding, -(offset // MICROSECOND)
            )

        columns = {
            name: F.max(value).over(cumulative_window())
            for name, value in maxima.items()
        }
        for name, spec in sums.items():
            columns[name] = zeroifnull(F.sum(spec.value).over(cumulative_window()))
            if spec.span:
                columns[name] -= zeroifnull(
                    F.sum(spec.taken_out).over(cumulative_window(spec.span))
                )
        return df.withColumns(columns)

    def _running_across_pieces(
        self, sums: RunningSums, maxima: RunningMaxima
    ) -> DataFrame:
        """Compute running aggregates per chunk, then add the carry-over from preceding chunks."""
        df = self._with_exits({spec.span for spec in sums.values() if spec.span})
        is_original, local_sums, chunk_aggs = isnull(_EXPIRY_COLUMN), {}, {}
        for name, spec in sums.items():
            added = when(is_original, spec.value)
            is_expiry = (
                col(_EXPIRY_COLUMN) == interval(spec.span) if spec.span else lit(False)
            )
            local_sums[name] = RunningSum(
                added, spec.span, when(is_original | is_expiry, spec.taken_out)
            )
            chunk_aggs[name] = F.sum(when(is_expiry, -spec.taken_out).otherwise(added))
        local_maxima = {
            name: when(is_original, value) for name, value in maxima.items()
        }
        chunk_aggs |= {name: F.max(value) for name, value in local_maxima.items()}

        # A row that expires within its own chunk does not need its expiry copy.
        window_input_df = df.where(is_original | col(_OVERLAP_COLUMN))
        result_df = self._running_within_pieces(
            window_input_df, local_sums, local_maxima
        ).where(is_original)
        hot_chunks = df.where(self._cuts.is_hot).groupBy(*self._keys, _CHUNK_COLUMN)
        chunk_totals_df = hot_chunks.agg(
            *(agg.alias(name) for name, agg in chunk_aggs.items())
        )
        return self._carry_in(result_df, chunk_totals_df, sums, maxima)

    def _running_by_moment(self, sums: RunningSums, maxima: RunningMaxima) -> DataFrame:
        """Pre-aggregate ties, which may span chunks, then join their running totals back."""
        df = materialize(self._rows, "timeline")
        group_cols = [*self._keys, *self._order]
        aggregated_df = df.groupBy(*group_cols).agg(
            *(F.sum(spec.value).alias(f"_{name}_in") for name, spec in sums.items()),
            *(
                F.sum(spec.taken_out).alias(f"_{name}_out")
                for name, spec in sums.items()
            ),
            *(F.max(value).alias(f"_{name}") for name, value in maxima.items()),
        )
        aggregated_sums = {
            name: RunningSum(col(f"_{name}_in"), spec.span, leaving=col(f"_{name}_out"))
            for name, spec in sums.items()
        }
        timeline = Timeline.of(
            materialize(aggregated_df, "timeline"), self._keys, self._order
        )
        running = timeline.with_running(
            aggregated_sums, {name: col(f"_{name}") for name in maxima}
        )
        totals_df = running.rows.select(
            struct(*group_cols).alias("_moment"), *sums, *maxima
        )
        df = df.withColumn("_moment", struct(*group_cols))
        return salted_join(df, totals_df, ["_moment"])

    def _with_exits(self, spans: set[timedelta]) -> DataFrame:
        """For each span, add a copy of every hot-key row to the chunk where that row expires."""
        no_expiry = expr("CAST(NULL AS INTERVAL SECOND)")
        if not spans:
            return self._rows.withColumns(
                {_EXPIRY_COLUMN: no_expiry, _OVERLAP_COLUMN: lit(False)}
            )
        (time_col,) = self._order
        hot_key_offsets = array(no_expiry, *map(interval, sorted(spans)))
        offsets = when(self._cuts.is_hot, hot_key_offsets).otherwise(array(no_expiry))
        df = self._rows.withColumns(
            {_EXPIRY_COLUMN: explode(offsets), "_home": col(_CHUNK_COLUMN)}
        )
        effective_time = coalesce(col(time_col) + col(_EXPIRY_COLUMN), time_col).alias(
            time_col
        )
        df = self._cuts.locate(df, struct(*self._keys, effective_time), _CHUNK_COLUMN)
        return df.withColumn(_OVERLAP_COLUMN, col(_CHUNK_COLUMN) != col("_home"))

    def _carry_in(
        self,
        df: DataFrame,
        chunk_totals_df: DataFrame,
        sums: RunningSums,
        maxima: RunningMaxima,
    ) -> DataFrame:
        # One row per chunk. The condition only avoids an unpartitioned window when there are no keys.
        chunk_window = Window.partitionBy(*self._keys, col(_CHUNK_COLUMN) >= 0).orderBy(
            _CHUNK_COLUMN
        )
        preceding_window = chunk_window.rowsBetween(Window.unboundedPreceding, -1)
        carry_over = struct(
            *self._keys,
            _CHUNK_COLUMN,
            *(F.sum(name).over(preceding_window).alias(name) for name in sums),
            *(F.max(name).over(preceding_window).alias(name) for name in maxima),
        )
        # Safe to broadcast: at most two rows per split point, and at most skew.MAX_CHUNKS of those.
        lookup_df = broadcast(chunk_totals_df.select(carry_over.alias("_earlier")))
        prior = col("_earlier")
        join_condition = all_of(
            prior[name].eqNullSafe(col(name)) for name in [*self._keys, _CHUNK_COLUMN]
        )
        return df.join(lookup_df, join_condition, "left").withColumns(
            {name: col(name) + zeroifnull(prior[name]) for name in sums}
            | {name: greatest(name, prior[name]) for name in maxima}
        )


def _limit_per_partition(df: DataFrame, window: WindowSpec, limit: int) -> DataFrame:
    """Keep the first ``limit`` rows per window partition. Spark also limits before the shuffle."""
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.where(col("_rank") <= limit).drop("_rank")
