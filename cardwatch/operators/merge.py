"""Change data capture (CDC) and SCD Type 1 merges with soft deletes.

A key's source record is its latest timestamped row in the extract. Ties go to the greatest
attribute values, so loads are deterministic. Compared with the stored table, a key is

* ``new`` if it has a source record and is not stored: it is inserted;
* ``changed`` if it has a source record and the stored row differs or is soft-deleted: it is
  overwritten;
* ``missing`` if it is stored but absent from the extract: it is soft-deleted and its ``update_dt``
  is refreshed.

All other keys are unchanged, including those that only appear with null timestamps.

An extract is deduplicated to one record per key before the shuffle, which avoids skew, and is then
joined one-to-one with the table. A table bucketed on its key is not shuffled.

In intermediate results, ``mention`` is the source record, ``mention.offer`` holds its attributes
and ``held`` holds the stored attributes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, expr, inline, isnotnull, lit, struct

from cardwatch.functions.times import day_sql, due_at, time_sql
from cardwatch.schemas import Entity
from cardwatch.sources.tables import materialize, union_all

# Replay a backlog in weekly batches to keep the query plan small regardless of backlog length.
DAYS_PER_PASS = 7

_IS_CHANGE = "change_type IS NOT NULL"
_IS_STORED = "deleted_flg IS NOT NULL"
_NEXT_ATTRIBUTES = "if(change_type <> 'missing', mention.offer, held)"


@dataclass(frozen=True)
class MergePolicy:
    """Options that control change detection.

    Attributes:
        null_safe: Treat a transition to or from null as a change. By default an attribute differs
            only if both values are non-null.
        delete_missing: Treat each extract as a full snapshot and soft-delete absent keys. Disable
            this for incremental feeds.
    """

    null_safe: bool = False
    delete_missing: bool = True


SNAPSHOT = MergePolicy()
INCREMENTAL = MergePolicy(delete_missing=False)


def merge(
    stored: DataFrame,
    extract: DataFrame,
    entity: Entity,
    run_time: datetime,
    policy: MergePolicy = SNAPSHOT,
) -> DataFrame:
    """Merge one extract into ``stored`` and return the full resulting table."""
    compared = _compare_with_stored(stored, extract, entity, policy).where(
        f"{_IS_STORED} OR {_IS_CHANGE}"
    )
    return _unpack_attributes(
        compared.selectExpr(*_next_state_exprs(entity, run_time)), entity
    )


def merge_delta(
    stored: DataFrame,
    extract: DataFrame,
    entity: Entity,
    run_time: datetime,
    policy: MergePolicy = INCREMENTAL,
) -> DataFrame:
    """Return only the rows that ``merge`` would insert or update."""
    how = "full" if policy.delete_missing else "left"
    changes = _compare_with_stored(stored, extract, entity, policy, how).where(
        _IS_CHANGE
    )
    return _unpack_attributes(
        changes.selectExpr(*_next_state_exprs(entity, run_time)), entity
    )


def capture_changes(
    stored: DataFrame,
    extract: DataFrame,
    entity: Entity,
    policy: MergePolicy = SNAPSHOT,
) -> DataFrame:
    """Return the new, changed and missing keys for one extract.

    Each row has the source attributes and the stored ``create_dt`` and ``deleted_flg``.
    """
    return _select_change_columns(
        _compare_with_stored(stored, extract, entity, policy).where(_IS_CHANGE), entity
    )


def capture_backlog_changes(
    stored: DataFrame,
    feed: DataFrame,
    entity: Entity,
    days: Sequence[date],
    policy: MergePolicy = SNAPSHOT,
) -> DataFrame:
    """Capture changes for each of ``days`` against the table with the earlier days merged in."""
    select_sql = "change_type, mention, create_dt, deleted_flg"
    changes = _replay_merges(stored, feed, entity, days, policy, _IS_CHANGE, select_sql)
    return _select_change_columns(changes, entity, "extract_date")


def capture_overwritten_values(
    stored: DataFrame,
    feed: DataFrame,
    entity: Entity,
    days: Sequence[date],
    policy: MergePolicy = SNAPSHOT,
) -> DataFrame:
    """Return an audit trail of SCD Type 1 overwrites, with old and new values as strings."""
    select_sql = "held, mention.offer AS offer"
    changed = _replay_merges(
        stored, feed, entity, days, policy, "change_type = 'changed'", select_sql
    )
    column_diffs = (
        struct(
            lit(name).alias("column_name"),
            col("held")[name].cast("string").alias("old_value"),
            col("offer")[name].cast("string").alias("new_value"),
        )
        for name in entity.attributes
    )
    audit_df = changed.select(
        "extract_date", entity.id_column, inline(array(*column_diffs))
    )
    return audit_df.where("old_value IS DISTINCT FROM new_value")


def get_states_per_extract(
    stored: DataFrame,
    feed: DataFrame,
    entity: Entity,
    days: Sequence[date],
    policy: MergePolicy = SNAPSHOT,
) -> DataFrame:
    """Return the post-merge attributes of each key in each extract."""
    is_known = f"mention IS NOT NULL AND ({_IS_STORED} OR {_IS_CHANGE})"
    states = _replay_merges(
        stored, feed, entity, days, policy, is_known, f"{_NEXT_ATTRIBUTES} AS held"
    )
    return states.select("extract_date", entity.id_column, "held.*")


def _source_record_sql(entity: Entity) -> str:
    """Build SQL that packs a row into a (``time``, ``offer``) struct.

    The maximum struct per key is its source record, applied only if ``time`` is not null.
    """
    _, *attributes = (
        f"`{source}` AS `{name}`" for name, source in entity.fed_from.items()
    )
    return f"struct(`{entity.event_time}` AS `time`, struct({', '.join(attributes)}) AS offer)"


def _get_latest_source_records(extract: DataFrame, entity: Entity) -> DataFrame:
    """Return each key in one extract with its latest record as ``mention``.

    Ranking plain columns is cheaper than taking the maximum of structs, which builds and copies
    one for every row. Either way, each task shuffles only its own top row per key.
    """
    key, *attributes = entity.fed_from.values()
    order_by = (
        desc(f"`{name}`") for name in dict.fromkeys([entity.event_time, *attributes])
    )
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    latest = (
        extract.where(isnotnull(key))
        .withColumn("_place", row_number)
        .where("_place = 1")
    )
    return latest.selectExpr(
        f"`{key}` AS `{entity.id_column}`", f"{_source_record_sql(entity)} AS mention"
    )


def _pivot_extracts(feed: DataFrame, entity: Entity, **filters: str) -> DataFrame:
    """Pivot the feed to one row per key, with a source record column for each extract.

    ``filters`` maps each output column name to the SQL predicate that selects its extract.
    """
    key = entity.fed_from[entity.id_column]
    record = _source_record_sql(entity)
    aggs = (
        expr(f"max(if({cond}, {record}, NULL)) {name}")
        for name, cond in filters.items()
    )
    return (
        feed.where(isnotnull(key)).groupBy(col(key).alias(entity.id_column)).agg(*aggs)
    )


def _join_stored(
    source_df: DataFrame, stored: DataFrame, entity: Entity, how: str
) -> DataFrame:
    """Join each key to its stored row, packing the stored attributes into the ``held`` struct."""
    joined = source_df.join(stored, entity.id_column, how)
    return joined.withColumn("held", struct(*entity.attributes))


def _change_type(entity: Entity, policy: MergePolicy) -> Column:
    operator = "IS DISTINCT FROM" if policy.null_safe else "<>"
    differences = (
        f"held.`{name}` {operator} mention.offer.`{name}`" for name in entity.attributes
    )
    return expr(f"""CASE
        WHEN mention IS NULL AND {_IS_STORED} AND {policy.delete_missing} THEN 'missing'
        WHEN mention.`time` IS NULL THEN NULL
        WHEN NOT {_IS_STORED} THEN 'new'
        WHEN deleted_flg <> 0 OR {" OR ".join(differences)} THEN 'changed'
    END""")


def _compare_with_stored(
    stored: DataFrame,
    extract: DataFrame,
    entity: Entity,
    policy: MergePolicy,
    how: str = "full",
) -> DataFrame:
    joined = _join_stored(
        _get_latest_source_records(extract, entity), stored, entity, how
    )
    return joined.withColumn("change_type", _change_type(entity, policy))


def _next_state_exprs(entity: Entity, run_time: datetime) -> list[str]:
    run_time_sql = time_sql(run_time)
    return [
        f"`{entity.id_column}`",
        f"{_NEXT_ATTRIBUTES} AS held",
        f"if(change_type = 'new', {run_time_sql}, create_dt) AS create_dt",
        f"if(change_type <> 'new', {run_time_sql}, update_dt) AS update_dt",
        "coalesce(int(change_type = 'missing'), deleted_flg) AS deleted_flg",
    ]


def _unpack_attributes(df: DataFrame, entity: Entity) -> DataFrame:
    return df.select(
        entity.id_column, "held.*", "create_dt", "update_dt", "deleted_flg"
    )


def _select_change_columns(
    changes: DataFrame, entity: Entity, *group_cols: str
) -> DataFrame:
    return changes.select(
        *group_cols,
        entity.id_column,
        "change_type",
        "mention.offer.*",
        "create_dt",
        "deleted_flg",
    )


def _replay_merges(
    stored: DataFrame,
    feed: DataFrame,
    entity: Entity,
    days: Sequence[date],
    policy: MergePolicy,
    filter_sql: str,
    select_sql: str,
) -> DataFrame:
    """Replay daily merges in order, returning ``select_sql`` for rows that match ``filter_sql``.

    Keys are independent, so several days of source records are pivoted into one row per key and
    applied sequentially. The table is therefore joined once per batch rather than once per day.
    """
    if not days:
        return _replay_merges(
            stored, feed, entity, [date.min], policy, filter_sql, select_sql
        ).limit(0)
    change_type = _change_type(entity, policy)
    results = []
    for start in range(0, len(days), DAYS_PER_PASS):
        day_cols = {
            f"_day{n}": day for n, day in enumerate(days[start : start + DAYS_PER_PASS])
        }
        filters = {
            name: f"extract_date = {day_sql(day)}" for name, day in day_cols.items()
        }
        batch = feed.where(" OR ".join(filters.values()))
        df = _join_stored(
            _pivot_extracts(batch, entity, **filters), stored, entity, "full"
        )
        # Each day's column holds its source record before that day is merged, and its result after.
        for name, day in day_cols.items():
            result = f"struct({day_sql(day)} AS extract_date, `{entity.id_column}`, {select_sql})"
            projection = [
                *_next_state_exprs(entity, due_at(day)),
                *(other for other in day_cols if other != name),
                f"if({filter_sql}, {result}, NULL) AS {name}",
            ]
            df = df.withColumnRenamed(name, "mention").withColumn(
                "change_type", change_type
            )
            # Codegen would fuse plain projections into a method too large for the JVM to compile.
            df = df.selectExpr(f"inline(array(struct({', '.join(projection)})))")
        if start + DAYS_PER_PASS < len(days):
            df = materialize(df, "replay")
            stored = _unpack_attributes(df.where(_IS_STORED), entity)
        results.append(
            df.select(inline(array(*day_cols))).where("extract_date IS NOT NULL")
        )
    return union_all(results)
