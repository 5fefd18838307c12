"""Row count metrics and checks for each daily load, computed from the stored tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, lag, when, zeroifnull

from cardwatch.schemas import (
    BLACKLIST,
    DATE,
    ENTITIES,
    INT,
    LONG,
    REPORT,
    TEXT,
    TIMESTAMP,
    Entity,
    Table,
    schema_of,
)
from cardwatch.sources.tables import literal_table, union_all
from cardwatch.warehouse.store import Batch, Snapshot

COUNTED_TABLES = (*ENTITIES, BLACKLIST, REPORT)


class ShrinkingWarehouse(RuntimeError):
    """Raised to abort a load that would leave too few active rows."""


@dataclass(frozen=True)
class ShrinkageGuard:
    """A ``LoadOptions.audit`` hook that rejects extracts that appear truncated.

    Missing rows are treated as deleted, so a partial file would silently delete valid data. The
    load is aborted if any entity's active row count drops by a fraction above ``max_share``.
    """

    max_share: float

    def __call__(self, batch: Batch) -> None:
        snapshots = (batch.before, batch)
        audit_df = union_all(
            _select_audit_columns(snapshot, entity)
            for snapshot in snapshots
            for entity in ENTITIES
        )
        is_new = col("step") == batch.entry.number
        active = audit_df.where(col("deleted_flg") == 0).groupBy("table_name")
        for name, old_count, new_count in sorted(
            active.agg(count_if(~is_new), count_if(is_new)).collect()
        ):
            if new_count < old_count * (1 - self.max_share):
                reason = f"live {name} would fall from {old_count} to {new_count}"
                raise ShrinkingWarehouse(
                    f"{batch.entry.label} was not loaded: {reason}"
                )


def compute_table_counts(
    warehouse: Snapshot,
    last: int | None = None,
    described_by: Sequence[str] = ("batch_date", "table_name"),
) -> DataFrame:
    """Return total, added, updated and deleted row counts per table after each load.

    ``last`` limits the result to that many recent loads. A row counts as updated if its
    ``update_dt`` equals the load's run time. ``described_by`` selects the leading columns from
    ``batch_date``, ``table_name``, ``run_ts``, ``supplement`` and ``pairs``; the last two are null
    unless the batch was written by ``load_landing``.
    """
    loads = [
        warehouse.log[0],
        *(entry for entry in warehouse.log if "day" in entry.notes),
    ]
    if last is not None:
        loads = loads[-last - 1 :]
    versions = [(entry, table) for entry in loads for table in COUNTED_TABLES]
    note_keys = ("day", "run_time", "supplement", "pairs")
    note_types = {
        "batch_date": DATE,
        "run_ts": TIMESTAMP,
        "supplement": TEXT,
        "pairs": TEXT,
    }
    versions_df = literal_table(
        warehouse.spark,
        schema_of(step=INT, table_name=TEXT, **note_types),
        [
            (entry.number, table.name, *map(entry.notes.get, note_keys))
            for entry, table in versions
        ],
    ).withColumns(
        {"supplement": col("supplement") == "true", "pairs": col("pairs").cast(LONG)}
    )
    audit_df = union_all(
        _select_audit_columns(warehouse.as_of(load.label), table)
        for load, table in versions
    )
    group_counts = audit_df.groupBy(
        "step", "table_name", "update_dt", "deleted_flg"
    ).count()

    is_updated = col("update_dt") == col("run_ts")
    measures = {
        "row_count": col("count"),
        "updated_rows": when(is_updated, col("count")),
        "deleted_rows": when(col("deleted_flg") != 0, col("count")),
    }
    counts = (
        versions_df.join(group_counts, ["step", "table_name"], "left")
        .groupBy(*versions_df.columns)
        .agg(
            *(zeroifnull(F.sum(value)).alias(name) for name, value in measures.items())
        )
    )
    previous_count = lag("row_count").over(
        Window.partitionBy("table_name").orderBy("step")
    )
    metrics = counts.withColumn("added_rows", col("row_count") - previous_count)
    return metrics.where(isnotnull("added_rows")).select(
        *described_by, "row_count", "added_rows", "updated_rows", "deleted_rows"
    )


def _select_audit_columns(snapshot: Snapshot, table: Table) -> DataFrame:
    df = snapshot.read(table)
    key_exprs = [f"{snapshot.log[-1].number} AS step", f"'{table.name}' AS table_name"]
    if isinstance(table, Entity):
        return df.selectExpr(*key_exprs, "update_dt", "deleted_flg")
    return df.selectExpr(
        *key_exprs, "CAST(NULL AS TIMESTAMP_NTZ) AS update_dt", "0 AS deleted_flg"
    )
