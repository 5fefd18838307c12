"""Archive soft-deleted warehouse rows that are no longer needed."""

from __future__ import annotations

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cardwatch.functions.times import day_literal, day_of
from cardwatch.schemas import (
    ACCOUNTS,
    CARDS,
    CLIENTS,
    ENTITIES,
    FOREIGN_KEYS,
    TERMINALS,
    TRANSACTIONS,
    Entity,
    Table,
)
from cardwatch.session import run_in_parallel
from cardwatch.warehouse.store import Store

RETENTION_DAYS = 7


def archive_table(entity: Entity) -> Table:
    """Return an entity's archive table, keyed by ID and ``create_dt``.

    An ID that is recreated and archived again gets a separate row each time.
    """
    return Table(entity.name, entity.schema, (entity.id_column, "create_dt"))


def archive_aged_rows(
    spark: SparkSession,
    warehouse_root: str,
    archive_root: str,
    today: date,
    retention_days: int = RETENTION_DAYS,
) -> None:
    """Move soft-deleted rows, unchanged, from a warehouse to an archive store.

    A transaction is archived once its date is more than ``retention_days`` before ``today``. To
    preserve referential integrity, a terminal, card, account or client is archived only if no
    retained row references it. The archive is keyed and committed first, so an interrupted or
    repeated run neither loses nor duplicates rows.
    """
    warehouse = Store(spark, warehouse_root)
    archive = Store(spark, archive_root)
    is_deleted = col("deleted_flg") != 0
    is_expired = day_of("trans_date") < day_literal(
        today - timedelta(days=retention_days)
    )

    with archive.next_batch("archival") as archive_batch:

        def exclude_archived(entity: Entity, df: DataFrame) -> DataFrame:
            if entity is TRANSACTIONS:
                return df.where(~(is_deleted & is_expired).eqNullSafe(True))
            return df.join(archive_batch.added(entity), entity.id_column, "left_anti")

        archive_batch.add(
            TRANSACTIONS, warehouse.read(TRANSACTIONS).where(is_deleted & is_expired)
        )
        for entity in (TERMINALS, CARDS, ACCOUNTS, CLIENTS):
            to_archive = warehouse.read(entity).where(is_deleted)
            for child, column, parent in FOREIGN_KEYS:
                if parent is entity:
                    referenced_ids = (
                        exclude_archived(child, warehouse.read(child))
                        .select(column)
                        .distinct()
                    )
                    to_archive = to_archive.join(
                        referenced_ids.toDF(entity.id_column),
                        entity.id_column,
                        "left_anti",
                    )
            archive_batch.add(entity, to_archive)

    with warehouse.next_batch("archival") as batch:
        run_in_parallel(
            spark,
            (partial(batch.rewrite, e, partial(exclude_archived, e)) for e in ENTITIES),
        )
