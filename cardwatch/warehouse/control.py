"""Control totals that reconcile an extract's row counts and amounts with the warehouse.

========== ================================================================================
sent       All extract rows, including duplicates.
unusable   Rows with a null transaction ID or timestamp.
superseded Usable rows dropped when deduplicating by transaction ID.
ignored    Deduplicated rows not in the table, e.g. if the only change was to or from null.
carried    Active stored rows that do not match a deduplicated extract row.
stored     All active stored rows: sent - unusable - superseded - ignored + carried.
========== ================================================================================
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when, zeroifnull
from pyspark.sql.types import DecimalType

from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_literal
from cardwatch.schemas import DATE, LONG, TEXT, TRANSACTIONS, Table, schema_of
from cardwatch.warehouse.store import Batch

TOTAL = DecimalType(28, 2)
CONTROL_TOTALS = Table(
    "control_totals",
    schema_of(extract_date=DATE, item=TEXT, row_count=LONG, total_amount=TOTAL),
)

_SIGNS = {
    "sent": 1,
    "unusable": -1,
    "superseded": -1,
    "ignored": -1,
    "carried": 1,
    "stored": -1,
}


class UnbalancedLoad(RuntimeError):
    """Raised to abort a load whose control totals do not balance."""


def record_control_totals(batch: Batch, day: date, extract: DataFrame) -> None:
    """Append control totals for an extract the batch has merged. Raise if they do not balance."""
    totals = control_totals(extract, batch.read(TRANSACTIONS))
    batch.add(CONTROL_TOTALS, totals.withColumn("extract_date", day_literal(day)))
    items = batch.added(CONTROL_TOTALS).collect()
    for measure in ("row_count", "total_amount"):
        if difference := sum(_SIGNS[row.item] * row[measure] for row in items):
            raise UnbalancedLoad(
                f"{day} was not loaded: its {measure} is off by {difference}"
            )


def control_totals(extract: DataFrame, merged: DataFrame) -> DataFrame:
    """Compute ``row_count`` and ``total_amount`` per ``item`` from the extract and merged table."""
    source = extract.select(*TRANSACTIONS.fed_from.values()).toDF(
        *TRANSACTIONS.fed_from
    )
    is_usable = all_not_null("trans_id", "trans_date")
    version = struct(*TRANSACTIONS.attributes)
    row_totals = _aggregate_control_totals(
        source,
        sent=_control_total_columns(lit(True), "amt"),
        unusable=_control_total_columns(~is_usable, "amt"),
    )

    agg_exprs = F.count("*").alias("rows"), F.sum("amt").alias("amt")
    deduplicated = (
        source.where(is_usable)
        .groupBy("trans_id")
        .agg(F.max(version).alias("offer"), *agg_exprs)
    )
    active = merged.where(col("deleted_flg") == 0).select(
        "trans_id", version.alias("held")
    )
    is_mismatch = ~col("offer").eqNullSafe(col("held"))
    key_totals = _aggregate_control_totals(
        deduplicated.join(active, "trans_id", "full"),
        superseded=(col("rows") - 1, col("amt") - zeroifnull("offer.amt")),
        ignored=_control_total_columns(
            all_not_null("offer") & is_mismatch, "offer.amt"
        ),
        carried=_control_total_columns(all_not_null("held") & is_mismatch, "held.amt"),
        stored=_control_total_columns(all_not_null("held"), "held.amt"),
    )
    return row_totals.union(key_totals)


def _control_total_columns(condition: Column, amount: str) -> tuple[Column, Column]:
    return when(condition, 1), when(condition, col(amount))


def _aggregate_control_totals(
    rows: DataFrame, **items: tuple[Column, Column]
) -> DataFrame:
    totals = (
        struct(
            lit(item).alias("item"),
            zeroifnull(F.sum(count)).alias("row_count"),
            zeroifnull(F.sum(amount)).cast(TOTAL).alias("total_amount"),
        )
        for item, (count, amount) in items.items()
    )
    return rows.agg(array(*totals).alias("totals")).select(inline("totals"))
