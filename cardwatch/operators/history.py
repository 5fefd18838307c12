"""SCD Type 2 history, which preserves the entity versions that overwriting would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lag, lead, lit, struct

from cardwatch.functions.logic import all_not_null
from cardwatch.operators.latest import max_per_key
from cardwatch.operators.timeline import RunningSum, Timeline
from cardwatch.schemas import Entity


def build_version_history(feed: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per key and period of unchanged attributes, numbered by ``version_no``.

    Timestamp ties go to the latest extract. A version is valid from ``version_from`` until
    ``version_to`` (exclusive), which is null for the current version.
    """
    key = entity.id_column
    attributes = struct(*entity.attributes)
    records = feed.select("extract_date", entity.event_time, *entity.fed_from.values())
    records = records.toDF("extract_date", "version_from", *entity.fed_from)
    records = records.where(all_not_null(key, "version_from"))
    deduplicated = max_per_key(
        records, [key, "version_from"], ["extract_date", *entity.attributes]
    )
    versions = (
        Timeline.of(deduplicated, [key], ["version_from"], derived_from=records)
        .with_neighbours(lambda w: {"_before": lag(attributes).over(w)}, behind=1)
        .where(~attributes.eqNullSafe(col("_before")))
        .with_neighbours(
            lambda w: {"version_to": lead("version_from").over(w)}, ahead=1
        )
        .with_running({"version_no": RunningSum(lit(1))})
    )
    return versions.rows.select(
        key,
        col("version_no").cast("int"),
        *entity.attributes,
        "version_from",
        "version_to",
    )
