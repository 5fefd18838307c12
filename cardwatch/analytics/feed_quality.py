"""Data quality checks on the source feed, for review before or alongside a load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_diff,
    date_sub,
    floor,
    get,
    greatest,
    hour,
    isnotnull,
    isnull,
    length,
    lit,
    log,
    map_from_arrays,
    max_by,
    posexplode,
    struct,
    when,
)

from cardwatch.functions.banking import DECLINE, OVERLAP_DAYS, SUCCESS
from cardwatch.functions.logic import any_of, true_condition_names, all_not_null
from cardwatch.functions.times import (
    day_array,
    day_of,
    next_extract_date,
    previous_extract,
)
from cardwatch.operators.latest import max_per_key, get_latest_variants, min_per_key
from cardwatch.schemas import ENTITIES, TEXT, TRANSACTION_SHEET, Entity
from cardwatch.sources.tables import union_all

MAX_TEXT_LENGTH = 128
# Pseudocount for values missing from an extract, which keeps the logarithm finite.
ZERO_COUNT_SMOOTHING = 0.5

_KEY_COLUMNS = [entity.fed_from[entity.id_column] for entity in ENTITIES]
_TEXT_COLUMNS = [
    name for name, dtype in TRANSACTION_SHEET.types().items() if dtype == TEXT
]
_VERSION_COLUMNS = ["date", "card", "oper_type", "amount", "oper_result", "terminal"]


def split_valid_invalid(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into valid rows and invalid rows with ``reasons``. No rows are dropped."""
    error_conditions = {
        "no_key": any_of(isnull(name) | (col(name) == "") for name in _KEY_COLUMNS),
        "no_date": isnull("date"),
        "no_amount": isnull("amount"),
        "unknown_result": isnull("oper_result")
        | ~col("oper_result").isin(SUCCESS, DECLINE),
        "too_long": greatest(*map(length, _TEXT_COLUMNS)) > MAX_TEXT_LENGTH,
    }
    checked = feed.withColumn("reasons", true_condition_names(error_conditions))
    is_valid = col("reasons") == ""
    return checked.where(is_valid).drop("reasons"), checked.where(~is_valid)


def profile_columns(feed: DataFrame) -> DataFrame:
    """Compute row, null and exact distinct counts and maximum text length per extract and column.

    All columns are profiled in one scan as (column, value) pairs, aggregated before the shuffle.
    """
    string_cols = [col(name).cast("string") for name in TRANSACTION_SHEET.columns]
    cells = feed.select(
        "extract_date", posexplode(array(*string_cols)).alias("place", "value")
    )
    profile = (
        cells.groupBy("extract_date", "place", "value")
        .count()
        .groupBy("extract_date", "place")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(isnull("value"), col("count")).otherwise(0)).alias("null_count"),
            count("value").alias("distinct_count"),
            F.max(length("value")).alias("max_length"),
        )
    )
    column_name = get(lit(TRANSACTION_SHEET.columns), "place")
    return profile.select(
        "extract_date",
        column_name.alias("column_name"),
        "row_count",
        "null_count",
        "distinct_count",
        when(column_name.isin(_TEXT_COLUMNS), col("max_length")).alias("max_length"),
    )


def find_latest_conflicts(
    feed: DataFrame, entities: Sequence[Entity] = ENTITIES
) -> DataFrame:
    """Find keys whose latest rows conflict, forcing a merge to choose among ``variants``."""

    def find_entity_conflicts(entity: Entity) -> DataFrame:
        variants = get_latest_variants(feed, entity)
        variant_counts = variants.groupBy(
            "extract_date", entity.id_column, "latest_dt"
        ).count()
        return variant_counts.where(col("count") > 1).select(
            "extract_date",
            lit(entity.name).alias("entity"),
            col(entity.id_column).alias("key_value"),
            "latest_dt",
            col("count").alias("variants"),
        )

    return union_all(map(find_entity_conflicts, entities))


def reconcile_extracts(feed: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compare each extract in ``days`` with the previous one over their overlapping period.

    A transaction is ``corrected`` if it differs between the two, ``withdrawn`` if it disappears
    before aging out, and ``backfilled`` if the previous extract should already have contained it.
    """
    keys = ["trans_id", "extract_date"]
    version = struct(*_VERSION_COLUMNS)
    versions = max_per_key(
        feed.where(all_not_null("trans_id", "date")), keys, _VERSION_COLUMNS
    )
    next_date = next_extract_date(days).alias("extract_date")
    compared = (
        versions.select(next_date, "trans_id", version.alias("old"))
        .join(versions.select(*keys, version.alias("new")), keys, "full")
        .withColumn("previous_extract", previous_extract(days))
        .where(isnotnull("previous_extract"))
    )
    still_covered = day_of("old.date") >= date_sub("extract_date", OVERLAP_DAYS)
    already_covered = day_of("new.date") <= col("previous_extract")
    is_corrected = col("old") != col("new")
    finding = (
        when(is_corrected, "corrected")
        .when(isnull("new") & still_covered, "withdrawn")
        .when(isnull("old") & already_covered, "backfilled")
    )
    change_conditions = {
        name: ~col(f"old.{name}").eqNullSafe(col(f"new.{name}"))
        for name in _VERSION_COLUMNS
    }
    return compared.select(
        "extract_date",
        "trans_id",
        finding.alias("finding"),
        when(is_corrected, true_condition_names(change_conditions)).alias(
            "changed_columns"
        ),
        col("old.amount").alias("old_amount"),
        col("new.amount").alias("new_amount"),
    ).where(isnotnull("finding"))


def compute_arrival_lags(feed: DataFrame, stored_transactions: DataFrame) -> DataFrame:
    """Count each extract's new transactions by arrival lag in days, with cumulative shares."""
    valid_rows = feed.where(all_not_null("trans_id", "date"))
    first_arrivals = min_per_key(valid_rows, ["trans_id"], ["extract_date", "date"])
    lags = (
        first_arrivals.join(stored_transactions, "trans_id", "left_anti")
        .groupBy(
            "extract_date", date_diff("extract_date", day_of("date")).alias("lag_days")
        )
        .agg(count("*").alias("transactions"))
    )
    window = Window.partitionBy("extract_date")
    running_total = F.sum("transactions").over(window.orderBy("lag_days"))
    return lags.withColumn(
        "cumulative_share", running_total / F.sum("transactions").over(window)
    )


def compute_drift(feed: DataFrame, days: Sequence[date]) -> DataFrame:
    """Measure distribution drift between consecutive extracts for each feature (``trait``).

    Uses the population stability index (PSI). By convention, under 0.1 is noise and over 0.25
    warrants investigation, e.g. for a missing region or amounts in a different unit.
    """
    features = {
        name: col(name)
        for name in ("oper_type", "oper_result", "terminal_type", "city")
    }
    features |= {"hour": hour("date"), "amount_digits": length(floor(F.abs("amount")))}
    string_cols = [value.cast("string").alias(name) for name, value in features.items()]
    keys = ["extract_date", "trait", "value"]
    cells = feed.select("extract_date", *string_cols).unpivot(
        keys[0], list(features), *keys[1:]
    )
    counts = cells.groupBy(*keys).count()
    row_counts = dict(feed.groupBy("extract_date").count().collect())
    sizes = map_from_arrays(
        day_array(days), lit([float(row_counts.get(d, 1)) for d in days])
    )

    def get_share(count_col: str, day: Column) -> Column:
        return coalesce(F.max(count_col), lit(ZERO_COUNT_SMOOTHING)) / sizes[day]

    baseline = counts.withColumns(
        {"extract_date": next_extract_date(days), "old": col("count")}
    )
    new = get_share("new", col("extract_date"))
    old = get_share("old", previous_extract(days))
    return (
        counts.withColumn("new", col("count"))
        .unionByName(baseline, allowMissingColumns=True)
        .where(isnotnull(previous_extract(days)))
        .groupBy(*keys)
        .agg(
            ((new - old) * log(new / old)).alias("part"),
            F.abs(new - old).alias("shift"),
        )
        .groupBy("extract_date", "trait")
        .agg(
            F.sum("part").alias("stability_index"),
            max_by("value", struct("shift", "value")).alias("most_shifted"),
        )
    )
