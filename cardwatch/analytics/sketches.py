"""Approximate aggregations using fixed-size, mergeable sketches, so only sketches are shuffled."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    when,
    xxhash64,
)

from cardwatch.functions.banking import is_success
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_of
from cardwatch.operators.skew import salted_join
from cardwatch.schemas import MONEY

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_LOG_REGISTERS = 14
# A KLL sketch of this size has a rank error below 0.1% with 99% confidence.
KLL_SIZE = 4096
# Tracking this many items bounds the frequent-items sketch error at 0.025% of the row count.
TRACKED_ITEMS = 10_000
# Pre-merge feed-wide sketches in this many groups to avoid merging them all in one task.
MERGE_GROUPS = 256

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def card_sketches(feed: DataFrame) -> DataFrame:
    """Build one HyperLogLog ``sketch`` of card numbers per city and day."""
    valid = feed.where(all_not_null("city", "card", "date"))
    # Hash first: the sketch ignores empty strings, which count as card numbers here.
    sketch = hll_sketch_agg(xxhash64("card"), HLL_LOG_REGISTERS)
    return valid.groupBy("city", day_of("date").alias("trans_day")).agg(
        sketch.alias("sketch")
    )


def active_cards(sketches: DataFrame, window_days: int = 3) -> DataFrame:
    """Estimate distinct cards per city, daily and over the trailing window, from sketches alone."""
    exploded = sketches.withColumn("age", explode(lit(list(range(window_days)))))
    same_day_sketch = when(col("age") == 0, col("sketch"))
    return (
        exploded.groupBy("city", date_add("trans_day", "age").alias("trans_day"))
        .agg(
            F.max(hll_sketch_estimate(same_day_sketch)).alias("cards_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias(f"cards_{window_days}d"),
        )
        .where(isnotnull("cards_day"))
    )


def estimate_amount_quantiles(
    transactions: DataFrame,
    terminals: DataFrame,
    quantiles: Mapping[str, float] = QUANTILES,
) -> DataFrame:
    """Estimate quantiles of successful transaction amounts per city and operation type.

    Amounts are sketched as integer cents, not floats, so each estimate is an observed amount.
    """
    cities = terminals.select(col("terminal_id").alias("terminal"), "terminal_city")
    cents = (col("amt") * 100).cast("long")
    columns = ["terminal", "oper_type", "amt"]
    successes = transactions.where(is_success() & all_not_null(*columns)).select(
        *columns
    )
    sketches = (
        salted_join(
            successes, cities.where(all_not_null("terminal_city")), ["terminal"]
        )
        .groupBy("terminal_city", "oper_type")
        .agg(
            count("*").alias("transactions"),
            kll_sketch_agg_bigint(cents, KLL_SIZE).alias("sketch"),
        )
    )
    estimates = {
        name: kll_sketch_get_quantile_bigint("sketch", lit(rank)).cast("decimal(20,0)")
        / 100
        for name, rank in quantiles.items()
    }
    quantile_cols = (
        estimate.cast(MONEY).alias(name) for name, estimate in estimates.items()
    )
    return sketches.select("terminal_city", "oper_type", "transactions", *quantile_cols)


def find_heavy_hitters(
    feed: DataFrame,
    columns: Sequence[str] = ("account", "card", "client", "terminal"),
    min_share: float = 0.005,
) -> DataFrame:
    """Find values occurring in at least ``min_share`` of rows; may include some just below it."""
    cutoff = 0.9 * min_share
    cells = feed.select(*columns).unpivot([], list(columns), "key_column", "key_value")
    partial_sketches = cells.groupBy(
        "key_column", spark_partition_id() % MERGE_GROUPS
    ).agg(
        count("*").alias("rows"),
        expr(f"approx_top_k_accumulate(key_value, {TRACKED_ITEMS})").alias("sketch"),
    )
    merged_sketches = partial_sketches.groupBy("key_column").agg(
        F.sum("rows").alias("rows"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_ITEMS})").alias("sketch"),
    )
    # At most 1 / cutoff values can reach the cutoff, so the top-k limit drops none of them.
    top_k = expr(f"approx_top_k_estimate(sketch, {int(2 / cutoff)})")
    return (
        merged_sketches.select(
            "key_column", "rows", inline(top_k).alias("key_value", "est_rows")
        )
        .where(all_not_null("key_value") & (col("est_rows") >= col("rows") * cutoff))
        .drop("rows")
    )
