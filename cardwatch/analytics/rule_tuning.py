"""Fraud rule evaluation: hit volumes, precision and recall, and threshold sweeps."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    explode,
    explode_outer,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from cardwatch.functions.logic import any_of
from cardwatch.functions.times import MINUTE, day_array, elapsed
from cardwatch.operators import rules
from cardwatch.operators.rules import AMOUNT_PROBING, CITY_HOP, RuleSettings
from cardwatch.schemas import INT, schema_of
from cardwatch.sources.tables import literal_table


def get_fraud_labels(verdicts: DataFrame) -> DataFrame:
    """Return each transaction's ``label`` from its latest decided case: 1 fraud, 0 genuine."""
    decided = verdicts.where(col("is_fraud").isin(0, 1) & isnotnull("trans_id"))
    return decided.groupBy("trans_id").agg(max_by("is_fraud", "case_id").alias("label"))


def compute_daily_funnel(
    rule_lookup: DataFrame,
    days: Sequence[date],
    hits_per_client: DataFrame,
    reported: DataFrame,
) -> DataFrame:
    """Compute the funnel from raw ``hits`` to ``clients`` to ``reported`` per day and rule."""
    keys = ["extract_date", "rule_id"]
    grid = rule_lookup.select(
        explode(day_array(days)).alias("extract_date"),
        col("id").alias("rule_id"),
        "event_type",
    )
    hit_counts = hits_per_client.groupBy(*keys).agg(
        F.sum("hits").alias("hits"), F.count("client").alias("clients")
    )
    reported_counts = reported.groupBy(*keys).agg(F.count("*").alias("reported"))
    funnel = grid.join(hit_counts, keys, "left").join(reported_counts, keys, "left")
    return funnel.fillna(0, ["hits", "clients", "reported"])


def sweep_thresholds(
    feed: DataFrame,
    hop_minutes: Sequence[int] = (15, 30, 60, 120, 240),
    probing_minutes: Sequence[int] = (5, 10, 20, 40),
    probing_declines: Sequence[int] = (2, 3, 4),
) -> DataFrame:
    """Count hits and flagged clients for each threshold setting of the sequence rules.

    Each pattern is evaluated once at its loosest threshold, using a single shuffle of the feed.
    Only the resulting hits are then checked against the stricter thresholds.
    """

    def build_trial(
        rule_id: int, declines: int, start_cols: tuple[str, str], limits: Sequence[int]
    ) -> Column:
        client, start_time = map(col, start_cols)
        return struct(
            lit(rule_id).alias("rule_id"),
            lit(declines).alias("declines"),
            client.alias("client"),
            elapsed(start_time, col("date"), MINUTE).alias("minutes"),
            lit(list(limits)).alias("limits"),
        )

    hit_conditions = [rules.is_city_hop_hit(RuleSettings(hop_minutes=max(hop_minutes)))]
    trials = [
        build_trial(
            CITY_HOP, 0, ("last_success.client", "last_success.date"), hop_minutes
        )
    ]
    grid_rows = [(CITY_HOP, minutes, 0) for minutes in hop_minutes]
    for count in probing_declines:
        loosest = RuleSettings(
            probing_minutes=max(probing_minutes), probing_declines=count
        )
        first_decline_cols = f"client_{count}", f"date_{count}"
        hit_conditions.append(rules.is_probing_hit(loosest))
        trials.append(
            build_trial(AMOUNT_PROBING, count, first_decline_cols, probing_minutes)
        )
        grid_rows += [(AMOUNT_PROBING, minutes, count) for minutes in probing_minutes]

    grid = literal_table(
        feed.sparkSession,
        schema_of(rule_id=INT, max_minutes=INT, declines=INT),
        grid_rows,
    )
    hit_counts = (
        rules.with_predecessors(
            feed, RuleSettings(probing_declines=max(probing_declines))
        )
        .where(any_of(hit_conditions))
        .select(inline(array(*map(when, hit_conditions, trials))))
        .withColumn("max_minutes", explode_outer("limits"))
        .where(col("minutes") <= col("max_minutes"))
        .groupBy(*grid.columns)
        .agg(F.count("*").alias("hits"), count_distinct("client").alias("clients"))
    )
    return grid.join(hit_counts, grid.columns, "left").fillna(0, ["hits", "clients"])


def compute_precision_recall(
    hits: DataFrame, feed: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute each rule's precision and recall from decided cases for the feed's transactions."""
    labels = get_fraud_labels(verdicts)
    frauds = labels.where(col("label") == 1)
    known_frauds = frauds.join(feed.select("trans_id").distinct(), "trans_id")
    rule_counts = (
        hits.where(isnotnull("trans_id"))
        .select("rule_id", "trans_id")
        .distinct()
        .join(labels, "trans_id", "left")
        .groupBy("rule_id")
        .agg(
            F.count("*").alias("flagged"),
            F.count("label").alias("reviewed"),
            count_if(col("label") == 1).alias("confirmed"),
        )
    )
    all_rules = rules.build_rule_lookup(feed.sparkSession).select(
        col("id").alias("rule_id")
    )
    rates = {
        "precision_rate": try_divide("confirmed", "reviewed"),
        "recall_rate": try_divide(
            "confirmed", known_frauds.select(F.count("*")).scalar()
        ),
    }
    return all_rules.join(rule_counts, "rule_id", "left").fillna(0).withColumns(rates)
