"""Context for fraud investigators: evidence and repeatedly flagged clients and locations."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
    median,
    row_number,
    struct,
    unix_date,
    when,
)

from cardwatch.functions.banking import coverage_start, is_decline, turnover
from cardwatch.functions.logic import all_not_null
from cardwatch.functions.times import day_of, interval, next_extract_date
from cardwatch.operators.latest import get_current_transactions
from cardwatch.operators.rules import (
    RULE_LABELS,
    DEFAULT_RULE_SETTINGS,
    RuleSettings,
    find_fraud_hits,
)
from cardwatch.operators.skew import salted_join
from cardwatch.sources.tables import materialize


def collect_evidence(feed: DataFrame, findings: DataFrame, limit: int = 5) -> DataFrame:
    """Return the client's last ``limit`` distinct operations up to each finding in its extract."""
    keys = ["extract_date", "client"]
    detail_cols = ["account", "amount", "oper_result", "city"]
    operation_cols = ["date", "trans_id", *detail_cols]
    operations = feed.where(all_not_null("client", "date")).select(
        *keys, *operation_cols
    )
    candidates = (
        salted_join(operations, findings.select(*keys, "rule_id", "event_dt"), keys)
        .where(col("date") <= col("event_dt"))
        .distinct()
    )
    recency_window = Window.partitionBy(*keys, "rule_id").orderBy(
        *map(desc, operation_cols)
    )
    ranked = candidates.withColumn("recency", row_number().over(recency_window))
    return ranked.where(col("recency") <= limit).select(
        *keys,
        "rule_id",
        "recency",
        "event_dt",
        col("date").alias("trans_date"),
        "trans_id",
        *detail_cols,
    )


def find_retracted_hits(
    feed: DataFrame,
    days: Sequence[date],
    settings: RuleSettings = DEFAULT_RULE_SETTINGS,
) -> DataFrame:
    """Find hits missing from the next extract even though it covers the whole pattern.

    The source corrected or withdrew the underlying rows, but the report is append-only.
    ``extract_date`` identifies the retracting extract. Hits are matched on rule and transaction ID;
    event time and client are only part of the join key when the ID is null.
    """
    columns = ["extract_date", "rule_id", "client", "event_dt", "trans_id"]
    fallback_key = when(isnull("trans_id"), struct("client", "event_dt"))
    hits = materialize(
        find_fraud_hits(feed, settings).select(*columns).distinct(), "hits"
    )
    hits = hits.withColumn("hit", struct("rule_id", "trans_id", fallback_key))
    earliest_start = col("event_dt") - interval(settings.longest_pattern)
    return (
        hits.withColumn("extract_date", next_extract_date(days))
        .where(earliest_start >= coverage_start(col("extract_date")))
        .join(hits, ["hit", "extract_date"], "left_anti")
        .select(*columns)
    )


def build_client_profiles(feed: DataFrame, hits: DataFrame) -> DataFrame:
    """Summarize each client's deduplicated transaction history and distinct events per rule."""
    transactions = get_current_transactions(
        feed, "account", "client", "amount", "oper_result", "city"
    )
    activity = (
        transactions.where(all_not_null("client"))
        .groupBy("client")
        .agg(
            F.count("*").alias("transactions"),
            count_if(is_decline()).alias("declines"),
            turnover("amount").alias("success_amount"),
            count_distinct("account").alias("accounts"),
            count_distinct("city").alias("cities"),
            F.max("date").alias("last_seen"),
        )
    )
    rule_aggs = {
        f"rule{rule}_events": count_if(col("rule_id") == rule) for rule in RULE_LABELS
    }
    event_counts = (
        hits.select("client", "rule_id", "event_dt")
        .distinct()
        .groupBy("client")
        .agg(*(count.alias(name) for name, count in rule_aggs.items()))
    )
    return activity.join(event_counts, "client", "left").fillna(0, list(rule_aggs))


def rank_terminals_by_risk(
    feed: DataFrame, hits: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each city's ``top_n`` terminals by flagged count; lower volume breaks ties."""
    flagged = hits.select("trans_id", lit(True).alias("is_flagged")).distinct()
    terminal_stats = (
        get_current_transactions(feed, "terminal", "city")
        .where(all_not_null("city", "terminal"))
        .join(flagged, "trans_id", "left")
        .groupBy("city", "terminal")
        .agg(F.count("*").alias("transactions"), F.count("is_flagged").alias("flagged"))
        .where(col("flagged") > 0)
    )
    city_window = Window.partitionBy("city").orderBy(
        desc("flagged"), "transactions", "terminal"
    )
    ranked = terminal_stats.withColumn("risk_rank", row_number().over(city_window))
    return ranked.where(col("risk_rank") <= top_n).select(
        "city",
        "risk_rank",
        "terminal",
        "transactions",
        "flagged",
        (col("flagged") / col("transactions")).alias("flagged_share"),
    )


def summarize_hop_routes(city_hops: DataFrame) -> DataFrame:
    """Aggregate city-hop hits by route, deduplicating hits that appear in several extracts.

    The exact median is safe on high-volume routes: it stores one count per distinct value, and the
    number of distinct values is bounded by the rule's threshold in minutes.
    """
    route_cols = ["from_city", "to_city"]
    grouped_hops = city_hops.groupBy(
        *route_cols, "account", "from_trans_id", "trans_id"
    )
    return (
        grouped_hops.agg(F.min("minutes").alias("minutes"))
        .groupBy(*route_cols)
        .agg(
            F.count("*").alias("hops"),
            count_distinct("account").alias("accounts"),
            F.min("minutes").alias("min_minutes"),
            median("minutes").alias("median_minutes"),
        )
    )


def compute_finding_streaks(report: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days with a reported event for the same passport.

    The gaps-and-islands step runs on one row per passport and day, regardless of event volume.
    """
    keys = ["passport", "day"]
    events = report.where(all_not_null("passport")).withColumn(
        "day", day_of("event_dt")
    )
    passport_window = Window.partitionBy("passport").orderBy("day")
    daily_counts = (
        events.groupBy(*keys)
        .agg(count_distinct("event_dt").alias("events"))
        .withColumn("streak", unix_date("day") - row_number().over(passport_window))
    )
    streak_window = Window.partitionBy("passport", "streak")
    metrics = {
        "first_day": F.min("day").over(streak_window),
        "last_day": F.max("day").over(streak_window),
        "streak_days": F.count("*").over(streak_window).cast("int"),
        "events": F.sum("events").over(streak_window),
    }
    streak_rows = daily_counts.withColumns(metrics).where(
        col("streak_days") >= min_days
    )
    event_types = events.select(*keys, "event_type").distinct()
    return (
        event_types.join(streak_rows, keys)
        .groupBy("passport", *metrics)
        .agg(count_distinct("event_type").alias("event_types"))
    )
