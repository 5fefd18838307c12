"""Jobs that run the fraud rules on every extract and turn their hits into report rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from cardwatch.analytics.rule_tuning import compute_daily_funnel
from cardwatch.operators import report, rules
from cardwatch.operators.blacklist import get_blocked_passports
from cardwatch.schemas import (
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_FEED,
    CLIENTS,
    REPORT,
    TRACED_REPORT,
)
from cardwatch.sources.tables import (
    collect_distinct_days,
    materialize,
    read_table,
    read_tables,
    new_scratch_path,
    table_paths,
    write_table,
)
from cardwatch.warehouse.daily import append_report_backlog
from cardwatch.warehouse.store import Store


def rule_expired_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions made with an expired passport.

    One row per matching feed row, based on the expiry date in that row.
    """
    hits_df = rules.expired_passport(read_table(spark, data_dir, CARD_FEED))
    return _select_hit_columns(hits_df, "passport", "passport_valid_to")


def rule_blocked_passport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions with a passport known to be blocked as of their extract.

    One row per matching feed row, with the start date of the block.
    """
    blocked_df = get_blocked_passports(
        *read_tables(spark, data_dir, BLACKLIST, BLACKLIST_FEED)
    )
    return rules.blocked_passport(read_table(spark, data_dir, CARD_FEED), blocked_df)


def rule_expired_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful transactions on an account whose contract has expired.

    One row per matching feed row, based on the expiry date in that row.
    """
    hits_df = rules.expired_account(read_table(spark, data_dir, CARD_FEED))
    return _select_hit_columns(hits_df, "account", "account_valid_to")


def rule_city_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an account's consecutive successful transactions in different cities within an hour.

    Such impossible travel suggests a cloned card. One row per pair.
    """
    return rules.city_hop(read_table(spark, data_dir, CARD_FEED))


def rule_amount_probing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sequences of three declines then a success, at decreasing amounts, within 20 minutes.

    This pattern suggests someone probing an unknown balance. One row per sequence.
    """
    return rules.amount_probing(read_table(spark, data_dir, CARD_FEED))


def fraud_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hits of all four rules for every extract.

    Extracts overlap, so the same event usually appears in several of them.
    """
    return rules.find_fraud_hits(read_table(spark, data_dir, CARD_FEED))


def latest_fraud_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hit per extract, client and rule.

    These are the findings: the report lists a client once per rule and load, not once per hit.
    """
    return report.get_latest_hits(fraud_hits(spark, data_dir))


def report_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hits as report rows, with the merged client details as of each extract.

    This is what each load would report if there were no earlier reports.
    """
    clients_df, feed_df = read_tables(spark, data_dir, CLIENTS, CARD_FEED)
    findings_df = report.get_latest_hits(rules.find_fraud_hits(feed_df))
    return report.build_backlog_candidates(
        findings_df, clients_df, feed_df, collect_distinct_days(feed_df)
    )


def unreported_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each extract's unreported candidates to the report and return the added rows.

    Events are identified by time and passport, so a redelivered event is not investigated twice.
    """
    store = Store(spark, new_scratch_path(spark, "report"))
    store.create([REPORT], table_paths(data_dir, REPORT))
    append_report_backlog(store, report_candidates(spark, data_dir))
    return store.read(TRACED_REPORT).where(isnotnull("extract_date"))


def rule_dictionary_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rule lookup table and return daily counts of hits, clients and new findings.

    One row per extract and rule, so a rule with no hits appears with zero counts.
    """
    clients_df, feed_df, prior_report_df = read_tables(
        spark, data_dir, CLIENTS, CARD_FEED, REPORT
    )
    rule_lookup_df = write_table(
        rules.build_rule_lookup(spark), new_scratch_path(spark, "rules")
    )
    days = collect_distinct_days(feed_df)
    hits_df = materialize(
        report.count_hits_per_client(rules.find_fraud_hits(feed_df)), "hits"
    )
    reported_df = report.first_reported(
        report.build_backlog_candidates(hits_df, clients_df, feed_df, days),
        prior_report_df,
    )
    return compute_daily_funnel(rule_lookup_df, days, hits_df, reported_df)


def _select_hit_columns(hits_df: DataFrame, *extra_cols: str) -> DataFrame:
    event_time = col("date").alias("event_dt")
    return hits_df.select("extract_date", "trans_id", "client", event_time, *extra_cols)
