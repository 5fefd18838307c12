"""Fraud investigation jobs: supporting evidence, risk rankings and client network analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.analytics import identity, investigation, terminal_network
from cardwatch.analytics.rule_tuning import get_fraud_labels
from cardwatch.operators.report import get_latest_hits
from cardwatch.operators.rules import city_hop, find_fraud_hits
from cardwatch.schemas import BLACKLIST, CARD_FEED, CASE_VERDICTS, CLIENTS, REPORT
from cardwatch.sources.tables import collect_distinct_days, read_table, read_tables


def finding_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the client's last five transactions leading up to each finding.

    Transactions come from the finding's extract, span all accounts and are ranked newest first.
    """
    feed = read_table(spark, data_dir, CARD_FEED)
    return investigation.collect_evidence(feed, get_latest_hits(find_fraud_hits(feed)))


def retracted_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hits that the next extract retracts by correcting or removing their transactions."""
    feed = read_table(spark, data_dir, CARD_FEED)
    return investigation.find_retracted_hits(feed, collect_distinct_days(feed))


def client_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per client with activity metrics and event counts for each rule."""
    feed = read_table(spark, data_dir, CARD_FEED)
    return investigation.build_client_profiles(feed, find_fraud_hits(feed))


def terminal_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terminals in each city by flagged transaction count.

    A transaction is flagged if it triggered any rule in any extract.
    """
    feed = read_table(spark, data_dir, CARD_FEED)
    return investigation.rank_terminals_by_risk(feed, find_fraud_hits(feed))


def city_hop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate city-hop hit counts and elapsed times by route.

    Returns one row per direction. A high-volume route may just link two neighbouring towns.
    """
    return investigation.summarize_hop_routes(
        city_hop(read_table(spark, data_dir, CARD_FEED))
    )


def repeat_finding_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passports flagged in the report on consecutive days.

    Returns one row per passport and streak of two or more days.
    """
    return investigation.compute_finding_streaks(read_table(spark, data_dir, REPORT))


def similar_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find probable duplicate clients stored under different IDs.

    Returns one row per pair with the same birth date and first name and a fuzzy surname match.
    """
    return identity.find_probable_duplicates(read_table(spark, data_dir, CLIENTS))


def identity_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings (connected components) of clients linked by shared passports or phones.

    Returns one row per member. The ring ID is the smallest client ID in the ring.
    """
    return identity.find_identity_rings(*read_tables(spark, data_dir, CLIENTS, REPORT))


def blacklist_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's hop distance to a blacklisted client via shared passports or phones.

    Returns one row per reachable client, with the nearest blacklisted client.
    """
    return identity.compute_blacklist_distance(
        *read_tables(spark, data_dir, CLIENTS, BLACKLIST)
    )


def risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk from reported clients to other clients through shared terminals.

    Runs ten iterations of personalised PageRank. Returns one row per node (client or terminal),
    with scores that sum to 1.
    """
    return terminal_network.propagate_risk(
        *read_tables(spark, data_dir, CARD_FEED, REPORT)
    )


def common_points_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals used by unusually many cards before their first confirmed fraud."""
    feed, verdicts = read_tables(spark, data_dir, CARD_FEED, CASE_VERDICTS)
    return terminal_network.find_common_points_of_purchase(
        feed, get_fraud_labels(verdicts)
    )


def collusion_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dense groups of reported clients and shared terminals that suggest organised fraud.

    Returns one row per group member, with the group's size and density.
    """
    return terminal_network.find_collusion_groups(
        *read_tables(spark, data_dir, CARD_FEED, REPORT)
    )
