"""Graph analytics on the client-terminal network, seeded with known fraud."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_if,
    exp,
    explode,
    isnull,
    least,
    lit,
    log,
    sqrt,
    substr,
    try_divide,
    when,
    zeroifnull,
)

from cardwatch.functions.logic import all_not_null
from cardwatch.operators.graph import (
    bipartite_communities,
    personalized_page_rank,
    without_loose_ends,
)
from cardwatch.operators.latest import get_current_transactions
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.sources.tables import materialize


def propagate_risk(feed: DataFrame, report: DataFrame, steps: int = 10) -> DataFrame:
    """Score clients and terminals with personalized PageRank, seeded from reported clients."""
    edges = _get_distinct_visits(feed).select(_node("client"), _node("terminal"))
    seeds = _get_reported_clients(feed, report).select(_node("client").alias("node"))
    scores = personalized_page_rank(edges, seeds, steps)
    return scores.select(*_node_type_and_id(), "degree", "score")


def find_collusion_groups(
    feed: DataFrame, report: DataFrame, min_lift: float = 1.25, min_density: float = 0.3
) -> DataFrame:
    """Find dense communities of reported clients that share terminals, one row per member.

    Widely used terminals carry no signal, so a terminal is included only if its odds of a client
    being reported are at least ``min_lift`` times the overall odds. Its edges are weighted by its
    share of reported clients. Communities are detected by label propagation, and members need at
    least two ``links`` within their community. A community is returned if it has at least two
    ``clients``, at least two ``terminals`` and a ``density`` (the fraction of possible edges that
    exist) of at least ``min_density``.
    """
    edges = materialize(_get_high_lift_visits(feed, report, min_lift), "visits")
    node_cols = ("client", "terminal")
    core_edges = without_loose_ends(
        bipartite_communities(edges, *node_cols), *node_cols
    )

    endpoints = explode(array(_node("client"), _node("terminal"))).alias("node")
    links = core_edges.select(col("community").alias("community_id"), endpoints)
    degrees = links.groupBy("community_id", "node").agg(count("*").alias("links"))
    members = materialize(
        degrees.select("community_id", *_node_type_and_id(), "links"), "members"
    )

    is_client = col("node_type") == "client"
    client_count = count_if(is_client)
    terminal_count = count_if(~is_client)
    communities = members.groupBy("community_id").agg(
        client_count.alias("clients"),
        terminal_count.alias("terminals"),
        (F.sum("links") / 2 / client_count / terminal_count).alias("density"),
    )
    is_suspicious = (least("clients", "terminals") > 1) & (
        col("density") >= min_density
    )
    return salted_join(members, communities.where(is_suspicious), ["community_id"])


def find_common_points_of_purchase(
    feed: DataFrame, labels: DataFrame, min_cards: int = 2, max_p_value: float = 0.05
) -> DataFrame:
    """Find terminals where unusually many cards were used before their first confirmed fraud.

    This pattern is typical of card skimming. ``lift`` is a terminal's share of ``defrauded_cards``
    divided by the share across all terminals, and ``surprise`` is the z-score of that count.
    ``chance`` is the Chernoff bound on the binomial tail times the number of terminals (Bonferroni
    correction), so the family-wise error rate is at most ``max_p_value``. ``labels`` is the output
    of ``get_fraud_labels``.
    """
    transactions = get_current_transactions(feed, "card", "terminal").where(
        all_not_null("card", "terminal")
    )
    fraud_time = when(col("label") == 1, col("date"))
    visits = transactions.join(labels, "trans_id", "left").groupBy("card", "terminal")
    first_seen_aggs = [
        F.min("date").alias("first_use"),
        F.min(fraud_time).alias("fraud_here"),
    ]
    visits = materialize(visits.agg(*first_seen_aggs), "visits")
    fraud_cards = visits.where(all_not_null("fraud_here")).groupBy("card")
    fraud_cards = fraud_cards.agg(F.min("fraud_here").alias("first_fraud"))

    pre_fraud_count = count_if(col("first_use") < col("first_fraud"))
    count_aggs = [count("*").alias("cards"), pre_fraud_count.alias("defrauded_cards")]
    labeled_visits = salted_join(
        visits.drop("fraud_here"), fraud_cards, ["card"], "left"
    )
    terminals = materialize(
        labeled_visits.groupBy("terminal").agg(*count_aggs), "terminals"
    )
    base_rate = terminals.select(F.sum("defrauded_cards") / F.sum("cards")).scalar()
    observed = col("defrauded_cards")
    expected = col("cards") * col("rate")
    stddev = sqrt(expected * (1 - col("rate")))
    non_fraud = col("cards") - observed
    non_fraud_term = zeroifnull(
        non_fraud * log(try_divide(non_fraud, col("cards") - expected))
    )
    divergence = observed * log(try_divide(observed, expected)) + non_fraud_term
    return (
        terminals.withColumn("rate", base_rate)
        .where((observed >= min_cards) & (observed > expected))
        .withColumn("lift", observed / expected)
        .withColumn("surprise", try_divide(observed - expected, stddev))
        .withColumn("chance", terminals.select(count("*")).scalar() * exp(-divergence))
        .where(col("chance") <= max_p_value)
        .drop("rate")
    )


def _get_distinct_visits(feed: DataFrame) -> DataFrame:
    return (
        feed.where(all_not_null("client", "terminal"))
        .select("client", "terminal")
        .distinct()
    )


def _get_reported_clients(feed: DataFrame, report: DataFrame) -> DataFrame:
    """Return the distinct clients with at least one feed row whose passport is in the report."""
    passports = report.select("passport").distinct()
    matched = salted_join(
        feed.select("client", "passport"), passports, ["passport"], "left_semi"
    )
    return matched.where(all_not_null("client")).select("client").distinct()


def _get_high_lift_visits(
    feed: DataFrame, report: DataFrame, min_lift: float
) -> DataFrame:
    """Return weighted edges from reported clients to terminals where they are overrepresented."""
    reported = _get_reported_clients(feed, report).withColumn("reported", lit(True))
    hot_keys = find_hot_keys(feed, ["client"])
    visits = materialize(
        salted_join(_get_distinct_visits(feed), reported, ["client"], "left", hot_keys),
        "visits",
    )

    suspect_count = count("reported")
    other_count = count_if(isnull("reported"))
    baseline_odds = visits.select(suspect_count / (other_count + 1)).scalar()
    terminals = visits.groupBy("terminal").agg(
        suspect_count.alias("suspects"), other_count.alias("others")
    )
    has_high_lift = col("suspects") >= col("others") * baseline_odds * min_lift
    # Decimal weights sum exactly, so label propagation ties do not depend on aggregation order.
    share = (col("suspects") / (col("suspects") + col("others"))).cast("decimal(7,6)")
    high_lift_terminals = terminals.where((col("suspects") > 1) & has_high_lift)
    return salted_join(
        visits.where("reported").drop("reported"),
        high_lift_terminals.select("terminal", share.alias("weight")),
        ["terminal"],
    )


def _node(node_type: str) -> Column:
    """Build a type-prefixed node key, since client and terminal ids can collide."""
    return concat(lit(node_type[0]), node_type).alias(node_type)


def _node_type_and_id() -> list[Column]:
    node_type = when(col("node").startswith("c"), "client").otherwise("terminal")
    return [node_type.alias("node_type"), substr("node", lit(2)).alias("node_id")]
