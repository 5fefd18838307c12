"""Entity resolution and link analysis for probable duplicate clients and identity rings.

Two clients are *linked* if they share a passport or a phone. Millions can share a placeholder
phone, so clients are joined through the shared identifier instead of enumerating every pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    lower,
    nullif,
    trim,
)

from cardwatch.functions.logic import all_not_null
from cardwatch.operators.fuzzy import find_similar_pairs
from cardwatch.operators.graph import connected_components, find_nearest_sources
from cardwatch.operators.latest import min_per_key
from cardwatch.operators.skew import salted_join
from cardwatch.sources.tables import materialize

IDENTIFIERS = ("passport_num", "phone")


def find_probable_duplicates(clients: DataFrame) -> DataFrame:
    """Find client pairs matching on birth date and first name, with surname edit distance <= 2."""
    normalized_names = [
        lower(trim(name)).alias(name) for name in ("first_name", "last_name")
    ]
    people = clients.where(
        all_not_null("last_name", "first_name", "date_of_birth")
    ).select("client_id", "passport_num", "date_of_birth", *normalized_names)
    pairs = find_similar_pairs(
        people, "client_id", ["date_of_birth", "first_name"], "last_name"
    )
    same_passport = (col("a.passport_num") == col("b.passport_num")).eqNullSafe(True)
    return pairs.select(
        col("a.client_id").alias("client_a"),
        col("b.client_id").alias("client_b"),
        "edits",
        same_passport.alias("same_passport"),
    )


def find_shared_identities(clients: DataFrame) -> DataFrame:
    """Return one row per client and shared ``identity``; ``first_holder`` is its lowest client ID."""
    prefixed = (concat(lit(f"{name}:"), nullif(name, lit(""))) for name in IDENTIFIERS)
    identities = clients.select(
        "client_id", explode(array(*prefixed)).alias("identity")
    )
    identities = identities.where(all_not_null("identity"))
    stats = identities.groupBy("identity").agg(
        count("*").alias("holders"), F.min("client_id").alias("first_holder")
    )
    return salted_join(
        identities, stats.where(col("holders") > 1).drop("holders"), ["identity"]
    )


def find_identity_rings(clients: DataFrame, report: DataFrame) -> DataFrame:
    """Group linked clients into rings (connected components) and count all and reported members."""
    edges = find_shared_identities(clients).select("client_id", "first_holder")
    members = connected_components(edges).toDF("client_id", "ring_id")
    reported = _get_passport_holders(clients, report.select("passport")).withColumn(
        "reported", lit(True)
    )
    ring_stats = (
        members.join(reported, "client_id", "left")
        .groupBy("ring_id")
        .agg(count("*").alias("ring_size"), count("reported").alias("reported_members"))
    )
    return salted_join(members, ring_stats, ["ring_id"]).select(
        "client_id", "ring_id", "ring_size", "reported_members"
    )


def compute_blacklist_distance(clients: DataFrame, blacklist: DataFrame) -> DataFrame:
    """Compute each client's shortest-path distance to a blacklisted client, if one is reachable.

    Graph nodes are the shared identifiers, which are far fewer than clients. A client with two of
    them forms an edge between the two, and is one hop further out than the nearer one.
    """
    blocked = _get_passport_holders(
        clients, blacklist.select("passport_num").where("passport_num != ''")
    )
    sources = blocked.select(
        "client_id", lit(0).alias("hops"), col("client_id").alias("source")
    )
    identities = materialize(
        find_shared_identities(clients).drop("first_holder"), "identities"
    )
    edges = (
        identities.groupBy("client_id")
        .agg(F.min("identity"), F.max("identity"))
        .drop("client_id")
    )
    seeds = identities.join(sources, "client_id").select(
        col("identity").alias("node"), "source"
    )
    reachable = find_nearest_sources(edges.toDF("one", "other"), seeds)
    linked = salted_join(
        identities, reachable.withColumnRenamed("node", "identity"), ["identity"]
    )
    distances = sources.union(linked.select("client_id", col("hops") + 1, "source"))
    return min_per_key(distances, ["client_id"], ["hops", "source"]).select(
        "client_id", col("hops").cast("int"), col("source").alias("nearest_source")
    )


def _get_passport_holders(clients: DataFrame, passports: DataFrame) -> DataFrame:
    unique_passports = passports.toDF("passport_num").distinct()
    holders = clients.select("client_id", "passport_num")
    return salted_join(holders, unique_passports, ["passport_num"], "left_semi").select(
        "client_id"
    )
