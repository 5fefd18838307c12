"""Iterative graph algorithms on edge tables.

Adjacency lists are never collected: neighbours are aggregated before the shuffle, and joins on
high-degree nodes are salted. Each iteration is materialized to shared storage, so losing an
executor recomputes at most one iteration.
"""

from __future__ import annotations

from functools import partial
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from cardwatch.operators.latest import max_per_key, min_per_key
from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.session import run_in_parallel
from cardwatch.sources.files import task_count
from cardwatch.sources.tables import materialize, materialize_counting

# Arcs on a cycle would double in length indefinitely, so cap them well below integer overflow.
_LONGEST_ARC = 2**40
_STEPS_PER_PLAN = 4
_LINK_BYTES_PER_TASK = 8 * 2**20


def to_bidirectional_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge (the first two columns) into a ``node`` to ``target`` arc per direction."""
    src_col, dst_col, *extra_cols = edges.columns
    arcs = (
        struct(col(node).alias("node"), col(target).alias("target"))
        for node, target in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(inline(array(*arcs)), *extra_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID in its ``component``.

    Uses the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). The edge count never grows, and a chain converges in O(log n) iterations.
    """
    node_cols = edges.columns
    links = edges.select(
        greatest(*node_cols).alias("child"), least(*node_cols).alias("parent")
    )
    links = materialize(links.where(col("child") != col("parent")), "components")
    stable_steps = 0
    for star_step in cycle((_large_star, _small_star)):
        updated = (
            star_step(links)
            .groupBy("child", "parent")
            .agg(bool_or("moved").alias("moved"))
        )
        # Coalesce so that a small edge set does not write a file per shuffle partition every step.
        updated = updated.coalesce(task_count(links, _LINK_BYTES_PER_TASK))
        links, changed_count = materialize_counting(updated, "components", col("moved"))
        stable_steps = 0 if changed_count else stable_steps + 1
        if stable_steps == 2:
            break
    members = links.select(explode(array("child", "parent")), "parent")
    return members.toDF("node", "component").distinct()


def _with_min_parent(links: DataFrame, end: str) -> DataFrame:
    min_parents = links.groupBy("child").agg(F.min("parent")).toDF(end, "least")
    return salted_join(links.select("child", "parent"), min_parents, [end], "left")


def _large_star(links: DataFrame) -> DataFrame:
    """Run the large-star step: link each child to its parent's minimum parent, if any."""
    return _with_min_parent(links, "parent").select(
        "child",
        coalesce("least", "parent").alias("parent"),
        isnotnull("least").alias("moved"),
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Run the small-star step: link each node and its other parents to its minimum parent."""
    is_moved = col("parent") != col("least")
    return _with_min_parent(links, "child").select(
        when(is_moved, col("parent")).otherwise(col("child")).alias("child"),
        col("least").alias("parent"),
        is_moved.alias("moved"),
    )


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    ``sources`` has the columns ``node`` and ``source``, a name used to break ties.

    Each iteration relaxes every node's distance using the targets of its arcs. In parallel, an arc
    ending at a degree-2 node is joined to that node's onward arc (pointer jumping). Arcs double in
    length until they reach a junction, so a chain is traversed in O(log n) iterations without
    increasing the arc count. Dangling chains are then pruned, which merges their junctions into
    longer chains, and the remaining graph is searched recursively.
    """
    initial = struct(lit(0).cast("long").alias("hops"), "source")
    known = materialize(
        sources.groupBy("node").agg(F.min(initial).alias("best")), "hops"
    )
    return _propagate_distances(edges, known).select("node", "best.*")


def _propagate_distances(edges: DataFrame, known: DataFrame) -> DataFrame:
    arcs = materialize(_build_chain_arcs(edges), "arcs")
    extended_count = None
    is_growing = True
    frontier, is_pruned = known, False
    while True:
        jobs = [partial(_relax_distances, arcs, frontier, known)]
        if is_growing:
            jobs.append(partial(_extend_chain_arcs, arcs))
        (known, improved_count), *extension_results = run_in_parallel(
            edges.sparkSession, jobs
        )
        if not improved_count:
            return known
        prev_extended_count = extended_count
        if is_growing:
            ((arcs, extended_count),) = extension_results
            is_growing = extended_count > 0
        frontier = known if is_growing else known.where("improved")
        # The count only stays the same when all arcs that are still growing lie on cycles.
        if not is_pruned and extended_count in (0, prev_extended_count):
            remaining_edges, dangling_count = _prune_dangling_chains(arcs)
            if dangling_count:
                frontier = known = _propagate_distances(remaining_edges, known)
            is_pruned = True


def _prune_dangling_chains(arcs: DataFrame) -> tuple[DataFrame, int]:
    """Drop chains ending in a leaf, returning the remaining edges and the dropped edge count.

    ``arcs`` must be fully extended.
    """
    leaves = arcs.groupBy(col("node").alias("target")).count().where(col("count") == 1)
    flagged = salted_join(
        arcs.select("node", "first", "target"), leaves, ["target"], "left"
    )
    endpoints = least("node", "first").alias("one"), greatest("node", "first").alias(
        "other"
    )
    edges = flagged.groupBy(*endpoints).agg(bool_or(isnotnull("count")).alias("dead"))
    edges, dangling_count = materialize_counting(edges, "edges", col("dead"))
    return edges.where(~col("dead")).drop("dead"), dangling_count


def _build_chain_arcs(edges: DataFrame) -> DataFrame:
    """Build the initial arcs of length 1.

    Along an arc, ``first`` follows ``node`` and ``last`` precedes ``target``. If ``node`` has
    degree 2, ``behind`` is its other neighbour.
    """
    arcs = to_bidirectional_edges(edges).where(col("node") != col("target")).distinct()
    neighbours = arcs.groupBy("node").agg(
        count("*").alias("degree"),
        F.min("target").alias("low"),
        F.max("target").alias("high"),
    )
    chain_nodes = neighbours.where(col("degree") == 2)
    predecessor = when(col("target") == col("low"), col("high")).otherwise(col("low"))
    hot_keys = find_hot_keys(to_bidirectional_edges(edges), ["node"])
    return salted_join(arcs, chain_nodes, ["node"], "left", hot_keys).select(
        predecessor.alias("behind"),
        "node",
        col("target").alias("first"),
        col("node").alias("last"),
        "target",
        lit(1).cast("long").alias("length"),
    )


def _extend_chain_arcs(arcs: DataFrame) -> tuple[DataFrame, int]:
    next_arcs = arcs.where(isnotnull("behind") & (col("length") < _LONGEST_ARC)).select(
        col("behind").alias("last"),
        col("node").alias("target"),
        struct("last", "target", "length").alias("onward"),
    )
    extended_arcs = arcs.join(next_arcs, ["last", "target"], "left").select(
        "behind",
        "node",
        "first",
        coalesce("onward.last", "last").alias("last"),
        coalesce("onward.target", "target").alias("target"),
        (col("length") + zeroifnull("onward.length")).alias("length"),
        isnotnull("onward").alias("extended"),
    )
    return materialize_counting(extended_arcs, "arcs", col("extended"))


def _relax_distances(
    arcs: DataFrame, tellers: DataFrame, known: DataFrame
) -> tuple[DataFrame, int]:
    distance = struct((col("best.hops") + col("length")).alias("hops"), "best.source")
    frontier = tellers.withColumnRenamed("node", "target")
    candidates = salted_join(
        arcs.select("node", "target", "length"), frontier, ["target"]
    )
    candidates = candidates.select(
        "node", distance.alias("best"), lit(True).alias("improved")
    )
    current = known.select("node", "best", lit(False).alias("improved"))
    shortest = min_per_key(current.union(candidates), ["node"], ["best", "improved"])
    return materialize_counting(shortest, "hops", col("improved"))


def personalized_page_rank(
    edges: DataFrame, sources: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each ``node`` with its ``degree`` and personalized PageRank ``score``.

    ``edges`` holds each undirected edge once. Sources present in the graph share an initial score
    of 1. Each iteration teleports ``1 - damping`` of the total back to them and propagates the
    rest to neighbours.
    """
    arcs = materialize(to_bidirectional_edges(edges), "arcs")
    flagged = sources.distinct().withColumn("is_source", lit(True))
    degrees = (
        arcs.groupBy("node")
        .agg(count("*").alias("degree"))
        .join(flagged, "node", "left")
    )
    nodes, source_count = materialize_counting(degrees, "nodes", col("is_source"))
    hot_keys = find_hot_keys(arcs, ["node"])

    initial_score = when(col("is_source"), 1 / max(source_count, 1)).otherwise(0.0)
    restart_scores = nodes.select(
        "node", "degree", ((1 - damping) * initial_score).alias("score")
    )
    scores = nodes.select("node", "degree", initial_score.alias("score"))
    contribution = (damping * col("score") / col("degree")).alias("share")
    agg_exprs = [F.max("degree").alias("degree"), F.sum("score").alias("score")]
    for step in range(steps):
        if step and step % _STEPS_PER_PLAN == 0:
            scores = materialize(scores, "scores")
        outgoing = salted_join(
            arcs, scores.select("node", contribution), ["node"], hot=hot_keys
        )
        incoming = outgoing.select("target", lit(None), "share")
        scores = restart_scores.union(incoming).groupBy("node").agg(*agg_exprs)
    return scores


def bipartite_communities(
    edges: DataFrame, left: str, right: str, max_sweeps: int = 1000
) -> DataFrame:
    """Run label propagation and return the edges that lie within a ``community``.

    ``edges`` connects ``left`` to ``right`` nodes with a ``weight``. Each node adopts the label
    with the highest total weight among its neighbours. The sides update alternately because
    synchronous updates would oscillate. Labels are initialized on the right, and ties go to the
    label whose origin has the higher weighted degree, so the result is deterministic. Every update
    increases the weight or the label, which guarantees convergence.

    Raises:
        RuntimeError: If the labels do not converge within ``max_sweeps`` iterations.
    """
    hot_keys = {side: find_hot_keys(edges, [side]) for side in (left, right)}

    def propagate_labels(labels: DataFrame, src_col: str, dst_col: str) -> DataFrame:
        joined = salted_join(
            edges, _disable_broadcast(labels), [src_col], hot=hot_keys[src_col]
        )
        label_weights = joined.groupBy(dst_col, "label").agg(
            F.sum("weight").alias("votes")
        )
        return max_per_key(label_weights, [dst_col], ["votes", "label"]).drop("votes")

    initial_label = struct(
        F.sum("weight").alias("strength"), col(right).alias("origin")
    )
    right_labels = edges.groupBy(right).agg(initial_label.alias("label"))
    for _ in range(max_sweeps):
        left_labels = propagate_labels(right_labels, right, left)
        old_labels = _disable_broadcast(right_labels.toDF(right, "old_label"))
        updated = propagate_labels(left_labels, left, right).join(old_labels, right)
        updated, changes = materialize_counting(
            updated, "labels", expr("label <> old_label")
        )
        right_labels = updated.drop("old_label")
        if not changes:
            break
    else:
        raise RuntimeError(
            f"The communities are still changing after {max_sweeps} sweeps"
        )
    labelled = salted_join(
        edges, _disable_broadcast(left_labels), [left], hot=hot_keys[left]
    )
    other_labels = right_labels.withColumnRenamed("label", "other_label")
    triplets = salted_join(
        labelled, _disable_broadcast(other_labels), [right], hot=hot_keys[right]
    )
    internal_edges = triplets.where(col("label") == col("other_label"))
    return internal_edges.select(col("label.origin").alias("community"), *edges.columns)


def without_loose_ends(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Return the 2-core of a bipartite graph: the largest subgraph with all degrees at least 2."""
    columns, edges = edges.columns, materialize(edges, "core")
    hot_keys = {side: find_hot_keys(edges, [side]) for side in (left, right)}
    is_dangling = isnotnull(coalesce(f"_{left}", f"_{right}"))
    dangling_count = True
    while dangling_count:
        marked = edges
        for side in (left, right):
            leaves = (
                edges.groupBy(side)
                .count()
                .where(col("count") == 1)
                .toDF(side, f"_{side}")
            )
            marked = salted_join(
                marked, _disable_broadcast(leaves), [side], "left", hot_keys[side]
            )
        marked, dangling_count = materialize_counting(marked, "core", is_dangling)
        edges = marked.where(~is_dangling).select(*columns)
    return edges


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast, whatever its estimated size.

    A broadcast collects the whole table on the driver, which a loop would repeat every iteration.
    """
    return rows.hint("merge")
