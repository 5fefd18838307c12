from __future__ import annotations

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from cardwatch.analytics.terminal_network import find_collusion_groups
from cardwatch.operators import graph
from cardwatch.plans import investigation
from cardwatch.schemas import REPORT
from cardwatch.session import session_settings
from cardwatch.sources.tables import materialize
from tests.support.plans import collect_stage_metrics
from tests.support.tables import (
    collect_multiset,
    make_feed_df,
    make_table_df,
    operation,
    make_df,
)

CHAIN_LENGTH = 300


@pytest.fixture(scope="module")
def edges():
    """Build a long chain, sourceless cycle, star, sparse random graph, self-loop and duplicate edge."""
    rng = Random(0)
    chain = rng.sample(range(CHAIN_LENGTH), CHAIN_LENGTH)
    cycle = [*range(1000, 1007), 1000]
    star_edges = [(2050, leaf) for leaf in range(2000, 2400)]
    random_edges = [
        (rng.randrange(3000, 3040), rng.randrange(3000, 3040)) for _ in range(40)
    ]
    return [
        *pairwise(chain),
        *pairwise(cycle),
        *star_edges,
        *random_edges,
        (4000, 4000),
        random_edges[0],
    ]


def compute_hop_distances(start, edges):
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    hops, queue = {start: 0}, [start]
    for node in queue:
        for dst in neighbours[node] - hops.keys():
            hops[dst] = hops[node] + 1
            queue.append(dst)
    return hops


@pytest.fixture
def steps(monkeypatch):
    """Record the purpose label of each intermediate table that a graph algorithm materializes."""
    purposes = []
    original_materialize = graph.materialize_counting

    def record_materialization(df, purpose, counted):
        purposes.append(purpose)
        return original_materialize(df, purpose, counted)

    monkeypatch.setattr(graph, "materialize_counting", record_materialization)
    return purposes


def test_connected_components_match_bfs_in_far_fewer_steps_than_chain_length(
    spark, edges, steps
):
    expected = {}
    for node in sorted(
        {node for src, dst in edges if src != dst for node in (src, dst)}
    ):
        if node not in expected:
            expected |= dict.fromkeys(compute_hop_distances(node, edges), node)
    components_df = graph.connected_components(
        make_df(spark, "one INT, other INT", edges)
    )
    assert collect_multiset(components_df) == dict.fromkeys(expected.items(), 1)
    assert len(steps) < CHAIN_LENGTH / 10


def test_nearest_sources_match_bfs_from_each_source(spark, edges, steps):
    sources = [0, 1, 2001, 2002, 3000, 3001, 5000]
    expected = {}
    for source in sources:
        for node, hops in compute_hop_distances(source, edges).items():
            expected[node] = min(expected.get(node, (hops, source)), (hops, source))
    nearest_df = graph.find_nearest_sources(
        make_df(spark, "one INT, other INT", edges),
        make_df(spark, "node INT, source INT", zip(sources, sources)),
    )
    assert collect_multiset(nearest_df) == {
        (node, *nearest): 1 for node, nearest in expected.items()
    }
    assert steps.count("hops") < CHAIN_LENGTH / 20


def test_nearest_sources_avoid_one_step_per_hop_on_branched_chain(spark, steps):
    branches = [
        pair
        for node in range(CHAIN_LENGTH)
        for pair in pairwise((node, -1 - node, 999 + node))
    ]
    edges = [*pairwise(range(CHAIN_LENGTH)), *branches]
    sources_df = make_df(spark, "node INT, source INT", [(999, 0)])
    nearest_df = graph.find_nearest_sources(
        make_df(spark, "one INT, other INT", edges), sources_df
    )
    assert collect_multiset(nearest_df, "node", "hops") == dict.fromkeys(
        compute_hop_distances(999, edges).items(), 1
    )
    assert steps.count("hops") < CHAIN_LENGTH / 15


def test_label_propagation_runs_until_convergence(spark):
    """Edge weights increase along the path, so one label must propagate back through every node."""
    path = [(i // 2, (i + 1) // 2, 1 + i) for i in range(10)]
    edges_df = make_df(spark, "left INT, right INT, weight INT", path)
    community_edges_df = graph.bipartite_communities(edges_df, "left", "right")
    assert collect_multiset(community_edges_df, "community") == {(5,): 10}
    with pytest.raises(RuntimeError, match="still changing"):
        graph.bipartite_communities(edges_df, "left", "right", max_sweeps=2)


def test_pruning_removes_dangling_path_and_keeps_cycle(spark):
    cycle = [(0, 0), (0, 1), (1, 0), (1, 1)]
    dangling_path = [(1, 2), (2, 2), (2, 3)]
    core_df = graph.without_loose_ends(
        make_df(spark, "a INT, b INT", cycle + dangling_path), "a", "b"
    )
    assert sorted(collect_multiset(core_df)) == cycle


@pytest.mark.parametrize(
    "search", [graph.bipartite_communities, graph.without_loose_ends]
)
def test_task_result_size_does_not_grow_with_graph_size(spark, search):
    def measure_result_bytes(edge_count):
        endpoint_exprs = (
            "sha2(string(id), 256) AS a",
            "sha2(string(id DIV 2), 256) AS b",
        )
        edges_df = materialize(
            spark.range(edge_count).selectExpr(*endpoint_exprs, "1 AS weight"), "edges"
        )
        stages = collect_stage_metrics(
            spark, lambda: search(edges_df, "a", "b").count()
        )
        return sum(stage.resultSize() for stage in stages)

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert measure_result_bytes(20_000) < 1.25 * measure_result_bytes(200)


def test_personalized_page_rank_matches_expected_scores_on_path(spark):
    edges_df = make_df(spark, "one STRING, other STRING", [("a", "b")])
    sources_df = make_df(spark, "node STRING", [("a",), ("a",), ("not in the graph",)])
    scores_df = graph.personalized_page_rank(edges_df, sources_df, steps=2, damping=0.5)
    assert collect_multiset(scores_df) == {("a", 1, 0.75): 1, ("b", 1, 0.25): 1}


def test_collusion_groups_separate_fraud_rings_and_exclude_unrelated_clients(
    spark, as_if_large
):
    rng = Random(0)
    rings = {
        name: ([f"{name}{i}" for i in range(4)], [f"{name}-till{i}" for i in range(3)])
        for name in "ab"
    }
    visits = [
        (c, t)
        for clients, terminals in rings.values()
        for c in clients
        for t in terminals
    ]
    reported_clients = {client for client, _ in visits} | {"loner"}
    all_clients = [*sorted(reported_clients), *(f"shopper{i}" for i in range(200))]
    visits += [(client, "supermarket") for client in all_clients]
    visits += [(client, f"shop{rng.randrange(100)}") for client in all_clients]
    visits += [("a0", "b-till0"), ("a0", None), (None, "a-till0"), *visits[:5]]
    feed_df = make_feed_df(
        spark, *(operation(client=c, passport=c, terminal=t) for c, t in visits)
    )
    report_df = make_table_df(
        spark, REPORT, ({"passport": client} for client in [*reported_clients, None])
    )

    members_by_community = defaultdict(set)
    for row in find_collusion_groups(feed_df, report_df).collect():
        assert (row.clients, row.terminals, row.density) == (4, 3, 1.0)
        members_by_community[row.community_id].add(row.node_id)
    assert sorted(map(sorted, members_by_community.values())) == [
        sorted(c + t) for c, t in rings.values()
    ]


def test_collusion_communities_in_typical_data_are_dense_and_disjoint(
    spark, medium_data
):
    members = investigation.collusion_communities(spark, medium_data).toPandas()
    assert len(members) > 0 and not members.duplicated(["node_type", "node_id"]).any()
    assert members.density.between(0.3, 1).all() and members.links.min() >= 2
    sizes = members.groupby("community_id").node_id.transform("size")
    assert (sizes == members.clients + members.terminals).all()
