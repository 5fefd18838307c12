from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, lit, size

from cardwatch.llm.hnsw import HnswGraph
from cardwatch.llm.neighbours import build_index, search_index
from tests.support.tables import make_df


def make_vectors_df(spark, rows):
    vectors = make_df(spark, "vec_id LONG, embedding ARRAY<DOUBLE>", rows)
    return vectors.withColumns(
        {name: lit(name) for name in ("shard", "size", "vector", "score")}
    )


def test_search_reaches_90_percent_recall_with_exact_cosine_scores(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(4000, 48))
    points[::3] = points[0] + rng.normal(size=points[::3].shape) / 50
    points *= rng.uniform(0.1, 10, (len(points), 1))
    vectors = make_vectors_df(spark, enumerate(points.tolist()))
    index = build_index(vectors, shard_rows=1500)
    results = search_index(
        index, vectors.where("vec_id % 50 = 0"), 5, block_rows=30
    ).toPandas()

    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(points))
    assert results.score.to_numpy() == pytest.approx(
        cosines[results.query_id, results.vec_id], abs=1e-12
    )
    recalls = []
    for query_id, neighbours in results.sort_values("rank").groupby("query_id"):
        assert (
            list(neighbours["rank"]) == [1, 2, 3, 4, 5]
            and neighbours.score.is_monotonic_decreasing
        )
        recalls.append(
            np.isin(np.argsort(-cosines[query_id])[:5], neighbours.vec_id).mean()
        )
    assert len(recalls) == 80 and np.mean(recalls) >= 0.9
    assert index.agg(F.sum(size("vec_ids")), count_distinct("shard")).first() == (
        4000,
        3,
    )


def test_ties_break_by_lowest_id_for_duplicates_across_shards(spark):
    vectors = make_vectors_df(
        spark, [(n, [1.0, 2.0] if n % 2 else [1.0, -n]) for n in range(400)]
    )
    results = search_index(
        build_index(vectors, shard_rows=100), vectors.where("vec_id = 3"), 4
    )
    assert [row.vec_id for row in results.orderBy("rank").collect()] == [1, 5, 7, 9]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e200, 0.0]),
        (11, [0.0, 1e-200]),
        *[(12, [-3.0, 0.0])] * 2,
        (13, [1.0] * 3),
    ]
    vectors = make_vectors_df(
        spark, [*enumerate(invalid_vectors), (None, [1.0, 0.0]), *valid_rows]
    )
    assert sorted(
        map(tuple, search_index(build_index(vectors), vectors, 5).collect())
    ) == [
        (10, 1, 11, 0.0),
        (10, 2, 12, -1.0),
        (11, 1, 10, 0.0),
        (11, 2, 12, 0.0),
        (12, 1, 11, 0.0),
        (12, 2, 10, -1.0),
    ]


def test_graph_layers_shrink_and_round_trip_through_flat_format():
    points = np.random.default_rng(0).normal(size=(300, 8)).astype(np.float32)
    graph = HnswGraph.build(
        points / np.linalg.norm(points, axis=1, keepdims=True), degree=4, beam=16
    )
    assert [layer.shape for layer in graph.layers] == [
        (300, 8),
        (75, 4),
        (18, 4),
        (4, 4),
    ]
    for layer, restored in zip(
        graph.layers, HnswGraph.from_flat(points, 4, graph.flat()[1]).layers
    ):
        assert np.array_equal(layer, restored) and layer.max() < len(layer)
        for node, neighbours in enumerate(layer):
            assert (
                len({node, *neighbours[neighbours >= 0]})
                == 1 + (neighbours >= 0).sum()
                > 1
            )
