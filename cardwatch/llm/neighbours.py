"""Approximate nearest-neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned into shards of bounded size, so clustered vectors cannot cause skew. The
index is a table with one row per node and its neighbours as a flat array; it can be persisted and
reused. Every query block is run against every shard, and the per-shard top-k results are merged.

Both inputs have ``vec_id`` and ``embedding`` columns. A row is dropped if its id or vector is null,
or if the vector is zero or has a null or non-finite component. Rows are deduplicated. Vectors are
compared only with those of the same dimension.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    isnotnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cardwatch.llm.batches import lengths_to_bounds, lists, concat_ranges
from cardwatch.llm.corpus import store_step
from cardwatch.llm.hnsw import NO_NODE, HnswGraph

SHARD_ROWS = 8192
BLOCK_ROWS = 8192
DEGREE = 16
BUILD_BEAM = 64
SEARCH_BEAM = 160

_INDEX_SCHEMA = (
    "size int, shard int, node int, degree int,"
    " vec_ids array<long>, vector array<double>, neighbours array<int>"
)
_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_QUERY_BATCH_SIZE = 256
_MAX_TASKS = 100_000


def build_index(
    vectors: DataFrame,
    shard_rows: int = SHARD_ROWS,
    degree: int = DEGREE,
    beam: int = BUILD_BEAM,
) -> DataFrame:
    """Index all valid rows. Identical vectors in a shard share one node, which lists their ids.

    ``degree`` is the number of edges per node and layer, doubled in the base layer. ``beam`` is the
    number of candidate neighbours considered on each insertion.
    """
    if not 2 <= degree <= beam:
        raise ValueError("degree must be at least 2, and beam at least degree")

    def index_shard(table: pa.Table) -> pa.Table:
        return _index_shard(table, degree, beam)

    sharded_df, num_shards = _assign_partitions(vectors, "shard", shard_rows)
    by_shard = _repartition_and_group(sharded_df, col("shard"), num_shards)
    return store_step(by_shard.applyInArrow(index_shard, _INDEX_SCHEMA), "vector-index")


def search_index(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    beam: int = SEARCH_BEAM,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's approximate ``k`` nearest neighbours, excluding rows with its own id.

    The columns are ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the cosine
    similarity of the original vectors in double precision. Ties go to the smaller id. A wider
    ``beam`` improves recall but is slower. Queries with the same id share one result list.
    """

    def search_shard(nodes: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_shard(nodes, query_block, k, max(beam, 2 * (k + 1)))

    num_shards = index.agg(zeroifnull(F.max("shard")) + 1).first()[0]
    query_rows, num_blocks = _assign_partitions(queries, "block", block_rows)
    nodes = index.withColumn("block", explode(sequence(lit(0), lit(num_blocks - 1))))
    query_rows = query_rows.withColumn(
        "shard", explode(sequence(lit(0), lit(num_shards - 1)))
    )
    group_id = col("shard").cast("long") * num_blocks + col("block")
    nodes, query_rows = (
        _repartition_and_group(df, group_id, num_shards * num_blocks)
        for df in (nodes, query_rows)
    )
    matches_df = nodes.cogroup(query_rows).applyInArrow(
        search_shard, from_arrow_schema(_MATCH_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _assign_partitions(
    vectors: DataFrame, partition_col: str, partition_rows: int
) -> tuple[DataFrame, int]:
    """Hash the valid rows into partitions of about ``partition_rows``; also return their count."""
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    valid_df = vectors.where(
        isnotnull("vec_id") & is_finite & exists(vector, lambda x: x != 0)
    )
    deduped_df = valid_df.select(
        col("vec_id").cast("long"), vector.alias("vector")
    ).distinct()
    num_partitions = max(math.ceil(vectors.count() / partition_rows), 1)
    partition_id = pmod(xxhash64("vec_id", "vector"), lit(num_partitions)).cast("int")
    return (
        deduped_df.withColumns({"size": size("vector"), partition_col: partition_id}),
        num_partitions,
    )


def _repartition_and_group(
    df: DataFrame, group_id: Column, num_groups: int
) -> GroupedData:
    """Group by ``group_id`` and vector dimension.

    Partitioning is explicit because the groups are compute-heavy relative to their size in bytes.
    """
    num_tasks = min(num_groups, _MAX_TASKS)
    keyed_df = df.withColumns(
        {"group": group_id, "task": (group_id % num_tasks).cast("int")}
    )
    return keyed_df.repartitionById(num_tasks, "task").groupBy("task", "group", "size")


def _index_shard(table: pa.Table, degree: int, beam: int) -> pa.Table:
    unique_vectors, row_to_vector = np.unique(
        _to_scaled_matrix(table), axis=0, return_inverse=True
    )
    vector_to_node = np.random.default_rng(0).permutation(len(unique_vectors))
    vectors = unique_vectors[np.argsort(vector_to_node)]
    row_to_node = vector_to_node[row_to_vector]
    ids = table["vec_id"].to_numpy()
    ids = ids[np.lexsort([ids, row_to_node])]
    num_nodes, dim = vectors.shape
    constants = {"size": dim, "shard": table["shard"][0].as_py(), "degree": degree}
    return pa.table(
        {
            **{
                name: np.full(num_nodes, value, np.int32)
                for name, value in constants.items()
            },
            "node": np.arange(num_nodes, dtype=np.int32),
            "vec_ids": lists(lengths_to_bounds(np.bincount(row_to_node)), ids),
            "vector": lists(np.arange(num_nodes + 1) * dim, vectors.ravel()),
            "neighbours": lists(
                *HnswGraph.build(_l2_normalize(vectors), degree, beam).flat()
            ),
        }
    )


def _search_shard(nodes: pa.Table, queries: pa.Table, k: int, beam: int) -> pa.Table:
    if not len(nodes) or not len(queries):
        return _MATCH_SCHEMA.empty_table()
    nodes = nodes.sort_by("node")
    vectors = _to_scaled_matrix(nodes)
    ids_by_node = nodes["vec_ids"].combine_chunks()
    neighbours = nodes["neighbours"].combine_chunks().flatten().to_numpy()
    graph = HnswGraph.from_flat(
        _l2_normalize(vectors), nodes["degree"][0].as_py(), neighbours
    )
    matches = []
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_vectors = _to_scaled_matrix(batch)
        # The graph uses single precision, so over-fetch candidates and rescore them exactly.
        candidates = graph.search(_l2_normalize(query_vectors), beam)[:, : 4 * (k + 1)]
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node_idx = candidates[query_idx, candidate_idx]
        scores = _cosine_similarity(query_vectors[query_idx], vectors[node_idx])
        matches.append(
            _select_top_k_ids(
                batch["vec_id"].to_numpy()[query_idx], node_idx, scores, ids_by_node, k
            )
        )
    return pa.concat_tables(matches)


def _select_top_k_ids(
    query_ids: np.ndarray,
    nodes: np.ndarray,
    scores: np.ndarray,
    ids_by_node: pa.Array,
    k: int,
) -> pa.Table:
    """Expand scored nodes to vector ids and return the top ``k`` for each query."""
    id_counts = np.minimum(ids_by_node.value_lengths().to_numpy()[nodes], k + 1)
    ids = ids_by_node.values.to_numpy()[
        concat_ranges(ids_by_node.offsets.to_numpy()[nodes], id_counts)
    ]
    query_ids = np.repeat(query_ids, id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort([ids, -scores, query_ids])
    order = order[(ids != query_ids)[order]]
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_k = order[ranks < k]
    return pa.table([query_ids[top_k], ids[top_k], scores[top_k]], schema=_MATCH_SCHEMA)


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, with each row scaled by a power of two.

    The scaling is exact and prevents overflow or underflow when computing norms.
    """
    vectors = (
        table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    )
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return np.ldexp(vectors, -exponents)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norms
