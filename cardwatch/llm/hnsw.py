"""Hierarchical navigable small world (HNSW) graph for one shard (Malkov and Yashunin, 2018).

Nodes are numbered so that each layer contains a prefix of the node IDs; node 0 is the entry point.
Each layer is an adjacency array with one row of neighbours per node, padded with -1. Search is
vectorized across queries, and nodes are inserted in batches that are small relative to the graph.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from cardwatch.llm.batches import lengths_to_bounds, bounds_to_segment_ids, run_bounds

NO_NODE = -1

_NODE_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_UPPER_BEAM = 4


@dataclass(frozen=True)
class HnswGraph:
    """Unit vectors and their adjacency arrays, ordered from the bottom layer to the top."""

    points: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, points: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build the graph. Points must be in random order, since order determines their layers."""
        shapes = _layer_shapes(len(points), degree)
        graph = cls(points, [np.full(shape, NO_NODE, np.int32) for shape in shapes])
        n_inserted = 1
        while n_inserted < len(points):
            batch_size = min(
                max(n_inserted // 8, 1), _NODE_BATCH_SIZE, len(points) - n_inserted
            )
            graph._insert(np.arange(n_inserted, n_inserted + batch_size), degree, beam)
            n_inserted += batch_size
        return graph

    @classmethod
    def from_flat(
        cls, points: np.ndarray, degree: int, neighbours: np.ndarray
    ) -> HnswGraph:
        """Rebuild a graph from the neighbour array returned by ``flat``."""
        _, layer_indices = _compute_flat_offsets(_layer_shapes(len(points), degree))
        return cls(points, [neighbours[indices] for indices in layer_indices])

    def flat(self) -> tuple[np.ndarray, np.ndarray]:
        """Return per-node offsets and a flat array of all neighbours, grouped by node."""
        bounds, layer_indices = _compute_flat_offsets(
            [layer.shape for layer in self.layers]
        )
        neighbours = np.empty(bounds[-1], np.int32)
        for layer, indices in zip(self.layers, layer_indices):
            neighbours[indices] = layer
        return bounds, neighbours

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return ``beam`` approximate nearest neighbours per unit query vector, nearest first."""
        entries = np.zeros((len(queries), 1), np.int32)
        for layer in reversed(self.layers[1:]):
            entries, _ = self._search_layer(
                layer, queries, entries, min(_UPPER_BEAM, beam)
            )
        return self._search_layer(self.layers[0], queries, entries, beam)[0]

    def _insert(self, nodes: np.ndarray, degree: int, beam: int) -> None:
        entries = np.zeros((len(nodes), 1), np.int32)
        for layer in reversed(self.layers):
            in_layer = nodes < len(layer)
            width = beam if in_layer.any() else min(_UPPER_BEAM, beam)
            entries, similarity = self._search_layer(
                layer, self.points[nodes], entries, width
            )
            if in_layer.any():
                selected = self._diverse(
                    entries[in_layer], similarity[in_layer], degree
                )
                layer[nodes[in_layer], : selected.shape[1]] = selected
                self._link_back(layer, nodes[in_layer], selected)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, entries: np.ndarray, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run best-first search until each query's top ``beam`` candidates are all expanded."""
        candidates = np.full((len(queries), beam), NO_NODE, np.int32)
        candidates[:, : entries.shape[1]] = entries
        similarity = self._nearness(queries, candidates)
        unexpanded = candidates != NO_NODE
        # The extra column is a sentinel slot for NO_NODE (index -1).
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        np.put_along_axis(visited, candidates, True, axis=1)
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            priority = np.where(unexpanded[active], similarity[active], -np.inf)
            discovered = []
            for _ in range(_EXPANSIONS_PER_STEP):
                best = priority.argmax(axis=1)
                priority[np.arange(len(active)), best] = -np.inf
                unexpanded[active, best] = False
                neighbours = layer[np.maximum(candidates[active, best], 0)]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            new_nodes = np.hstack(discovered)
            additions = (
                new_nodes,
                self._nearness(queries[active], new_nodes),
                new_nodes != NO_NODE,
            )
            states = (candidates, similarity, unexpanded)
            merged = [
                np.hstack([old[active], new]) for old, new in zip(states, additions)
            ]
            top_indices = np.argpartition(-merged[1], beam - 1, axis=1)[:, :beam]
            for state, values in zip(states, merged):
                state[active] = np.take_along_axis(values, top_indices, axis=1)
        return _sort_by_similarity(candidates, similarity)

    def _nearness(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        rows, columns = np.nonzero(nodes != NO_NODE)
        pairs = queries.take(rows, axis=0), self.points.take(
            nodes[rows, columns], axis=0
        )
        similarity = np.full(nodes.shape, -np.inf, np.float32)
        similarity[rows, columns] = np.einsum("ij,ij->i", *pairs)
        return similarity

    def _diverse(
        self, candidates: np.ndarray, similarity: np.ndarray, count: int
    ) -> np.ndarray:
        """Select from sorted candidates, deprioritizing those nearer to a selected neighbour."""
        points = self.points[candidates]
        dominates = points @ points.transpose(0, 2, 1) > similarity[:, None, :]
        pruned = candidates == NO_NODE
        for rank in range(candidates.shape[1] - 1):
            selected = ~pruned[:, rank, None]
            pruned[:, rank + 1 :] |= selected & dominates[:, rank, rank + 1 :]
        order = np.argsort(pruned, axis=1, kind="stable")[:, :count]
        return np.take_along_axis(candidates, order, axis=1)

    def _link_back(
        self, layer: np.ndarray, nodes: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges for the new nodes and prune each affected neighbour list."""
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        targets = selected[rows, columns][order]
        sources = nodes[rows][order]
        bounds = run_bounds(targets)
        unique_targets = targets[bounds[:-1]]
        segment_ids = bounds_to_segment_ids(bounds)
        incoming = np.full(
            (len(unique_targets), np.diff(bounds).max()), NO_NODE, np.int32
        )
        incoming[segment_ids, np.arange(len(targets)) - bounds[segment_ids]] = sources
        # Batch targets with similar numbers of new incoming edges to minimize padding.
        by_in_degree = np.argsort(np.diff(bounds), kind="stable")
        for batch in np.array_split(
            by_in_degree, len(unique_targets) // _NODE_BATCH_SIZE + 1
        ):
            batch_nodes = unique_targets[batch]
            max_incoming = np.diff(bounds)[batch[-1]]
            candidates = np.hstack([layer[batch_nodes], incoming[batch, :max_incoming]])
            ranked = _sort_by_similarity(
                candidates, self._nearness(self.points[batch_nodes], candidates)
            )
            layer[batch_nodes] = self._diverse(*ranked, layer.shape[1])


def _sort_by_similarity(
    nodes: np.ndarray, similarity: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-similarity, axis=1, kind="stable")
    return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(
        similarity, order, axis=1
    )


def _layer_shapes(n_nodes: int, degree: int) -> list[tuple[int, int]]:
    """Return layer shapes, shrinking by a factor of ``degree``. Layer 0 has twice the degree."""
    shapes = [(n_nodes, 2 * degree)]
    while (n_nodes := n_nodes // degree) > 1:
        shapes.append((n_nodes, degree))
    return shapes


def _compute_flat_offsets(
    shapes: list[tuple[int, int]],
) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the per-node offsets and per-layer indices into the flat neighbour array."""
    lengths = np.zeros(shapes[0][0], np.int64)
    for n_nodes, width in shapes:
        lengths[:n_nodes] += width
    bounds = lengths_to_bounds(lengths)
    layer_offsets = lengths_to_bounds(np.array([width for _, width in shapes]))
    layer_indices = [
        bounds[:n, None] + offset + np.arange(width)
        for (n, width), offset in zip(shapes, layer_offsets)
    ]
    return bounds, layer_indices
