"""Vectorised multi-pattern matching of byte strings at every offset in a batch of words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from cardwatch.llm.batches import lengths_to_bounds


@dataclass(frozen=True)
class Trie:
    """A bitmap trie with nodes in breadth-first order, so a child's index is the rank of its edge.

    Attributes:
        edges: Four 64-bit blocks per node, with a bit set for each byte that has an outgoing edge.
        edges_before: For each block, the total number of set bits in all preceding blocks.
        entries: For each node, the index of the string that ends there, or -1.
    """

    edges: np.ndarray
    edges_before: np.ndarray
    entries: np.ndarray

    @classmethod
    def of(cls, strings: Sequence[bytes]) -> Trie:
        """Build a trie from ``strings``. Empty strings never match."""
        entry_ids = {
            string[:length]: -1 for string in strings for length in range(len(string))
        }
        entry_ids |= {string: index for index, string in enumerate(strings)}
        prefixes = sorted(sorted(entry_ids), key=len)
        node_ids = {prefix: node for node, prefix in enumerate(prefixes)}
        bit_indices = np.array(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes[1:]]
        )
        edges = np.zeros(4 * len(prefixes), np.uint64)
        np.bitwise_or.at(
            edges, bit_indices >> 6, 1 << (bit_indices & 63).astype(np.uint64)
        )
        entries = np.array([entry_ids[prefix] for prefix in prefixes], np.int32)
        return cls(
            edges, lengths_to_bounds(np.bitwise_count(edges)).astype(np.int32), entries
        )

    def matches(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, string indices) of matches within words, shortest first."""
        start = np.arange(len(data))
        node = np.zeros(len(data), np.int32)
        length = 0
        max_length = np.repeat(bounds[1:], np.diff(bounds)) - start
        while len(start):
            byte = data[start + length]
            block = 4 * node + (byte >> 6)
            edges_up_to_byte = self.edges.take(block) << (~byte & 63)
            has_edge = np.flatnonzero(edges_up_to_byte >= 2**63)
            node = (self.edges_before.take(block) + np.bitwise_count(edges_up_to_byte))[
                has_edge
            ]
            start = start[has_edge]
            entry = self.entries.take(node)
            length = length + 1
            matched = np.flatnonzero(entry >= 0)
            active = np.flatnonzero(max_length[start] > length)
            yield length, start[matched], entry[matched]
            start, node = start[active], node[active]
