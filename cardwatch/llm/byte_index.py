"""Find near-duplicate fingerprints within a task using an inverted index on (position, byte).

Two 64-bit fingerprints within Hamming distance ``d`` match in at least ``8 - d`` of their eight
bytes. The index maps each position and byte value to a posting list of fingerprints. Scanning these
lists counts each pair's shared bytes; only pairs that meet the minimum are compared bitwise.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from cardwatch.llm.batches import (
    slice_by_budget,
    bounds_to_segment_ids,
    concat_ranges,
    run_bounds,
)

BYTES = 8

_TALLIES_AT_ONCE = 2**20


def spanning_links(
    batches: Iterable[pa.RecordBatch], max_bits: int
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the pairs within ``max_bits``, with at most one edge per row.

    Input columns are ``tile``, ``mask`` and ``fingerprint``, sorted by tile. Fingerprints are only
    compared within a tile, where the bytes selected by its mask are already known to match.
    """
    for tiles, masks, fingerprints in _rebatch_by_tile(batches):
        roots = np.arange(len(fingerprints))
        for left, right in count_filter(tiles, masks, fingerprints, BYTES - max_bits):
            diff_bits = (fingerprints[left] ^ fingerprints[right]).view(np.uint64)
            is_match = np.bitwise_count(diff_bits) <= max_bits
            roots = _union_components(roots, left[is_match], right[is_match])
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"one": fingerprints[non_roots], "other": fingerprints[roots[non_roots]]}
        )


def count_filter(
    tiles: np.ndarray, masks: np.ndarray, fingerprints: np.ndarray, min_shared: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a tile and at least ``min_shared`` bytes.

    All masks must select the same number of bytes, and ``min_shared`` must exceed that number.
    """
    n_rows = len(fingerprints)
    rows, positions = np.nonzero(_to_byte_matrix(masks) == 0)
    terms_per_row = len(rows) // n_rows
    tile_ids = bounds_to_segment_ids(run_bounds(tiles))
    terms = (tile_ids[rows] * BYTES + positions) * 256 + _to_byte_matrix(fingerprints)[
        rows, positions
    ]
    order = np.argsort(terms, kind="stable")
    postings = rows[order]
    # For each row and indexed byte, find the offset and length of the rest of its posting list.
    starts = (np.argsort(order) + 1).reshape(n_rows, terms_per_row)
    lengths = (
        np.searchsorted(terms[order], terms, "right").reshape(n_rows, terms_per_row)
        - starts
    )
    posting_counts = lengths.sum(axis=1)
    for probes in slice_by_budget(posting_counts, _TALLIES_AT_ONCE):
        left = np.repeat(np.arange(probes.start, probes.stop), posting_counts[probes])
        right = postings[concat_ranges(starts[probes].ravel(), lengths[probes].ravel())]
        pairs, n_shared = np.unique(left * n_rows + right, return_counts=True)
        yield np.divmod(pairs[n_shared + BYTES - terms_per_row >= min_shared], n_rows)


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, BYTES)


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rebatch the three input columns so that no tile is split across batches."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        combined = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(
            combined, [np.searchsorted(combined[0], combined[0, -1])]
        )
        if complete.size:
            yield complete
    if pending.size:
        yield pending


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a depth-one union-find forest and return each row's lowest connected index."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
