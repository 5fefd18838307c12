"""Helpers for processing Arrow text batches in size-limited chunks within a Spark task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 2**21


def slice_by_budget(costs: np.ndarray, budget: int) -> list[slice]:
    """Split items into contiguous slices, each costing under ``budget`` excluding its last item."""
    slice_ids = (np.cumsum(costs, dtype=np.int64) - costs) // budget
    return [
        slice(start, end) for start, end in pairwise(run_bounds(slice_ids).tolist())
    ]


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.append(np.flatnonzero(is_run_start), len(values))


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element covered by ``bounds``."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def lists(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of ``texts`` and their offsets. The input must have no nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_raw_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. This is the inverse of ``to_raw_bytes``."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[tuple[slice, pa.Array]]:
    """Yield ``(row_slice, texts)`` chunks of about ``slice_bytes`` bytes.

    Individual texts are never split, and nulls are replaced with empty strings.
    """
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    for row_slice in slice_by_budget(sizes, slice_bytes):
        yield row_slice, texts[row_slice].fill_null("")
    # Workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in size-limited chunks."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for _, chunk in iter_text_slices(texts, slice_bytes):
                yield func(chunk)

    return arrow_udf(process_batches, return_type)


class Words(NamedTuple):
    """Dictionary-encoded words. Text ``t`` is ``distinct[codes[bounds[t] : bounds[t + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the words of each text, given one value per distinct word."""
        num_texts = len(self.bounds) - 1
        return np.bincount(
            bounds_to_segment_ids(self.bounds), values[self.codes], num_texts
        ).astype(float)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. The input must have no nulls."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy().astype(np.int64)
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_code = encoded.dictionary.index("").as_py()
    if empty_code < 0:
        return Words(encoded.dictionary, codes, bounds)
    is_word = codes != empty_code
    distinct = pa.concat_arrays(
        [encoded.dictionary[:empty_code], encoded.dictionary[empty_code + 1 :]]
    )
    return Words(
        distinct,
        (codes - (codes > empty_code))[is_word],
        lengths_to_bounds(is_word)[bounds],
    )
