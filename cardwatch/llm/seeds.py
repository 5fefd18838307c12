"""Executor-side steps of passage deduplication: select seeds, extend them and remove spans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view

from cardwatch.llm.batches import (
    Words,
    lengths_to_bounds,
    lists,
    concat_ranges,
    run_bounds,
    split_words,
    iter_text_slices,
)

BLOCK_WORDS = 128

BLOCK_SCHEMA = pa.schema(
    {
        "doc_rank": pa.int64(),
        "text_hash": pa.int64(),
        "first_word": pa.int32(),
        "excerpt": pa.string(),
        "anchor": pa.list_(pa.int64()),
        "at": pa.list_(pa.int32()),
    }
)
#: Each row is either a match with its source or a ``window`` of words with an unresolved source.
EXTENSION_SCHEMA = pa.schema(
    {
        "doc_rank": pa.int64(),
        "text_hash": pa.int64(),
        "start": pa.int32(),
        "end": pa.int32(),
        "source_rank": pa.int64(),
        "source_start": pa.int32(),
        "window": pa.string(),
    }
)
CUT_TEXT_TYPE = pa.struct(
    {"text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()}
)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PAIR_BATCH_SIZE = 1024


def seed_blocks(
    batches: Iterable[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Split documents into ``BLOCK_SCHEMA`` rows: seeds and an excerpt covering their windows."""
    for batch in batches:
        for rows, texts in iter_text_slices(batch["text"]):
            words = split_words(texts)
            positions, anchors = winnow(words, min_words, seed_words)
            doc_idx = np.searchsorted(words.bounds, positions, "right") - 1
            block_bounds = run_bounds(
                positions - (positions - words.bounds[doc_idx]) % BLOCK_WORDS
            )
            doc_idx = doc_idx[block_bounds[:-1]]
            first_pos = positions[block_bounds[:-1]]
            last_pos = positions[block_bounds[1:] - 1]
            starts = np.maximum(
                first_pos - (min_words - seed_words), words.bounds[doc_idx]
            )
            lengths = (
                np.minimum(last_pos + min_words, words.bounds[doc_idx + 1]) - starts
            )
            excerpt_words = words.distinct.take(
                words.codes[concat_ranges(starts, lengths)]
            ).cast(pa.string())
            columns = [
                batch["doc_rank"][rows].take(doc_idx),
                batch["text_hash"][rows].take(doc_idx),
                pa.array(starts - words.bounds[doc_idx], pa.int32()),
                pc.binary_join(lists(lengths_to_bounds(lengths), excerpt_words), " "),
                lists(block_bounds, anchors),
                lists(
                    block_bounds,
                    (positions - np.repeat(starts, np.diff(block_bounds))).astype(
                        np.int32
                    ),
                ),
            ]
            yield pa.record_batch(columns, schema=BLOCK_SCHEMA)


def winnow(
    words: Words, min_words: int, seed_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the windows' minimum-hash n-grams (leftmost on ties)."""
    window_starts = concat_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - min_words + 1, 0)
    )
    if not len(window_starts):
        return window_starts, window_starts
    word_bytes = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
        words.codes
    ]
    ngram_hashes = np.zeros(len(word_hashes) - seed_words + 1, np.uint64)
    for offset in range(seed_words):
        ngram_hashes = (
            ngram_hashes * _HASH_MULTIPLIER
            + word_hashes[offset : offset + len(ngram_hashes)]
        )
    min_offsets = sliding_window_view(ngram_hashes, min_words - seed_words + 1).argmin(
        axis=1
    )
    min_positions = window_starts + min_offsets[window_starts]
    positions = min_positions[run_bounds(min_positions)[:-1]]
    return positions, ngram_hashes[positions].view(np.int64)


def extend_seeds(
    batches: Iterable[pa.RecordBatch], min_words: int, seed_words: int
) -> Iterator[pa.RecordBatch]:
    """Extend the seeds shared by each block and source block into ``EXTENSION_SCHEMA`` rows."""
    for batch in batches:
        for start in range(0, len(batch), _PAIR_BATCH_SIZE):
            columns = map(_to_pylist, batch.slice(start, _PAIR_BATCH_SIZE).columns)
            pairs = (dict(zip(batch.schema.names, values)) for values in zip(*columns))
            if rows := [
                row
                for pair in pairs
                for row in _extend_seeds(pair, min_words, seed_words)
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows))), schema=EXTENSION_SCHEMA
                )


def _to_pylist(column: pa.Array) -> list:
    """Convert a null-free column to a list; much faster than ``to_pylist`` for numeric lists."""
    values = column.to_numpy(zero_copy_only=False).tolist()
    return (
        [value.tolist() for value in values]
        if pa.types.is_list(column.type)
        else values
    )


def _extend_seeds(pair: dict, min_words: int, seed_words: int) -> Iterator[tuple]:
    words = pair["excerpt"].split(" ")
    source_words = pair["source_excerpt"].split(" ")
    doc_key = (pair["doc_rank"], pair["text_hash"])
    block_offset = pair["first_word"]
    match_end_by_shift: dict[int, int] = {}
    matched_windows: set[int] = set()

    def get_covering_windows(pos: int) -> range:
        return range(
            max(0, pos + seed_words - min_words), min(pos, len(words) - min_words) + 1
        )

    for pos, shift in sorted(zip(pair["at"], pair["shift"])):
        if pos < match_end_by_shift.get(shift, 0) or matched_windows.issuperset(
            get_covering_windows(pos)
        ):
            continue
        start = end = pos
        min_start = max(0, -shift)
        max_end = min(len(words), len(source_words) - shift)
        while start > min_start and words[start - 1] == source_words[start - 1 + shift]:
            start -= 1
        while end < max_end and words[end] == source_words[end + shift]:
            end += 1
        match_end_by_shift[shift] = end
        matched_windows.update(range(start, end - min_words + 1))
        if end - start >= min_words and pair["source_doc_rank"] < pair["doc_rank"]:
            source_start = pair["source_first_word"] + start + shift
            yield *doc_key, block_offset + start, block_offset + end, pair[
                "source_doc_rank"
            ], source_start, None

    if len(matched_windows) > len(words) - min_words:
        return
    for start in sorted(
        set().union(*map(get_covering_windows, pair["contested"])) - matched_windows
    ):
        window = " ".join(words[start : start + min_words])
        yield *doc_key, block_offset + start, block_offset + start + min_words, None, None, window


def cut_spans(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Remove word spans, which may overlap, producing one ``CUT_TEXT_TYPE`` struct per text."""
    for texts, starts, ends in batches:
        for rows, _ in iter_text_slices(texts):
            columns = (texts[rows].cast(pa.binary()), starts[rows], ends[rows])
            yield pa.array(
                map(_remove_spans, *(column.to_pylist() for column in columns)),
                CUT_TEXT_TYPE,
            )


def _remove_spans(
    text: bytes | None, starts: list[int] | None, ends: list[int] | None
) -> tuple:
    if not starts:
        return text, len((text or b"").split()), 0
    data = np.frombuffer(b" " + text, np.uint8)
    is_whitespace = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    word_starts = np.append(
        np.flatnonzero(is_whitespace[:-1] & ~is_whitespace[1:]), len(text)
    )
    n_words = len(word_starts) - 1
    segments, n_retained, cursor = [], 0, 0
    for start, end in [*sorted(zip(starts, ends)), (n_words, n_words)]:
        if start > cursor:
            segments.append(text[word_starts[cursor] : word_starts[start]])
            n_retained += start - cursor
        cursor = max(cursor, end)
    return b"".join(segments).rstrip(), n_words, n_words - n_retained
