"""Group near-duplicate documents by SimHash (Charikar, 2002).

Fingerprints are deduplicated first, so exact copies become a single entry. The distinct ones are
searched with the byte-position index of ``byte_index``. In a global index each posting list would
hold 1/256 of the corpus, so the index is partitioned without losing any pairs: fingerprints that
match in five bytes match in three bytes of one half, and each such combination defines a *bucket*.
Oversized buckets are split into slices, and each slice pair is compared in a bounded-size *tile*.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from cardwatch.llm.batches import make_text_udf
from cardwatch.llm.byte_index import BYTES, spanning_links
from cardwatch.llm.corpus import (
    ROW_KEY,
    rank_to_doc_id,
    join_lookup,
    wrap_with_row_key,
    row_key,
    store_step,
)
from cardwatch.operators.graph import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
SLICE_ROWS = 2048

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in more than half of its shingle hashes.

    The text is lower-cased (A-Z only) and split on ASCII whitespace. A shingle is ``shingle_words``
    words joined by spaces, or all the words if there are fewer, and is hashed with XXH64. Shingles
    are not deduplicated. A null text, or one without words, has the fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        text_bytes = texts.cast(pa.binary()).to_pylist()
        return pa.array(
            [_compute_fingerprint(value, shingle_words) for value in text_bytes],
            pa.int64(),
        )

    return make_text_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (its group's smallest id).

    Documents are linked if their fingerprints are within Hamming distance ``max_bits``, and each
    group is a connected component. Texts without words share a fingerprint, so they form a group
    too. Duplicate rows are preserved. ``component_id`` is null only if all the group's ids are.
    """
    return _assign_groups(docs, shingle_words, max_bits).select(
        rank_to_doc_id("doc_rank").alias("doc_id"),
        "fingerprint",
        rank_to_doc_id("first.doc_rank").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """Keep exactly one row per group, unchanged: the one with the smallest id.

    If several rows have that id, including exact duplicates, a content hash breaks the tie. Those
    duplicates are reduced map-side, and no other text is shuffled as long as the keys to drop are
    small enough to broadcast.
    """
    is_canonical = (struct(*ROW_KEY) == col("first")).alias("leads")
    key_counts_df = (
        _assign_groups(docs, shingle_words, max_bits)
        .groupBy(*ROW_KEY, is_canonical)
        .count()
    )
    duplicate_keys_df = store_step(
        key_counts_df.where(~col("leads") | (col("count") > 1)), "duplicates"
    )
    keyed_df = wrap_with_row_key(docs)
    unaffected_df = join_lookup(
        keyed_df, duplicate_keys_df.select(*ROW_KEY), ROW_KEY, "left_anti"
    )
    tied_df = join_lookup(
        keyed_df,
        duplicate_keys_df.where("leads").select(*ROW_KEY),
        ROW_KEY,
        "left_semi",
    )
    canonical_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    return unaffected_df.unionByName(
        tied_df.groupBy(*ROW_KEY).agg(canonical_row)
    ).select("row.*")


def link_similar_fingerprints(
    fingerprints: DataFrame, max_bits: int = MAX_BITS, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Return edges (``one``, ``other``) spanning the connected components of similar fingerprints.

    The input must be unique on ``fingerprint``. ``slice_rows`` affects only work distribution.
    """
    if not 0 <= max_bits < BYTES:
        raise ValueError(
            f"Fingerprints need not share a byte unless 0 <= max_bits < {BYTES}"
        )
    masks = array(*(lit(mask).cast("long") for mask in _bucket_masks(BYTES - max_bits)))
    entries_df = fingerprints.select("fingerprint", explode(masks).alias("mask"))
    entries_df = entries_df.withColumn(
        "bucket", col("fingerprint").bitwiseAND(col("mask"))
    )
    slice_counts_df = entries_df.groupBy("mask", "bucket").agg(
        ceil(count("*") / slice_rows).alias("slices")
    )
    entries_df = join_lookup(
        entries_df, slice_counts_df.where("slices > 1"), ["mask", "bucket"], "left"
    )

    num_slices = coalesce("slices", lit(1))
    slice_id = pmod(xxhash64("fingerprint"), num_slices)
    replicated_df = entries_df.withColumn(
        "other", explode(sequence(lit(0), num_slices - 1))
    )
    tile_id = xxhash64(
        "mask", "bucket", least(slice_id, "other"), greatest(slice_id, "other")
    )
    tiles_df = replicated_df.select(
        tile_id.alias("tile"), "mask", "fingerprint"
    ).repartition("tile")
    find_edges = partial(spanning_links, max_bits=max_bits)
    return tiles_df.sortWithinPartitions("tile").mapInArrow(
        find_edges, "one long, other long"
    )


def _assign_groups(docs: DataFrame, shingle_words: int, max_bits: int) -> DataFrame:
    """Return each row's key and ``fingerprint``, with its group's smallest key as ``first``."""
    fingerprints_df = docs.select(
        *row_key(), simhash("text", shingle_words).alias("fingerprint")
    )
    fingerprints_df = store_step(fingerprints_df, "fingerprints")
    distinct_df = store_step(
        fingerprints_df.select("fingerprint").distinct(), "fingerprints"
    )
    components_df = connected_components(
        link_similar_fingerprints(distinct_df, max_bits)
    )
    joined_df = join_lookup(
        fingerprints_df,
        components_df.toDF("fingerprint", "group"),
        ["fingerprint"],
        "left",
    )
    groups_df = store_step(
        joined_df.withColumn("group", coalesce("group", "fingerprint")), "groups"
    )
    key_struct = struct(*ROW_KEY)
    group_stats_df = groups_df.groupBy("group").agg(
        F.min(key_struct).alias("first"), count("*").alias("rows")
    )
    with_first_df = join_lookup(
        groups_df, group_stats_df.where(col("rows") > 1).drop("rows"), ["group"], "left"
    )
    return with_first_df.withColumn("first", coalesce("first", key_struct))


def _bucket_masks(min_shared_bytes: int) -> list[int]:
    """Return byte masks such that any ``min_shared_bytes`` bytes cover a mask plus another byte."""
    bytes_per_mask = min((min_shared_bytes + 1) // 2, min_shared_bytes - 1)
    halves = range(BYTES // 2), range(BYTES // 2, BYTES)
    subsets = {
        subset for half in halves for subset in combinations(half, bytes_per_mask)
    }
    byte_masks = (
        bytes(0xFF * (pos in subset) for pos in range(BYTES)) for subset in subsets
    )
    return sorted(int.from_bytes(mask, signed=True) for mask in byte_masks)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(_HASH_SEED))
    bit_counts = np.zeros(8 * BYTES, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(
            -1, len(bit_counts)
        )
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
        num_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), signed=True
    )
