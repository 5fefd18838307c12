"""Prefilter a large history table to the keys of a small batch before shuffling."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
)

from cardwatch.operators.skew import key_hash

_BITMAP_WORDS = 2**20


def build_key_prefilter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that keeps rows matching ``keys``, plus a few false positives.

    Key columns are matched by name. The keys are hashed into a bitmap (a single-hash Bloom filter)
    of at most ``_BITMAP_WORDS`` rows, so it can be broadcast regardless of the key count. With a
    million keys, the false positive rate is about 1 in 70.
    """
    hashed = key_hash(keys.columns)
    word_index = pmod(shiftright(hashed, 6), lit(_BITMAP_WORDS))
    mask = call_function(
        "shiftleft", lit(1).cast("long"), hashed.bitwiseAND(63).cast("int")
    )
    bitmap = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    is_set = (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) != 0)
    return lambda df: df.join(bitmap, is_set, "left_semi")
