"""An exact edit-distance similarity join that avoids comparing all pairs.

Each distinct text gets signatures such that any two texts within two edits share at least one. The
full edit distance is computed only for candidate pairs that share a signature.

* Short texts use their deletion neighbourhood: all variants with up to two characters deleted
  (Bocek et al., "Fast Similarity Search in Large Dictionaries", 2007). Common suffixes do not cause
  collisions.
* The neighbourhood grows quadratically with length, so long texts are split into three segments
  instead. Two edits leave one segment intact, shifted by at most two positions (Li et al.,
  "Pass-Join", 2011).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    explode,
    floor,
    greatest,
    levenshtein,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from cardwatch.operators.skew import find_hot_keys, salted_join
from cardwatch.sources.tables import materialize

MAX_EDITS = 2

_SHORT_TEXT = 32
_ROWS_PER_TILE = 1_000


def find_similar_pairs(
    rows: DataFrame, id_column: str, block: Sequence[str], text: str
) -> DataFrame:
    """Return all row pairs with equal ``block`` columns whose ``text`` is within two ``edits``.

    Each pair is returned as the structs ``a`` and ``b``, where ``a`` has the smaller id.
    """
    rows = rows.select(
        struct(*rows.columns).alias("row"), struct(*block).alias("block"), text
    )
    rows = rows.withColumnRenamed(text, "text")
    hot_blocks = find_hot_keys(rows, ["block"])
    multi_row_blocks = rows.groupBy("block").count().where(col("count") > 1)
    rows = materialize(
        salted_join(rows, multi_row_blocks, ["block"], "left_semi", hot_blocks), "fuzzy"
    )

    num_tiles = ceil(count("*") / _ROWS_PER_TILE).cast("int")
    spellings = rows.groupBy("block", "text").agg(num_tiles.alias("tiles"))
    exact_matches = spellings.selectExpr("block", "text", "text AS other", "0 AS edits")
    matches = exact_matches.unionByName(_find_similar_spellings(spellings))

    # Salt rows with the same spelling into tiles to spread large groups across tasks.
    hot_spellings = find_hot_keys(rows, ["block", "text"])
    rows_with_tiles = salted_join(rows, spellings, ["block", "text"], hot=hot_spellings)
    right = rows_with_tiles.select(
        "block",
        col("text").alias("other"),
        pmod(F.hash("row"), "tiles").alias("tile"),
        col("row").alias("other_row"),
    )
    matches_with_tiles = matches.join(
        spellings.withColumnRenamed("text", "other"), ["block", "other"]
    )
    left = salted_join(rows, matches_with_tiles, ["block", "text"], hot=hot_spellings)
    left = left.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))

    is_ordered = col(f"row.{id_column}") < col(f"other_row.{id_column}")
    pairs = left.join(right, ["block", "other", "tile"]).where(
        is_ordered | (col("edits") > 0)
    )
    return pairs.select(
        when(is_ordered, col("row")).otherwise(col("other_row")).alias("a"),
        when(is_ordered, col("other_row")).otherwise(col("row")).alias("b"),
        "edits",
    )


def _find_similar_spellings(spellings: DataFrame) -> DataFrame:
    """Return the unique pairs of different spellings in each block that are within ``MAX_EDITS``."""
    length = F.length("text")
    short_signatures = _deletion_signatures(
        spellings.where(length <= _SHORT_TEXT + MAX_EDITS)
    )
    long_signatures = _segment_signatures(spellings.where(length > _SHORT_TEXT))
    signatures = materialize(
        short_signatures.union(long_signatures).distinct(), "signatures"
    )
    join_keys = ["signature", "block"]
    shared_signatures = signatures.groupBy(*join_keys).count().where(col("count") > 1)
    signatures = materialize(
        salted_join(signatures, shared_signatures, join_keys), "signatures"
    )

    # As in the row join, salt texts with the same signature into tiles.
    num_tiles = ceil(col("count") / _ROWS_PER_TILE).cast("int")
    left = signatures.select(
        *join_keys, "text", explode(sequence(lit(0), num_tiles - 1)).alias("tile")
    )
    right = signatures.select(
        *join_keys, "text", pmod(F.hash("text"), num_tiles).alias("tile")
    )
    # Force a sort-merge join: a broadcast would keep all tiles of a text in the task that read it.
    right = right.withColumnRenamed("text", "other").hint("merge")
    return (
        left.join(right, [*join_keys, "tile"])
        .where(col("text") < col("other"))
        .select(
            "block",
            "text",
            "other",
            levenshtein("text", "other", MAX_EDITS).alias("edits"),
        )
        .where(col("edits") >= 0)
        .distinct()
    )


def _deletion_signatures(spellings: DataFrame) -> DataFrame:
    """Hash the text with each pair of positions deleted. Positions past the end delete nothing."""
    first = col("first")
    second = col("second")
    end = F.length("text") + 2
    variant = concat(
        substring("text", 1, first - 1),
        substring("text", first + 1, second - first - 1),
        substring("text", second + 1, end),
    )
    return (
        spellings.withColumn("first", explode(sequence(lit(1), end - 1)))
        .withColumn("second", explode(sequence(first + 1, end)))
        .select("block", "text", xxhash64(variant).alias("signature"))
    )


def _segment_signatures(spellings: DataFrame) -> DataFrame:
    """Hash three segments at every allowed shift, for match lengths up to two characters shorter."""
    segment_length = floor(col("length") / (MAX_EDITS + 1)).cast("int")
    start = greatest(col("part") * segment_length + col("shift") + 1, lit(1))
    signature = xxhash64("length", "part", substring("text", start, segment_length))
    match_lengths = sequence(F.length("text") - MAX_EDITS, F.length("text"))
    return (
        spellings.withColumn("length", explode(match_lengths))
        .withColumn("part", explode(lit(list(range(MAX_EDITS + 1)))))
        .withColumn("shift", explode(lit(list(range(-MAX_EDITS, MAX_EDITS + 1)))))
        .select("block", "text", signature.alias("signature"))
    )
