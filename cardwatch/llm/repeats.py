"""Deduplicate passages across documents with seed-and-extend matching, keeping the earliest.

Texts are split into words on ASCII whitespace, and words are compared exactly. A *window* is
``min_words`` consecutive words of one document.

1. **Seed.** In each window, the ``seed_words``-gram with the minimum hash is an *anchor*.
   Identical windows select the same anchor, and only about a quarter of all n-grams are selected.
2. **Join.** Each occurrence of an anchor is paired only with its first occurrence, so the number
   of pairs is linear rather than quadratic in the number of documents sharing a passage.
3. **Extend.** Each pair is compared word by word in both directions, on blocks of bounded length.
4. **Resolve.** A window may share only its anchor with the first occurrence, yet fully match a
   third document. These few windows are matched with each other by full text, so none is missed.
5. **Merge.** Matches that are contiguous across blocks are merged.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from cardwatch.llm import seeds
from cardwatch.llm.corpus import (
    ROW_KEY,
    rank_to_doc_id,
    skew_join,
    wrap_with_row_key,
    row_key,
    store_step,
    with_group_first,
)

MIN_WORDS = 13
SEED_WORDS = 7


def find_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Find passages of at least ``min_words`` that also occur in a document with a smaller id.

    Each row has ``doc_id``, the word offsets ``start`` and ``end`` (exclusive), and the earlier
    occurrence: ``source_id`` and ``source_start``. Together the rows cover exactly the windows that
    occur in an earlier document. Passages from different sources may overlap. Passages that recur
    only within one id are ignored, and duplicate rows are reported once. ``seed_words`` does not
    affect coverage; raise it if many n-grams of that length recur by chance.
    """
    return _find_repeat_spans(docs, min_words, seed_words).select(
        rank_to_doc_id("doc_rank").alias("doc_id"),
        "start",
        "end",
        rank_to_doc_id("source_rank").alias("source_id"),
        "source_start",
    )


def cut_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for each row.

    Windows are matched against the original input. Remaining words keep the whitespace that
    followed them. A text without repeats, including a null or empty one, is returned unchanged.
    """
    return _with_cut_text(docs, min_words, seed_words).select("row.doc_id", "cut.*")


def remove_repeats(
    docs: DataFrame, min_words: int = MIN_WORDS, seed_words: int = SEED_WORDS
) -> DataFrame:
    """Remove repeated passages as in ``cut_repeats``, and drop documents that lose every word.

    If an ``n_chars`` column exists, it is recomputed for rows whose text changed.
    """
    is_changed = col("cut.n_removed") > 0
    row = col("row").withField("text", col("cut.text"))
    if "n_chars" in docs.columns:
        length = F.length("cut.text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", when(is_changed, length).otherwise(col("row.n_chars"))
        )
    is_fully_removed = is_changed & (col("cut.n_removed") == col("cut.n_words"))
    # A filter would be pushed below the projection and run the UDF twice on every text.
    retained_row = explode(when(~is_fully_removed, array(row))).alias("kept")
    return (
        _with_cut_text(docs, min_words, seed_words)
        .select(retained_row)
        .select("kept.*")
    )


def _with_cut_text(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    spans = _find_repeat_spans(docs, min_words, seed_words).groupBy(*ROW_KEY)
    spans = store_step(
        spans.agg(collect_list(struct("start", "end")).alias("spans")), "spans"
    )
    cut_udf = arrow_udf(seeds.cut_spans, from_arrow_type(seeds.CUT_TEXT_TYPE))
    joined_df = wrap_with_row_key(docs).join(spans, ROW_KEY, "left")
    return joined_df.select(
        "row", cut_udf("row.text", "spans.start", "spans.end").alias("cut")
    )


def _find_repeat_spans(docs: DataFrame, min_words: int, seed_words: int) -> DataFrame:
    if min(min_words, seed_words) < 1:
        raise ValueError("Windows and seeds must have at least one word")
    length_kwargs = {"min_words": min_words, "seed_words": min(seed_words, min_words)}
    blocks_df = docs.select(*row_key(), "text").mapInArrow(
        partial(seeds.seed_blocks, **length_kwargs),
        from_arrow_schema(seeds.BLOCK_SCHEMA),
    )
    # Block ids increase within each document. Materialising them keeps them stable across retries.
    blocks_df = store_step(
        blocks_df.withColumn("block", monotonically_increasing_id()), "blocks"
    )
    pairs_df = store_step(
        _find_candidate_block_pairs(blocks_df, min_words), "block-pairs"
    )
    extensions_df = _with_excerpts(pairs_df, blocks_df, min_words).mapInArrow(
        partial(seeds.extend_seeds, **length_kwargs),
        from_arrow_schema(seeds.EXTENSION_SCHEMA),
    )
    extensions_df = store_step(extensions_df, "extensions")
    matches_df = extensions_df.where(isnull("window")).drop("window")
    return _merge_adjacent_matches(
        matches_df.unionByName(
            _resolve_unmatched_windows(extensions_df.where(isnotnull("window")))
        )
    )


def _find_candidate_block_pairs(blocks: DataFrame, min_words: int) -> DataFrame:
    """Return the seed offsets ``at`` and ``source_at`` for each ``block`` and ``source_block``.

    A seed is listed in ``contested`` if its anchor occurs more than twice.
    """
    # There is about one row per four corpus words, so pack block id and offset into one integer.
    stride = seeds.BLOCK_WORDS + min_words
    occurrences_df = blocks.select(
        "doc_rank", "block", inline(arrays_zip("anchor", "at"))
    )
    occurrences_df = occurrences_df.selectExpr(
        "anchor", "doc_rank", f"block * {stride} + at AS place"
    )
    ranked_df = with_group_first(occurrences_df, "anchor", ["doc_rank", "place"])
    repeats_df = ranked_df.where(col("place") != col("first.place")).selectExpr(
        f"place div {stride} AS block",
        f"int(place % {stride}) AS at",
        f"first.place div {stride} AS source_block",
        f"int(first.place % {stride}) AS source_at",
        "group_rows",
    )
    # A block's seeds are scattered across partitions, so map-side aggregation would not help.
    pairs_df = (
        repeats_df.repartition("block")
        .groupBy("block", "source_block")
        .agg(
            collect_list(struct("at", "source_at")).alias("seeds"),
            collect_list(when(col("group_rows") > 2, col("at"))).alias("contested"),
        )
    )
    return pairs_df.select(
        "block", "source_block", "seeds.at", "seeds.source_at", "contested"
    )


def _with_excerpts(pairs: DataFrame, blocks: DataFrame, min_words: int) -> DataFrame:
    """Join both excerpts to each pair, trimming the source to the range its seeds can extend to."""
    # Both joins use the same DataFrame so that Spark shuffles it only once.
    excerpts_df = blocks.drop("anchor", "at")
    by_source_df = pairs.withColumnsRenamed(
        {"block": "target", "source_block": "block"}
    )
    renames = {name: f"source_{name}" for name in excerpts_df.columns} | {
        "target": "block"
    }
    with_source_df = skew_join(by_source_df, excerpts_df, "block").withColumnsRenamed(
        renames
    )
    slice_start = greatest(array_min("source_at") - min_words, lit(0))
    # In a run of one repeated word, all seeds have the same source offset. Keep enough of the
    # source for the first seed to extend across the whole run.
    run_end = array_min("source_at") + array_max("at") - array_min("at")
    slice_length = greatest(array_max("source_at"), run_end) + min_words - slice_start
    source_words = F.slice(split("source_excerpt", " "), slice_start + 1, slice_length)
    trimmed_cols = {
        "shift": zip_with(
            "source_at", "at", lambda source_pos, pos: source_pos - slice_start - pos
        ),
        "source_first_word": col("source_first_word") + slice_start,
        "source_excerpt": array_join(source_words, " "),
    }
    return with_source_df.withColumns(trimmed_cols).join(excerpts_df, "block")


def _resolve_unmatched_windows(windows: DataFrame) -> DataFrame:
    """Find duplicates among the windows that did not match their anchor's first occurrence."""
    windows = windows.select(*ROW_KEY, "start", "end", "window")
    ranked_df = with_group_first(windows, "window", ["doc_rank", "start"])
    return ranked_df.where(col("first.doc_rank") < col("doc_rank")).select(
        *ROW_KEY,
        "start",
        "end",
        col("first.doc_rank").alias("source_rank"),
        col("first.start").alias("source_start"),
    )


def _merge_adjacent_matches(matches: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent matches that have the same source and relative offset."""
    alignment_cols = [*ROW_KEY, "source_rank", "shift"]
    window_spec = Window.partitionBy(*alignment_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    by_passage = (
        matches.repartition(*ROW_KEY)
        .withColumn("shift", col("source_start") - col("start"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("passage", count_if("after_gap").over(window_spec))
        .groupBy(*alignment_cols, "passage")
    )
    return by_passage.agg(
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        F.min("source_start").alias("source_start"),
    )
