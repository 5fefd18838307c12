"""Detect benchmark contamination in training documents by winnowing, in pure Spark SQL.

Texts are ASCII-lowercased and split on non-alphanumeric ASCII characters. A *window* is a sequence
of consecutive words in a benchmark item; a shorter item forms a single window. In each window, only
the k-gram with the minimum hash is kept as a fingerprint (Schleimer et al., "Winnowing: Local
Algorithms for Document Fingerprinting", 2003). The selection depends only on the window, so any
document containing that window has the same fingerprint. Candidates are joined on fingerprint, then
extended in both directions by comparing the actual words, so there are no false negatives and hash
collisions cannot cause false positives.

No text is shuffled as long as the benchmark fingerprints are small enough to broadcast.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    array_position,
    array_remove,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    greatest,
    least,
    lit,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from cardwatch.llm.corpus import ROW_KEY, join_lookup, wrap_with_row_key, row_key

WINDOW_WORDS = 10
GRAM_WORDS = 6

_SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Measure each document's overlap with a ``benchmark`` of ``item_id`` and ``text``.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a matching window), ``spans``
    (maximal runs of those words, as ``start`` and exclusive ``end``) and the sorted ``item_ids``.

    Null and empty texts have no words and never match. Duplicate items count once. Items with a
    null ID still match but are omitted from ``item_ids``. Duplicate documents each produce a row.
    ``gram_words`` only affects performance.
    """
    word_counts = docs.select(
        *row_key(), "doc_id", size(_split_words(col("text"))).alias("n_words")
    )
    hits = _find_contaminated_spans(docs, benchmark, window_words, gram_words)
    n_hit = aggregate(
        "spans", lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    return word_counts.join(hits, ROW_KEY, "left").select(
        "doc_id",
        col("n_words").cast("long"),
        zeroifnull(n_hit).cast("long").alias("n_hit"),
        coalesce("spans", array()).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop documents containing a benchmark window. Other rows, even duplicates, are unchanged."""
    hits = _find_contaminated_spans(docs, benchmark, window_words, gram_words).select(
        *ROW_KEY
    )
    return join_lookup(wrap_with_row_key(docs), hits, ROW_KEY, "left_anti").select(
        "row.*"
    )


def _find_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the row key, ``spans`` and ``item_ids`` of each contaminated document."""
    if min(window_words, gram_words) < 1:
        raise ValueError("Windows and grams must have at least one word")
    gram_words = min(gram_words, window_words)
    items = _prepare_benchmark_items(benchmark, window_words)
    widths = [width for (width,) in items.select("width").distinct().collect()] or [
        window_words
    ]
    texts = docs.select(*row_key(), _lowercase_words().alias("words"))
    texts = texts.withColumn("width", explode(lit(sorted(widths))))

    # Short items must match in full, so their first fingerprint is sufficient.
    item_fingerprints = _winnow_fingerprints(items, window_words, gram_words)
    item_fingerprints = item_fingerprints.where(
        (col("needed") == window_words) | (col("window") == 0)
    ).select(
        "fingerprint",
        "item_id",
        "needed",
        col("before").alias("item_before"),
        col("onward").alias("item_onward"),
    )
    doc_fingerprints = _winnow_fingerprints(texts, window_words, gram_words).drop(
        "window"
    )
    candidates = join_lookup(
        doc_fingerprints, item_fingerprints.distinct(), ["fingerprint"]
    ).select(
        *ROW_KEY,
        "item_id",
        "needed",
        (col("at") - _common_prefix_length("before", "item_before")).alias("start"),
        (col("at") + _common_prefix_length("onward", "item_onward")).alias("end"),
    )
    meets_min_length = col("end") - col("start") >= col("needed")
    hits = candidates.groupBy(*ROW_KEY).agg(
        collect_set(when(meets_min_length, struct("start", "end"))).alias("spans"),
        sort_array(collect_set(when(meets_min_length, col("item_id")))).alias(
            "item_ids"
        ),
    )
    return _merge_spans(hits.where(size("spans") > 0))


def _prepare_benchmark_items(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each item's ``words``, minimum match length (``needed``) and winnowing ``width``.

    Documents are winnowed once per distinct width, so short items round down to a power of two.
    """
    items = benchmark.select("item_id", _lowercase_words().alias("words")).where(
        size("words") > 0
    )
    widths = [window_words, *(2**power for power in range(window_words.bit_length()))]
    valid_widths = (when(size("words") >= width, width) for width in widths)
    min_length = least(size("words"), lit(window_words))
    return items.withColumns({"needed": min_length, "width": greatest(*valid_widths)})


def _winnow_fingerprints(
    texts: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Select fingerprints by winnowing ``words`` with sliding windows of size ``width``.

    Returns one row per selected k-gram: its ``fingerprint``, the first ``window`` to select it, its
    position (``at``), the preceding words in reverse order (``before``) and the words starting at
    that position (``onward``).
    """
    max_offset = window_words - gram_words
    gram_size = least("width", lit(gram_words))
    last_offset = col("width") - gram_size
    gram_starts = sequence(lit(1), size("words") - gram_size + 1)
    hashes = transform(
        gram_starts, lambda start: xxhash64(F.slice("words", start, gram_size))
    )
    hashed = texts.withColumn("hashes", when(size("words") >= col("width"), hashes))
    # Whole-stage codegen fuses everything from here to the join, so the arrays are never copied.
    last_window = array_size("hashes") - last_offset - 1
    windows = hashed.withColumn("window", explode(sequence(lit(0), last_window)))

    def hash_at(offset: Column | int) -> Column:
        return get("hashes", col("window") + offset)

    # The selection only changes when the previous minimum slides out or a smaller hash slides in.
    overlap = (
        when(last_offset > offset, hash_at(offset))
        for offset in range(max(max_offset, 2))
    )
    overlap_min = least(*overlap)
    is_duplicate = (hash_at(-1) > overlap_min) & (hash_at(last_offset) >= overlap_min)
    window_hashes = F.slice("hashes", col("window") + 1, last_offset + 1)
    selected = windows.where(~coalesce(is_duplicate, lit(False)))
    selected = selected.withColumn("fingerprint", array_min(window_hashes))
    offset = array_position(window_hashes, col("fingerprint")).cast("int") - 1
    with_position = selected.withColumn("at", col("window") + offset)
    lookback = least("at", lit(max_offset))
    context = {
        "before": reverse(F.slice("words", col("at") - lookback + 1, lookback)),
        "onward": F.slice("words", col("at") + 1, window_words),
    }
    return with_position.withColumns(context).drop("words", "width", "hashes")


def _common_prefix_length(left_col: str, right_col: str) -> Column:
    """Return the length of the common prefix of two word arrays."""
    matches = zip_with(left_col, right_col, lambda left, right: left.eqNullSafe(right))
    return array_position(array_append(matches, False), False).cast("int") - 1


def _merge_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans, sorting starts and ends separately to find the gaps."""
    bounds = hits.withColumns(
        {field: sort_array(f"spans.{field}") for field in ("start", "end")}
    )

    def has_gap_before(index: Column) -> Column:
        return coalesce(get("end", index - 1) < get("start", index), lit(True))

    starts = F.filter("start", lambda _, index: has_gap_before(index))
    ends = F.filter("end", lambda _, index: has_gap_before(index + 1))
    spans = arrays_zip(starts.alias("start"), ends.alias("end"))
    return bounds.select(*ROW_KEY, spans.alias("spans"), "item_ids")


def _lowercase_words() -> Column:
    return _split_words(translate("text", ascii_uppercase, ascii_lowercase))


def _split_words(text: Column) -> Column:
    return array_remove(split(coalesce(text, lit("")), _SEPARATORS), "")
