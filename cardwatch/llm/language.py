"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary: plain excerpts of its documents that the
compressor can match against. A text is compressed with every dictionary and assigned the language
with the smallest output. Scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    desc,
    explode,
    isnotnull,
    least,
    length,
    lit,
    min_by,
    pmod,
    row_number,
    sequence,
    substring,
    transform,
    xxhash64,
)
from zstandard import ZstdCompressionParameters, ZstdCompressor

from cardwatch.llm.batches import iter_text_slices

UNDETERMINED = "und"
MAX_LANGUAGES = 200
EXCERPTS = 1024
EXCERPT_CHARS = 256
MIN_MARGIN = 0.05

_PREDICTION_TYPE = pa.struct(
    {
        "lang": pa.string(),
        "nearest": pa.string(),
        "margin": pa.float64(),
        "score": pa.float64(),
    }
)
# Compress in chunks; otherwise a long text would match against itself instead of the dictionary.
_PART_BYTES = 1024
# The fast preset leaves literals uncompressed, so only matches reduce the size. It can miss matches
# by chance, so a text without a decisive margin is recompressed with a more thorough search.
_COMPRESSION_PRESETS = (
    {"strategy": zstandard.STRATEGY_FAST, "target_length": 1},
    {"strategy": zstandard.STRATEGY_LAZY2, "search_log": 6, "chain_log": 18},
)
_DECISIVE_MARGIN_BYTES = 24
_ONLY_LETTERS = bytes(
    b if b >= 0x80 or chr(b).isalpha() else ord(" ") for b in range(256)
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language compression dictionaries, in descending order of language frequency."""

    dictionaries: dict[str, bytes]

    def identify(self, text: Column | str, min_margin: float = MIN_MARGIN) -> Column:
        """Return a struct column with the predicted language of each text as a whole.

        ``nearest`` is the language that compresses it best, with ties broken by language frequency.
        ``margin`` is the fraction of bytes saved over the runner-up, and ``score`` is its base-2
        softmax over the negated compressed sizes. ``lang`` is ``nearest``, or ``und`` if the margin
        is below ``min_margin``. If the text is null or has no letters, or the model has no
        languages, both language fields are ``und`` and both numeric fields are zero.
        """

        def identify_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            dictionaries = self.dictionaries.values()
            compressor_sets = [
                [_build_compressor(d, preset) for d in dictionaries]
                for preset in _COMPRESSION_PRESETS
            ]
            for batch in batches:
                texts = (
                    text
                    for _, chunk in iter_text_slices(batch)
                    for text in chunk.to_pylist()
                )
                predictions = [
                    self._guess(text, compressor_sets, min_margin) for text in texts
                ]
                yield pa.array(predictions, _PREDICTION_TYPE)

        return_type = "struct<lang string, nearest string, margin double, score double>"
        return arrow_udf(identify_batches, return_type)(text)

    def _guess(
        self, text: str, compressor_sets: list[list[ZstdCompressor]], min_margin: float
    ) -> tuple:
        languages = list(self.dictionaries)
        if not languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, UNDETERMINED, 0.0, 0.0
        if len(languages) == 1:
            return languages[0], languages[0], 1.0, 1.0
        content = _normalize_text(text)
        chunks = [
            content[i : i + _PART_BYTES] for i in range(0, len(content), _PART_BYTES)
        ]
        for compressors in compressor_sets:
            sizes = np.array(
                [sum(map(len, map(c.compress, chunks))) for c in compressors]
            )
            best, runner_up = np.argsort(sizes, kind="stable")[:2]
            if sizes[runner_up] - sizes[best] >= _DECISIVE_MARGIN_BYTES:
                break
        margin = 1 - sizes[best] / sizes[runner_up]
        score = 1 / np.exp2(sizes[best] - sizes).sum()
        predicted_lang = languages[best] if margin >= min_margin else UNDETERMINED
        return predicted_lang, languages[best], margin, score


def fit_language_model(
    docs: DataFrame,
    excerpts: int = EXCERPTS,
    excerpt_chars: int = EXCERPT_CHARS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build dictionaries from documents with a non-null ``lang`` and a letter in their ``text``.

    Each dictionary samples at most ``excerpts`` substrings of ``excerpt_chars`` characters, taking
    as few as possible per document. Sampling is by content hash, so duplicates count once. All
    dictionaries are shipped in the task closure, so exceeding ``max_languages`` raises ValueError.
    """
    counts_df = docs.where(isnotnull("lang")).groupBy("lang").count()
    doc_counts = dict(counts_df.orderBy(desc("count"), "lang").take(max_languages + 1))
    if len(doc_counts) > max_languages:
        raise ValueError(
            f"There are more than {max_languages} languages; raise max_languages"
        )

    train_df = docs.where(col("text").rlike(r"\p{L}")).select("lang", "text")
    train_df = train_df.join(broadcast(counts_df), "lang")
    train_df = train_df.withColumn("available", ceil(length("text") / excerpt_chars))
    first_index = F.hash("text").cast("long")
    n_per_doc = ceil(2 * excerpts / col("count"))
    indices = sequence(first_index, first_index + least("available", n_per_doc) - 1)

    def get_excerpt(index: Column) -> Column:
        start = pmod(index, "available") * excerpt_chars + 1
        return substring("text", start.cast("int"), excerpt_chars)

    excerpts_df = train_df.select(
        "lang", explode(transform(indices, get_excerpt)).alias("excerpt")
    )
    # Each task keeps the min-hash excerpt per bucket, so no partition receives an entire language.
    buckets = excerpts_df.groupBy(
        "lang", pmod(F.hash("excerpt"), lit(4 * excerpts)).alias("slot")
    )
    candidates_df = buckets.agg(min_by("excerpt", xxhash64("excerpt")).alias("excerpt"))
    rank = row_number().over(Window.partitionBy("lang").orderBy("slot"))
    sample_df = candidates_df.withColumn("place", rank).where(col("place") <= excerpts)
    samples: dict[str, list[bytes]] = {lang: [] for lang in doc_counts}
    for lang, _, excerpt in sorted(
        sample_df.select("lang", "place", "excerpt").collect()
    ):
        samples[lang].append(_normalize_text(excerpt))
    return LanguageModel(
        {lang: b"".join(parts) for lang, parts in samples.items() if parts}
    )


def _build_compressor(dictionary: bytes, preset: dict[str, int]) -> ZstdCompressor:
    params = ZstdCompressionParameters(
        min_match=4, hash_log=17, window_log=20, **preset
    )
    zstd_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    zstd_dict.precompute_compress(compression_params=params)
    return ZstdCompressor(dict_data=zstd_dict, compression_params=params)


def _normalize_text(text: str) -> bytes:
    """Normalise away case, digits and ASCII punctuation, which add little and break matches."""
    return b" ".join(
        [b"", *text.lower().encode().translate(_ONLY_LETTERS).split(), b""]
    )
