"""Spark column functions for byte-level BPE encoding and decoding.

A tokenizer file's merge rules are compiled once into an automaton (see ``bpe_automaton``), which
is serialized with the tasks. No shuffle is required.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from cardwatch.llm.batches import (
    slice_by_budget,
    lengths_to_bounds,
    lists,
    make_text_udf,
    iter_text_slices,
)
from cardwatch.llm.bpe_automaton import TokenAutomaton
from cardwatch.llm.bpe_words import WordSplitter

_BATCH_BYTES = 2**23
_BATCH_TOKENS = 2**19


@dataclass(frozen=True)
class BytePairCodec:
    """A byte-level BPE tokenizer whose ids and decoded text match the ``tokenizers`` library.

    Attributes:
        splitter: Pre-tokenizer that splits text into words and added tokens.
        automaton: Encodes a word as a path of token transitions.
        ids: The vocabulary id of each automaton token.
        added: The ids of added tokens, such as an end-of-text marker, which are matched verbatim.
        labels: The token bytes for each id, followed by an empty entry for unknown ids.
    """

    splitter: WordSplitter
    automaton: TokenAutomaton
    ids: np.ndarray
    added: dict[str, int]
    labels: pa.Array

    @classmethod
    def from_file(cls, path: str | Path) -> BytePairCodec:
        """Compile a ``tokenizers`` JSON file, ignoring its truncation and padding settings."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_spec(spec)
        to_latin1 = _build_byte_unicode_map()

        def to_bytes(token: str) -> bytes:
            return token.translate(to_latin1).encode("latin-1")

        model = spec["model"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        automaton = TokenAutomaton.compile(
            [(to_bytes(left), to_bytes(right)) for left, right in pairs]
        )
        added = {token["content"]: token["id"] for token in spec["added_tokens"]}
        vocab = {
            to_bytes(token): n
            for token, n in model["vocab"].items()
            if token not in added
        }
        if missing := set(automaton.labels) - {b"", *vocab}:
            raise ValueError(f"The vocabulary has no id for {min(missing)!r}")
        vocab_ids = np.array(
            [vocab.get(label, -1) for label in automaton.labels], np.int32
        )
        id_to_bytes = {n: label for label, n in vocab.items()} | {
            n: t.encode() for t, n in added.items()
        }
        labels = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 2)], pa.binary()
        )
        return cls(WordSplitter.around(added), automaton, vocab_ids, added, labels)

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids without truncation. Null or empty text gives an empty array."""
        return make_text_udf(self._encode, "array<int>", _BATCH_BYTES)(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to text, including added tokens.

        Null and unknown ids are skipped, and a null array decodes to an empty string. Invalid
        UTF-8 bytes become the Unicode replacement character.
        """
        labels = self.labels

        def decode_batch(ids: pa.Array) -> pa.Array:
            return _decode(ids, labels)

        return arrow_udf(decode_batch, "string")(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one UDF, returning a struct of ``token_ids`` and ``decoded``.

        Selecting both through ``encode`` and ``decode`` would make Spark encode every text twice.
        """

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = self._encode(texts)
            fields = {"token_ids": ids, "decoded": _decode(ids, self.labels)}
            return pa.record_batch(fields).to_struct_array()

        return_type = "struct<token_ids array<int>, decoded string>"
        return make_text_udf(encode_and_decode, return_type, _BATCH_BYTES)(text)

    def _encode(self, texts: pa.Array) -> pa.Array:
        """Encode a batch of texts, running the automaton once per distinct word."""
        word_chunks, counts = zip(
            *(self.splitter.split(chunk) for _, chunk in iter_text_slices(texts))
        )
        words = pa.concat_arrays(word_chunks).dictionary_encode()
        tokens, bounds = self.automaton.paths(words.dictionary)
        added_ids = np.array(list(self.added.values()), np.int32)
        encodings = lists(np.arange(len(added_ids) + 1), added_ids), lists(
            bounds, self.ids[tokens]
        )
        added_tokens = pa.array(
            [token.encode() for token in self.added], pa.large_binary()
        )
        bpe_indices = len(added_ids) + np.arange(len(words.dictionary), dtype=np.int32)
        encoding_indices = pc.coalesce(
            pc.index_in(words.dictionary, added_tokens), bpe_indices
        )
        ids = pa.concat_arrays(encodings).take(encoding_indices.take(words.indices))
        return lists(
            ids.offsets.to_numpy()[lengths_to_bounds(np.concatenate(counts))],
            ids.values,
        )


def _decode(ids: pa.Array, labels: pa.Array) -> pa.Array:
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    slices = slice_by_budget(lengths, _BATCH_TOKENS)
    return pa.concat_arrays(
        [_decode_batch(ids[rows], lengths[rows], labels) for rows in slices]
    )


def _decode_batch(ids: pa.Array, lengths: np.ndarray, labels: pa.Array) -> pa.Array:
    unknown_id = len(labels) - 1
    flat_ids = ids.flatten().fill_null(unknown_id).to_numpy()
    token_bytes = labels.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    raw_texts = pc.binary_join(
        lists(lengths_to_bounds(lengths), token_bytes), b""
    ).to_pylist()
    return pa.array([text.decode(errors="replace") for text in raw_texts], pa.string())


def _validate_byte_level_spec(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(model.get(option) for option in model_options),
        *(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        ),
    ]
    if any(unsupported):
        raise ValueError(
            "Only byte-level BPE with the usual split and no normalizer is supported"
        )


def _build_byte_unicode_map() -> dict[int, int]:
    """Map code points from U+0100 up to the non-printable bytes they encode in tokenizer files."""
    non_printable = (
        value
        for value in range(256)
        if value == ord(" ") or not chr(value).isprintable()
    )
    return dict(enumerate(non_printable, 0x100))
