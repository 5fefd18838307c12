r"""Pre-tokenization for byte-level BPE: split texts into words that are encoded independently.

This is a vectorized equivalent of the standard pre-tokenization pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import re
import sys
import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from tokenizers.pre_tokenizers import ByteLevel

from cardwatch.llm.batches import lengths_to_bounds, from_raw_bytes, to_raw_bytes

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SYMBOL, _SPACE, _LETTER, _NUMBER = range(4)


@dataclass(frozen=True)
class WordSplitter:
    """Pre-tokenizer with a character class table and a pattern for added tokens to keep intact."""

    kinds: np.ndarray
    added: re.Pattern[str]

    @classmethod
    def around(cls, added_tokens: Iterable[str]) -> WordSplitter:
        longest_first = sorted(added_tokens, key=len, reverse=True)
        pattern = "|".join(map(re.escape, longest_first)) or "(?!)"
        return cls(_classify_characters(), re.compile(pattern))

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words as bytes and the word count per text. Texts must not be null."""
        strings = texts.to_pylist()
        bounds = lengths_to_bounds(np.array([len(text) for text in strings]))
        # Pad the end so that lookahead stays in bounds.
        codepoints = np.frombuffer(
            "".join([*strings, "\0" * 3]).encode("utf-32-le"), "<u4"
        )
        is_boundary, in_added_token = np.zeros((2, len(codepoints)), bool)
        is_boundary[bounds] = True
        for offset, text in zip(bounds.tolist(), strings):
            for match in self.added.finditer(text):
                start = offset + match.start()
                end = offset + match.end()
                is_boundary[start] = is_boundary[end] = in_added_token[
                    start + 1 : end
                ] = True

        starts = np.flatnonzero(
            (self._word_starts(codepoints, is_boundary) & ~in_added_token)[
                : bounds[-1] + 1
            ]
        )
        data, _ = to_raw_bytes(texts)
        byte_offsets = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
        return from_raw_bytes(data, byte_offsets[starts]), np.diff(
            np.searchsorted(starts, bounds)
        )

    def _word_starts(
        self, codepoints: np.ndarray, is_boundary: np.ndarray
    ) -> np.ndarray:
        """Return a mask of word starts. ``is_boundary`` marks where a new word must start."""
        kinds = self.kinds.take(codepoints)
        starts = is_boundary.copy()
        starts[1:] |= kinds[1:] != kinds[:-1]
        # A whitespace run's last character joins the next word if a space, or else is its own word.
        last_space = (kinds[:-1] == _SPACE) & (kinds[1:] != _SPACE) & ~is_boundary[1:]
        starts[:-1] |= last_space
        starts[1:] &= ~(last_space & (codepoints[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(starts & (codepoints == ord("'")))
        for suffix in _CONTRACTIONS:
            pos = apostrophes
            for offset, letter in enumerate(suffix, 1):
                pos = pos[
                    (codepoints[pos + offset] == ord(letter))
                    & ~is_boundary[pos + offset]
                ]
            starts[pos + 1], starts[pos + 1 + len(suffix)] = False, True
        return starts


def _classify_characters() -> np.ndarray:
    """Classify all code points. Newer letters and digits count only if ``tokenizers`` agrees."""
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    kinds = np.full(len(all_chars), _SYMBOL, np.uint8)
    for kind, pattern in {
        _SPACE: r"\p{White_Space}",
        _LETTER: r"\p{L}",
        _NUMBER: r"\p{N}",
    }.items():
        matches = regex.findall(pattern, all_chars)
        supported = (
            c
            for c in matches
            if unicodedata.category(c) != "Cn" or len(split(f"!{c}")) > 1
        )
        kinds[[ord(character) for character in supported]] = kind
    return kinds
