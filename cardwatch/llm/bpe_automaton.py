"""Byte-pair encoding (BPE) as a deterministic finite automaton over tokens.

The automaton accepts exactly the token sequences that BPE can produce (Berglund, Martens and
van der Merwe, "Constructing a BPE Tokenization DFA", 2024). It starts as a single state with a
transition for every byte. Each merge of ``left`` and ``right``, in order, then adds a gadget:

* each state with a ``left`` transition gains one for the merged token, to the target of ``right``;
* ``left`` transitions are redirected to a copy of their target that has no ``right`` transition.

Exactly one segmentation of a word into tokens is then a valid path: its BPE encoding.

All transitions on a token share one target state, and most states accept most tokens. The
transition table is therefore stored as a target per token and, per state, the ranges of disallowed
tokens (gaps). Token IDs are assigned so that each token is followed by those that later inherit its
transitions, which lets each gadget add just one range.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from cardwatch.llm.batches import slice_by_budget, to_raw_bytes
from cardwatch.llm.trie import Trie

Merges = Sequence[tuple[bytes, bytes]]

START, NO_TOKEN = 0, -1
ALPHABET = [bytes([value]) for value in range(256)]
#: Longer words are encoded individually because they do not benefit from vectorization.
LONG_WORD_BYTES = 128

_BATCH_BYTES = 2**18


@dataclass(frozen=True)
class TokenAutomaton:
    """Compiled lookup tables for the BPE automaton.

    Attributes:
        labels: Bytes of each token; empty if the token is unreachable.
        sizes: Length of each token's label.
        targets: Target state of each token's transitions.
        gaps: Start and end offsets of the empty ranges in the flattened state-by-token table.
        trie: Trie used to match labels within a word.
        shorter: Longest token that is a proper prefix of each token, or ``NO_TOKEN``.
    """

    labels: list[bytes]
    sizes: np.ndarray
    targets: np.ndarray
    gaps: np.ndarray
    trie: Trie
    shorter: np.ndarray

    @classmethod
    def compile(cls, merges: Merges) -> TokenAutomaton:
        """Build the automaton. Each merge must create a new token from bytes or earlier tokens."""
        token_ids, target_gaps = _apply_gadgets(merges)
        vocab_size = len(ALPHABET) + len(merges)
        labels, states = [b""] * vocab_size, {(): START}
        targets = np.full(vocab_size, START)
        shorter = np.full(vocab_size, NO_TOKEN)
        for label, token in token_ids.items():
            labels[token] = label
            targets[token] = states.setdefault(target_gaps[label], len(states))
            prefixes = (label[:size] for size in reversed(range(len(label))))
            shorter[token] = next(
                (token_ids[p] for p in prefixes if p in token_ids), NO_TOKEN
            )
        gaps = np.concatenate(
            [state * vocab_size + np.array(row, int) for row, state in states.items()]
        )
        sizes = np.array([len(label) for label in labels])
        return cls(labels, sizes, targets, gaps, Trie.of(labels), shorter)

    def has_arc(self, state: np.ndarray | int, token: np.ndarray | int) -> np.ndarray:
        return (
            self.gaps.searchsorted(state * len(self.labels) + token, "right") % 2 == 0
        )

    def paths(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words, returning a flat array of token IDs and each word's offsets into it.

        Uses longest-match-first search with backtracking. Every prefix of a word also has a unique
        path, so a position is never revisited after backtracking from it and the runtime is linear.
        """
        data, bounds = to_raw_bytes(words)
        longest_match, output = np.full((2, len(data) + 1), NO_TOKEN, np.int32)
        for batch in slice_by_budget(np.diff(bounds), _BATCH_BYTES):
            offsets = bounds[batch.start : batch.stop + 1]
            for _, positions, tokens in self.trie.matches(
                data[offsets[0] : offsets[-1]], offsets - offsets[0]
            ):
                longest_match[offsets[0] + positions] = tokens
            starts = offsets[:-1]
            ends = offsets[1:]
            is_long = np.diff(offsets) > LONG_WORD_BYTES
            self._walk_together(starts[~is_long], ends[~is_long], longest_match, output)
            for start, end in zip(starts[is_long], ends[is_long]):
                self._walk(start, end, longest_match, output)
        last_bytes = np.flatnonzero(output != NO_TOKEN)
        return output[last_bytes], np.searchsorted(last_bytes, bounds)

    def _walk(
        self, start: int, end: int, longest_match: np.ndarray, output: np.ndarray
    ) -> None:
        """Encode one word, writing each token to ``output`` at the position of its last byte."""
        pos, token = start, longest_match[start]
        while pos < end:
            previous = output[pos - 1]
            if token == NO_TOKEN:
                output[pos - 1] = NO_TOKEN
                pos = pos - self.sizes[previous]
                token = self.shorter[previous]
            elif self.has_arc(START if pos == start else self.targets[previous], token):
                pos += self.sizes[token]
                output[pos - 1], token = token, longest_match[pos]
            else:
                token = self.shorter[token]

    def _walk_together(
        self,
        start: np.ndarray,
        end: np.ndarray,
        longest_match: np.ndarray,
        output: np.ndarray,
    ) -> None:
        """Encode a batch of words with a vectorized version of ``_walk``."""
        pos = start.copy()
        token = longest_match[start].astype(int)
        while len(active := np.flatnonzero(pos < end)):
            start = start[active]
            end = end[active]
            pos = pos[active]
            token = token[active]
            previous = output[pos - 1]
            state = np.where(pos == start, START, self.targets.take(previous))
            backtracking = np.flatnonzero(token == NO_TOKEN)
            advancing = np.flatnonzero((token != NO_TOKEN) & self.has_arc(state, token))

            output[pos[backtracking] - 1], token[backtracking] = (
                NO_TOKEN,
                previous[backtracking],
            )
            pos[backtracking] -= self.sizes[token[backtracking]]
            pos[advancing] += self.sizes[token[advancing]]
            output[pos[advancing] - 1] = token[advancing]
            token = self.shorter[token]
            token[advancing] = longest_match[pos[advancing]]


def _apply_gadgets(
    merges: Merges,
) -> tuple[dict[bytes, int], dict[bytes, tuple[int, ...]]]:
    """Return the ID and target-state gaps of each reachable token, both keyed by label."""
    subtree_sizes = _compute_subtree_sizes(merges)
    token_ids, subtree_end, next_id = {}, {}, 0
    for label in ALPHABET:
        token_ids[label] = next_id
        subtree_end[label] = next_id = next_id + subtree_sizes[label]
    target_gaps = dict.fromkeys(ALPHABET, ())
    for left, right in merges:
        if (
            left not in token_ids
            or right not in token_ids
            or _is_in_gap(target_gaps[left], token_ids[right])
        ):
            continue
        merged = left + right
        token_ids[merged], subtree_end[merged] = (
            subtree_end[left] - subtree_sizes[merged],
            subtree_end[left],
        )
        target_gaps[merged] = target_gaps[right]
        target_gaps[left] = _with_gap(
            target_gaps[left], token_ids[right], subtree_end[right]
        )
        subtree_end[left] = token_ids[merged]
    return token_ids, target_gaps


def _compute_subtree_sizes(merges: Merges) -> dict[bytes, int]:
    """Count the tokens that extend each token through merges, including the token itself."""
    sizes = dict.fromkeys(ALPHABET, 1)
    for left, right in merges:
        if left not in sizes or right not in sizes or left + right in sizes:
            raise ValueError(
                f"The merge of {left!r} and {right!r} is out of order or not new"
            )
        sizes[left + right] = 1
    for left, right in reversed(merges):
        sizes[left] += sizes[left + right]
    return sizes


def _is_in_gap(gaps: tuple[int, ...], token: int) -> bool:
    return bisect_right(gaps, token) % 2 == 1


def _with_gap(gaps: tuple[int, ...], start: int, end: int) -> tuple[int, ...]:
    low = bisect_left(gaps, start)
    high = bisect_right(gaps, end)
    new_bounds = tuple(
        bound for bound, index in ((start, low), (end, high)) if index % 2 == 0
    )
    return gaps[:low] + new_bounds + gaps[high:]
