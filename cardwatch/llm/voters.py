"""Noisy labelling functions (voters) that vote on whether a text is toxic, or abstain."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cardwatch.llm.batches import Words
from cardwatch.llm.terms import TermCounts, find_terms, extract_letter_words

# Abusive words by category and language. A trailing * matches any suffix.
LEXICONS = {
    "insults": "idiot* moron* stupid* imbecile cretin* dumbass* loser losers halfwit* dimwit*",
    "contempt": "pathetic worthless disgusting despicable repulsive",
    "dehumanising": "scum scumbag* vermin subhuman* lowlife* degenerates",
    "profanity": "fuck* motherf* shitty shithead* bullshit asshole* bitch* bastard* wanker*",
    "german": "arschloc* vollidio* dummkopf abschaum missgeburt wichser hurensohn drecksau",
    "french": "connard* connasse* salope* crétin* abruti* enculé* imbécile* salaud*",
    "spanish": "gilipollas imbécil* estúpid* cabrón cabrones pendej* malparid* subnormal",
}
# Patterns for abusive phrases, and for anger, which is a much weaker signal.
ABUSE_PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such )?an? (?:fool|liar|disgrace|failure|pig)\b",
    "dismissal": r"(?i)\b(?:shut up|go to hell|drop dead|piss off|kill yourself|screw you)\b",
    "threat": r"(?i)\bi(?:'ll| will| am going to) (?:kill|hurt|destroy|strangle) you\b",
    "masked_profanity": r"(?i)\b(?:f[*#@]{1,2}c?k|sh[*#@!1]t|b[*#@!1]tch|a[*$]{2}hole)",
}
ANGER_PATTERNS = {"shouting": r"(?:\b[A-Z]{3,}[!,.]* +){5}", "exclaiming": r"[!?]{3}"}
COURTESY_PATTERN = (
    r"(?i)\b(?:thank you|kind regards|vielen dank|merci beaucoup|muchas gracias)\b"
)

_REPEATED_HITS_THRESHOLD = 3
_DENSE_SHARE, _STRAY_SHARE = 0.005, 0.002


@dataclass(frozen=True)
class VoterEnsemble:
    """One voter per lexicon and per pattern, plus four based on the total lexicon hit count."""

    lexicons: Mapping[str, Sequence[str]]

    @classmethod
    def standard(
        cls, extra_lexicons: Mapping[str, Sequence[str]] | None = None
    ) -> VoterEnsemble:
        built_in = {name: terms.split() for name, terms in LEXICONS.items()}
        return cls(built_in | dict(extra_lexicons or {}))

    @property
    def terms(self) -> list[str]:
        return sorted({term for terms in self.lexicons.values() for term in terms})

    @property
    def leanings(self) -> dict[str, float]:
        """The prior log-odds weight of each voter, in bit order."""
        return {
            **{f"lexicon_{name}": 2.0 for name in self.lexicons},
            **dict.fromkeys(ABUSE_PATTERNS, 3.0),
            **dict.fromkeys(ANGER_PATTERNS, 0.5),
            "courtesy": -0.5,
            "repeated_hits": 1.0,
            "dense_hits": 2.0,
            "stray_hit": -2.0,
            "no_hits": -2.0,
        }

    def lexicons_by_word(self, words: Words) -> np.ndarray:
        """Return a bitmask of the matching lexicons for each distinct word."""
        term_masks = dict.fromkeys(self.terms, 0)
        for bit, terms in enumerate(self.lexicons.values()):
            term_masks |= {term: term_masks[term] | 1 << bit for term in terms}
        mask_lookup = np.array([*term_masks.values(), 0])
        return np.bitwise_or.reduce(
            mask_lookup[find_terms(words, list(term_masks))], axis=1
        )

    def votes(self, texts: pa.Array) -> pa.Array:
        """Return a bitmask for each text, with one bit per voter that is set unless it abstains."""
        words = extract_letter_words(texts)
        lexicon_masks = self.lexicons_by_word(words)
        hit_positions = np.flatnonzero(lexicon_masks[words.codes])
        hit_text_ids = np.searchsorted(words.bounds, hit_positions, "right") - 1
        ballots = np.zeros(len(texts), np.int64)
        np.bitwise_or.at(
            ballots, hit_text_ids, lexicon_masks[words.codes[hit_positions]]
        )

        hits = np.bincount(hit_text_ids, minlength=len(texts))
        word_counts = np.diff(words.bounds)
        abuse_votes = [matches(texts, pattern) for pattern in ABUSE_PATTERNS.values()]
        rule_votes = [
            *abuse_votes,
            *(
                matches(texts, pattern)
                for pattern in (*ANGER_PATTERNS.values(), COURTESY_PATTERN)
            ),
            hits >= _REPEATED_HITS_THRESHOLD,
            hits > _DENSE_SHARE * word_counts,
            (hits > 0)
            & (hits < _REPEATED_HITS_THRESHOLD)
            & (hits < _STRAY_SHARE * word_counts),
            (hits == 0) & ~np.any(abuse_votes, axis=0),
        ]
        for bit, voted in enumerate(rule_votes, len(self.lexicons)):
            ballots |= voted.astype(np.int64) << bit
        return pa.array(ballots)


def matches(texts: pa.Array, pattern: str) -> np.ndarray:
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


def mine_terms(
    counts: TermCounts,
    labels: np.ndarray,
    in_lexicon: np.ndarray,
    min_evidence: float = 4.0,
) -> list[int]:
    """Greedily select terms that cover toxic texts not covered by previously selected terms.

    ``counts`` holds prominence scores, and ``in_lexicon`` marks the terms already in a lexicon. A
    term's evidence is the log-likelihood ratio of the labels of the uncovered texts containing it.
    """
    is_toxic = labels[counts.text] > 0
    clean_support = np.bincount(counts.term, counts.times * ~is_toxic, len(in_lexicon))
    text_ids, term_ids, prominence = (column[is_toxic] for column in counts)
    is_selected, selected_ids = in_lexicon.copy(), []
    while not is_selected.all():
        coverage = np.bincount(
            text_ids, prominence * is_selected[term_ids], len(labels)
        )
        residuals = np.maximum(labels - coverage, 0)
        base_rate = (residuals.sum() + 1) / (residuals.sum() + (labels == 0).sum() + 2)
        support = np.bincount(
            term_ids, residuals[text_ids] * prominence, len(in_lexicon)
        )
        precision = (support + base_rate) / (support + clean_support + 1)
        evidence = support * np.log(precision / base_rate)
        evidence += clean_support * np.log((1 - precision) / (1 - base_rate))
        evidence[is_selected | (precision < max(base_rate, 0.5)) | (support <= 1)] = 0
        if evidence.max() < min_evidence:
            break
        selected_ids.append(int(evidence.argmax()))
        is_selected[selected_ids[-1]] = True
    return selected_ids
