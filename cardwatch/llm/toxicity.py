"""Toxicity scoring with a weakly supervised classifier.

1. Lexicons and regex patterns act as labelling functions (*voters*). If labelled texts are
   available, additional lexicons are mined from them.
2. The voters are applied to every document, and Spark counts the distinct vote bitmasks (*ballots*).
3. The label model uses those counts to estimate voter accuracies and correlations, which gives
   each document a probabilistic toxicity label.
4. A logistic regression on words and stems is fitted to those labels. Inference uses only this
   classifier and needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, isnotnull, lit

from cardwatch.llm.batches import make_text_udf
from cardwatch.llm.corpus import store_step
from cardwatch.llm.label_model import LabelModel, SummaryFn
from cardwatch.llm.optimiser import Weights, adam, sigmoid
from cardwatch.llm.sampling import resolve_labels, sample_texts
from cardwatch.llm.terms import (
    TERM_LIST_TYPE,
    TermCounts,
    find_terms,
    extract_letter_words,
    term_prominence,
    select_discriminative_terms,
)
from cardwatch.llm.voters import ABUSE_PATTERNS, VoterEnsemble, matches, mine_terms

THRESHOLD = 0.3
SAMPLE_DOCS = 10_000
MAX_VOTERS = 63
MAX_LOCAL_BALLOTS = 100_000

_MAX_TERMS = 2000
_NUM_MINED_LEXICONS = 4
_ANY_ABUSE_PATTERN = "|".join(f"(?:{pattern})" for pattern in ABUSE_PATTERNS.values())
# Prior (mean, standard deviation) of the weight of each summary feature, appended after the terms.
_SUMMARY_FEATURE_PRIORS = {
    "text": (-6.0, 5.0),
    "words": (0.0, 1.0),
    "hits": (5.0, 5.0),
    "abuse": (0.0, 5.0),
}
# An abusive phrase counts as this many lexicon hits, so it raises the score even if unseen in training.
_HITS_PER_PHRASE = 3
_TERM_PRIOR_SCALE = 0.3


@dataclass(frozen=True)
class FeatureExtractor:
    """Extracts classifier features: vocabulary term counts, followed by four summary features."""

    vocabulary: Sequence[str]
    lexicon_terms: int

    def count(self, texts: pa.Array) -> TermCounts:
        words = extract_letter_words(texts)
        term_ids = find_terms(words, self.vocabulary)
        has_abuse = matches(texts, _ANY_ABUSE_PATTERN)
        in_lexicon = ((term_ids >= 0) & (term_ids < self.lexicon_terms)).any(axis=1)
        hits = words.totals(in_lexicon) + _HITS_PER_PHRASE * has_abuse
        summary_features = np.ones(len(texts)), np.diff(words.bounds), hits, has_abuse
        parts = [TermCounts.of(words, term_ids)]
        for feature_id, values in enumerate(summary_features, len(self.vocabulary)):
            parts.append(
                TermCounts(
                    np.arange(len(texts)), np.full(len(texts), feature_id), values
                )
            )
        entries = np.hstack(parts).astype(np.int64)
        return TermCounts(*entries[:, np.argsort(entries[0], kind="stable")])


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted classifier, with the voters (``panel``) and ``label_model`` used to train it."""

    features: FeatureExtractor
    weights: np.ndarray
    panel: VoterEnsemble
    label_model: LabelModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that the full text is toxic. Null scores low, like empty text."""
        extractor, weights = self.features, self.weights

        def scores(texts: pa.Array) -> pa.Array:
            return pa.array(_predict_proba(extractor.count(texts), weights, len(texts)))

        return make_text_udf(scores, "double")(text)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] | None = None,
    sample_docs: int = SAMPLE_DOCS,
) -> ToxicityModel:
    """Fit a model on ``docs``, with optional ``labels`` (``doc_id``, ``label``) and ``lexicons``.

    The label model uses every document with a non-null id. Lexicons are mined from at most
    ``sample_docs`` labelled documents, and the classifier is fitted on at most ``sample_docs``
    documents from the full corpus. Labels other than 0 and 1, and labels of unknown documents, are
    ignored. Without labels, lexicons and patterns are the only supervision; without documents, the
    classifier keeps its initial weights.
    """
    if labels is None:
        labels = docs.select("doc_id", lit(None).alias("label")).limit(0)
    labels = resolve_labels(labels)
    ensemble = VoterEnsemble.standard(lexicons)
    ensemble = VoterEnsemble(
        {
            **ensemble.lexicons,
            **_mine_lexicons(sample_texts(docs, labels, sample_docs), ensemble),
        }
    )
    if len(ensemble.leanings) > MAX_VOTERS:
        raise ValueError(
            f"There can be at most {MAX_VOTERS} voters; merge some lexicons"
        )

    ballot = make_text_udf(ensemble.votes, "long")("text").alias("ballot")
    ballots = docs.where(isnotnull("doc_id")).select("doc_id", ballot)
    ballots = ballots.groupBy("doc_id").agg(F.min("ballot").alias("ballot"))
    ballots = store_step(ballots.join(labels, "doc_id", "left"), "ballots")
    label_model = fit_label_model(ballots, list(ensemble.leanings.values()))

    def posterior(ballots: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(
                _unpack_votes(ballots.to_numpy(), len(label_model.parents))
            )
        )

    label = coalesce("label", arrow_udf(posterior, "double")("ballot")).alias("label")
    sample = sample_texts(docs, ballots.select("doc_id", label), sample_docs)
    extractor = FeatureExtractor(
        _select_candidate_terms(sample, ensemble), len(ensemble.terms)
    )
    return ToxicityModel(
        extractor, _fit_classifier(sample, extractor), ensemble, label_model
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, unchanged and including duplicates."""
    return docs.where(model.score("text") < threshold)


def fit_label_model(
    ballots: DataFrame,
    prior_weights: Sequence[float],
    max_local_ballots: int = MAX_LOCAL_BALLOTS,
) -> LabelModel:
    """Fit the label model on all rows of ``ballot`` (one bit per voter) and nullable ``label``.

    Up to ``max_local_ballots`` distinct (ballot, label) pairs are collected and fitted on the
    driver. Above that limit, each iteration runs a Spark aggregation, which gives the same model.
    """
    tally = ballots.groupBy("ballot", "label").count()
    num_voters = len(prior_weights)
    collected = tally.orderBy("ballot", "label").limit(max_local_ballots + 1).toArrow()
    if len(collected) <= max_local_ballots:
        return LabelModel.fit(
            *_unpack_ballot_counts(collected, num_voters), np.array(prior_weights)
        )
    aggregate_fn = partial(_aggregate_summary, store_step(tally, "tally"), num_voters)
    return LabelModel.fit_to_sums(aggregate_fn, np.array(prior_weights))


def _select_candidate_terms(sample: DataFrame, ensemble: VoterEnsemble) -> list[str]:
    """Return the lexicon terms, followed by other terms associated with toxicity in the sample."""
    discriminative_terms = select_discriminative_terms(
        sample, _MAX_TERMS, min_precision=0.6
    )
    return list(dict.fromkeys([*ensemble.terms, *discriminative_terms]))


def _mine_lexicons(sample: DataFrame, ensemble: VoterEnsemble) -> dict[str, list[str]]:
    """Mine terms that predict toxicity and assign them round-robin to lexicons, by evidence."""
    candidates = _select_candidate_terms(sample, ensemble)
    table = sample.select(
        "label", term_prominence("text", candidates).alias("counts")
    ).toArrow()
    in_lexicon = np.arange(len(candidates)) < len(ensemble.terms)
    selected_ids = mine_terms(
        TermCounts.from_lists(table["counts"]), table["label"].to_numpy(), in_lexicon
    )
    mined = [candidates[term_id] for term_id in selected_ids]
    return {
        f"mined_{n}": mined[n::_NUM_MINED_LEXICONS]
        for n in range(_NUM_MINED_LEXICONS)
        if mined[n:]
    }


def _aggregate_summary(tally: DataFrame, voters: int, summary: SummaryFn) -> np.ndarray:
    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = summary(*_unpack_ballot_counts(batch, voters))
            yield pa.record_batch({"cell": np.arange(len(values)), "value": values})

    grouped = tally.mapInArrow(summarise, "cell long, value double").groupBy("cell")
    return (
        grouped.agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )


def _unpack_ballot_counts(
    tally: pa.Table | pa.RecordBatch, voters: int
) -> tuple[np.ndarray, ...]:
    ballots, labels, counts = (
        column.to_numpy(zero_copy_only=False) for column in tally.columns
    )
    return _unpack_votes(ballots, voters), counts, labels


def _unpack_votes(ballots: np.ndarray, voters: int) -> np.ndarray:
    return ballots[:, None] >> np.arange(voters) & 1


def _fit_classifier(sample: DataFrame, extractor: FeatureExtractor) -> np.ndarray:
    """Return the maximum a posteriori (MAP) weights, with a Gaussian prior on each."""
    count_udf = make_text_udf(
        lambda texts: extractor.count(texts).as_lists(len(texts)), TERM_LIST_TYPE
    )
    table = sample.select(
        "doc_id", "label", count_udf("text").alias("counts")
    ).toArrow()
    table = table.sort_by("doc_id")
    counts = TermCounts.from_lists(table["counts"])
    labels = table["label"].to_numpy()
    priors = [(0.0, _TERM_PRIOR_SCALE)] * len(extractor.vocabulary) + list(
        _SUMMARY_FEATURE_PRIORS.values()
    )
    prior_mean, prior_std = np.array(priors).T
    log_counts = np.log1p(counts.times)

    def gradient(params: Weights) -> Weights:
        errors = _predict_proba(counts, params["weights"], len(labels)) - labels
        loss_gradient = np.bincount(
            counts.term, log_counts * errors[counts.text], len(prior_mean)
        )
        return {
            "weights": loss_gradient + (params["weights"] - prior_mean) / prior_std**2
        }

    return adam(gradient, {"weights": prior_mean}, steps=400, rate=0.1)["weights"]


def _predict_proba(
    counts: TermCounts, weights: np.ndarray, num_texts: int
) -> np.ndarray:
    return sigmoid(
        np.bincount(
            counts.text, weights[counts.term] * np.log1p(counts.times), num_texts
        )
    )
