"""A generative label model of labelling function (LF) votes given a mostly unobserved label.

As in data programming (Ratner et al., 2016), the label is latent and the votes depend on it. To
avoid double-counting correlated LFs, each may also depend on one parent LF. This dependency tree
maximises conditional mutual information (Chow and Liu, 1968). The tree and the probabilities are
estimated jointly by expectation maximisation (EM), using only the counts of distinct vote patterns.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np

from cardwatch.llm.optimiser import sigmoid

#: Maps a batch of votes, counts and labels to a flat array of statistics, additive across batches.
SummaryFn = Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray]

_SMOOTHING = 2.0
# Weaker dependencies are pruned: they would explain away the agreement that identifies the label.
_MIN_CORRELATION = 0.25
_INITIAL_LOG_ODDS = -2.0
# Weight of the initial label estimates, as a pseudo-count of documents.
_GUESS_WEIGHT = 50
_AFFINITY_DIGITS = 10
_TOLERANCE = 1e-6
_MAX_STEPS = 200


@dataclass(frozen=True)
class LabelModel:
    """A fitted label model.

    Attributes:
        prior: The prior probability of each label.
        parents: The index of each LF's parent, or its own index if it has none.
        tables: Conditional probability tables, indexed by LF, label, parent vote and vote.
        accuracies: The accuracy of each LF when it does not abstain.
        correlations: Pairwise LF correlations, conditional on the label.
    """

    prior: np.ndarray
    parents: np.ndarray
    tables: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        lf_weights: np.ndarray,
    ) -> LabelModel:
        """Fit the model to binary vote patterns, one per row, with frequencies ``counts``.

        ``labels`` is NaN for unlabelled rows. Known labels stay fixed, and their rows get at least
        as much total weight as the unlabelled ones. The signed ``lf_weights`` give each LF's
        polarity and initialise the estimates of the missing labels.
        """
        return cls.fit_to_sums(
            lambda summary_fn: summary_fn(votes, counts, labels), lf_weights
        )

    @classmethod
    def fit_to_sums(
        cls, aggregate: Callable[[SummaryFn], np.ndarray], lf_weights: np.ndarray
    ) -> LabelModel:
        """Like ``fit``, for distributed data. ``aggregate`` sums a ``SummaryFn`` over all rows."""
        n_labelled, n_unlabelled = aggregate(_count_labelled_and_unlabelled)
        labelled_weight = max(1, n_unlabelled / max(n_labelled, 1))
        # Shrink towards the initial estimates, or uninformative patterns would drift to 0.5.
        shrinkage = _GUESS_WEIGHT / (_GUESS_WEIGHT + n_labelled + n_unlabelled)

        def compute_expected_counts(
            model: LabelModel | None,
            votes: np.ndarray,
            counts: np.ndarray,
            labels: np.ndarray,
        ) -> np.ndarray:
            has_label = ~np.isnan(labels)
            probs = sigmoid(_INITIAL_LOG_ODDS + votes @ lf_weights)
            if model is not None:
                probs = shrinkage * probs + (1 - shrinkage) * model.posterior(votes)
            probs = np.where(has_label, labels, probs)
            weights = (
                counts
                * np.where(has_label, labelled_weight, 1)
                * np.stack([1 - probs, probs])
            )
            one_hot = np.stack([1 - votes, votes], axis=-1).astype(float)
            return np.einsum(
                "yn,nia,njb->ijyab", weights, one_hot, one_hot, optimize=True
            ).ravel()

        model, stats = None, np.inf
        for _ in range(_MAX_STEPS):
            prev_stats = stats
            stats = aggregate(partial(compute_expected_counts, model))
            model = cls._estimate(
                stats.reshape(len(lf_weights), len(lf_weights), 2, 2, 2), lf_weights
            )
            if np.allclose(prev_stats, stats, _TOLERANCE, _TOLERANCE):
                break
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        log_ratios = np.log(self.tables[:, 1] / self.tables[:, 0])
        vote_log_ratios = log_ratios[
            np.arange(len(self.parents)), votes[:, self.parents], votes
        ]
        return sigmoid(
            np.log(self.prior[1] / self.prior[0]) + vote_log_ratios.sum(axis=1)
        )

    @classmethod
    def _estimate(cls, pair_counts: np.ndarray, lf_weights: np.ndarray) -> LabelModel:
        """Run the M-step on document counts indexed by LF i, LF j, label, vote i and vote j."""
        lf_ids = np.arange(len(lf_weights))
        vote_counts = pair_counts[lf_ids, lf_ids].sum(axis=-1)
        class_counts = vote_counts[0].sum(axis=-1)

        # Smooth sparse counts towards a simpler estimate, so an LF that never fires has no effect.
        pooled_rates = (vote_counts.sum(axis=1, keepdims=True) + 0.5) / (
            class_counts.sum() + 1
        )
        vote_rates = _normalize(vote_counts + _SMOOTHING * pooled_rates)
        independent = vote_rates[:, None, :, :, None] * vote_rates[None, :, :, None, :]
        joint = (pair_counts + _SMOOTHING * independent) / (class_counts + _SMOOTHING)[
            :, None, None
        ]
        prior = _normalize(class_counts + 1)

        accuracies = _normalize(vote_rates[..., 1] * prior)[
            lf_ids, (lf_weights > 0).astype(int)
        ]
        std_devs = np.sqrt(vote_rates.prod(axis=-1) @ prior)
        correlations = (
            (joint - independent)[..., 1, 1] @ prior / np.outer(std_devs, std_devs)
        )

        parents = _max_spanning_tree(
            (joint * np.log(joint / independent)).sum(axis=(3, 4)) @ prior
        )
        parents = np.where(
            abs(correlations[parents, lf_ids]) < _MIN_CORRELATION, lf_ids, parents
        )
        tables = _normalize(joint[parents, lf_ids])
        tables[parents == lf_ids] = vote_rates[parents == lf_ids][:, :, None, :]
        return cls(prior, parents, tables, accuracies, correlations)


def _count_labelled_and_unlabelled(
    votes: np.ndarray, counts: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    return np.bincount(np.isnan(labels), counts, 2)


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _max_spanning_tree(affinity: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning tree rooted at node 0."""
    # Perfectly correlated LFs tie. Breaking ties on floating-point error would prevent convergence.
    affinity = affinity.round(_AFFINITY_DIGITS)
    parents = np.zeros(len(affinity), int)
    unvisited = list(range(1, len(affinity)))
    while unvisited:
        best_node = unvisited.pop(int(affinity[parents[unvisited], unvisited].argmax()))
        for node in unvisited:
            if affinity[best_node, node] > affinity[parents[node], node]:
                parents[node] = best_node
    return parents
