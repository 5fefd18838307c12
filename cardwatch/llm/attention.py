"""Multiple-instance learning with gated attention (Ilse, Tomczak and Welling, 2018).

Labels apply to *bags* of instances. Each instance x is encoded as h = tanh(xE + e) and given the
weight a = softmax((tanh(hV) * sigmoid(hU)) w) within its bag. The bag's probability is
sigmoid(zc + b), where z is the sum of a * h.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from cardwatch.llm.batches import (
    lengths_to_bounds,
    bounds_to_segment_ids,
    concat_ranges,
)
from cardwatch.llm.optimiser import Weights, adam, sigmoid

_ENCODING_SIZE, _ATTENTION_SIZE = 32, 16
_STEPS, _BAGS_PER_STEP = 1500, 64
_RATE, _DECAY = 0.01, 1e-3
_MIN_SCALE = 0.05


@dataclass(frozen=True)
class GatedAttention:
    """A gated attention model, with the mean and scale used to standardize its inputs."""

    weights: Weights
    mean: np.ndarray
    scale: np.ndarray

    @classmethod
    def fit(
        cls, instances: np.ndarray, bag_bounds: np.ndarray, labels: np.ndarray
    ) -> GatedAttention:
        """Train the model on labeled bags.

        ``bag_bounds`` holds the row offsets of the bags, each of which must be non-empty. With no
        bags, the model always predicts 0.5.
        """
        rng = np.random.default_rng(0)
        num_features = instances.shape[1]
        initial_weights = init_weights(num_features, rng)
        if not len(labels):
            return cls(initial_weights, np.zeros(num_features), np.ones(num_features))
        mean = instances.mean(axis=0)
        scale = instances.std(axis=0) + _MIN_SCALE

        def compute_gradient(weights: Weights) -> Weights:
            batch_ids = rng.integers(len(labels), size=_BAGS_PER_STEP)
            bag_sizes = bag_bounds[batch_ids + 1] - bag_bounds[batch_ids]
            inputs = (
                instances[concat_ranges(bag_bounds[batch_ids], bag_sizes)] - mean
            ) / scale
            grads = loss_gradient(
                weights, inputs, lengths_to_bounds(bag_sizes), labels[batch_ids]
            )
            return {name: grad + _DECAY * weights[name] for name, grad in grads.items()}

        return cls(adam(compute_gradient, initial_weights, _STEPS, _RATE), mean, scale)

    def judge(
        self, batches: Iterable[np.ndarray], bag_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return bag probabilities and per-instance attention weights for batched instances.

        The output layer is linear, so only two scalars are kept per instance for any bag size.
        """
        attention_logits, scores = [], []
        for instances in batches:
            encoded, content, gate = _compute_activations(
                self.weights, (instances - self.mean) / self.scale
            )
            attention_logits.append(content * gate @ self.weights["w"])
            scores.append(encoded @ self.weights["c"])
        attention = _softmax(np.concatenate(attention_logits), bag_bounds)
        pooled = np.add.reduceat(attention * np.concatenate(scores), bag_bounds[:-1])
        return sigmoid(pooled + self.weights["b"]), attention


def init_weights(num_features: int, rng: np.random.Generator) -> Weights:
    gate_shape = (_ENCODING_SIZE, _ATTENTION_SIZE)
    shapes = {
        "E": (num_features, _ENCODING_SIZE),
        "V": gate_shape,
        "U": gate_shape,
        "w": (_ATTENTION_SIZE,),
    }
    zeros = {
        "e": np.zeros(_ENCODING_SIZE),
        "c": np.zeros(_ENCODING_SIZE),
        "b": np.zeros(1),
    }
    return {
        name: rng.normal(0, shape[0] ** -0.5, shape) for name, shape in shapes.items()
    } | zeros


def loss_gradient(
    weights: Weights, inputs: np.ndarray, bag_bounds: np.ndarray, labels: np.ndarray
) -> Weights:
    """Compute the gradient of the mean cross-entropy loss over the bags."""
    bag_ids = bounds_to_segment_ids(bag_bounds)
    encoded, content, gate = _compute_activations(weights, inputs)
    attention = _softmax(content * gate @ weights["w"], bag_bounds)
    scores = encoded @ weights["c"]
    pooled = np.add.reduceat(attention * scores, bag_bounds[:-1])

    grad_pooled = (sigmoid(pooled + weights["b"]) - labels) / len(labels)
    grad_scores = grad_pooled[bag_ids] * attention
    grad_attention_logits = grad_scores * (scores - pooled[bag_ids])
    grad_product = np.outer(grad_attention_logits, weights["w"])
    grad_content = grad_product * gate * (1 - content**2)
    grad_gate = grad_product * content * gate * (1 - gate)
    grad_encoded = np.outer(grad_scores, weights["c"])
    grad_encoded += grad_content @ weights["V"].T + grad_gate @ weights["U"].T
    grad_encoded *= 1 - encoded**2
    return {
        "E": inputs.T @ grad_encoded,
        "e": grad_encoded.sum(axis=0),
        "V": encoded.T @ grad_content,
        "U": encoded.T @ grad_gate,
        "w": grad_attention_logits @ (content * gate),
        "c": grad_scores @ encoded,
        "b": grad_pooled.sum(keepdims=True),
    }


def _compute_activations(
    weights: Weights, inputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    encoded = np.tanh(inputs @ weights["E"] + weights["e"])
    return encoded, np.tanh(encoded @ weights["V"]), sigmoid(encoded @ weights["U"])


def _softmax(logits: np.ndarray, bag_bounds: np.ndarray) -> np.ndarray:
    bag_ids = bounds_to_segment_ids(bag_bounds)
    exp_logits = np.exp(logits - np.maximum.reduceat(logits, bag_bounds[:-1])[bag_ids])
    return exp_logits / np.add.reduceat(exp_logits, bag_bounds[:-1])[bag_ids]
