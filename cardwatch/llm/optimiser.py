"""Gradient descent for the small models that are fitted on bounded samples."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.999


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def adam(
    gradient_fn: Callable[[Weights], Weights],
    initial_weights: Weights,
    steps: int,
    rate: float,
) -> Weights:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly to zero."""
    weights = {name: values.copy() for name, values in initial_weights.items()}
    first_moments = {
        name: np.zeros_like(values) for name, values in initial_weights.items()
    }
    second_moments = {
        name: np.zeros_like(values) for name, values in initial_weights.items()
    }
    for step in range(1, steps + 1):
        bias_correction = (1 - _SCALE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        step_size = rate * bias_correction * (1 - (step - 1) / steps)
        for name, gradient in gradient_fn(weights).items():
            first_moments[name] += (1 - _MOMENTUM) * (gradient - first_moments[name])
            second_moments[name] += (1 - _SCALE_MEMORY) * (
                gradient**2 - second_moments[name]
            )
            weights[name] -= (
                step_size * first_moments[name] / (np.sqrt(second_moments[name]) + 1e-8)
            )
    return weights
