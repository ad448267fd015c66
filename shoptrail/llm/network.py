"""A two-layer MLP for binary classification, calibrated with temperature scaling (Guo et al., 2017)."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
from numpy.typing import ArrayLike

from shoptrail.llm.arrays import sigmoid

# One in this many examples is held out of training to fit the temperature.
CALIBRATION_ONE_IN = 5

_BATCH_SIZE = 256
_LEARNING_RATE = 0.01
_WEIGHT_DECAY = 1e-3
_INPUT_LIMIT = 8.0
_TEMPERATURES = np.geomspace(0.25, 8, 101)


@dataclass(frozen=True, eq=False)
class MLPClassifier:
    """Binary classifier with standardised inputs, one ReLU hidden layer and a single output logit."""

    centre: np.ndarray
    spread: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def standardised(self, inputs: np.ndarray) -> np.ndarray:
        return np.clip(
            (inputs - self.centre) / self.spread, -_INPUT_LIMIT, _INPUT_LIMIT
        )

    def hidden(self, standardised: np.ndarray) -> np.ndarray:
        return np.maximum(standardised @ self.hidden_weights + self.hidden_bias, 0)

    def logits(self, inputs: np.ndarray) -> np.ndarray:
        return (
            self.hidden(self.standardised(inputs)) @ self.output_weights
            + self.output_bias
        )

    def probabilities(self, inputs: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(inputs) / self.temperature)


def fit_network(
    inputs: np.ndarray,
    labels: np.ndarray,
    scales: ArrayLike = 1,
    *,
    units: int = 32,
    steps: int = 1500,
    seed: int = 0,
) -> MLPClassifier:
    """Train an MLP with Adam and calibrate it on a held-out split. With no examples, it always predicts 0.5.

    Inputs are standardised to ``scales``. Weight decay regularises features with a smaller scale more strongly.
    """
    rng = np.random.default_rng(seed)
    n_features = inputs.shape[1]
    params = (
        rng.normal(0, n_features**-0.5, (n_features, units)),
        np.zeros(units),
        np.zeros(units),
        np.zeros(1),
    )
    if not len(labels):
        return MLPClassifier(np.zeros(n_features), np.ones(n_features), *params)
    model = MLPClassifier(
        inputs.mean(axis=0, dtype=float),
        (inputs.std(axis=0, dtype=float) + 1e-6) / scales,
        *params,
    )
    calib_idx, train_idx = np.split(
        rng.permutation(len(labels)), [len(labels) // CALIBRATION_ONE_IN]
    )
    _train(model, model.standardised(inputs[train_idx]), labels[train_idx], steps, rng)
    return replace(
        model,
        temperature=fit_temperature(model.logits(inputs[calib_idx]), labels[calib_idx]),
    )


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, found by grid search.

    Labels are smoothed as in Platt scaling to avoid overconfidence on a small, perfectly classified sample.
    """
    if not len(labels):
        return 1.0
    n_positive = labels.sum()
    targets = np.where(
        labels == 1,
        (n_positive + 1) / (n_positive + 2),
        1 / (len(labels) - n_positive + 2),
    )
    scaled_logits = logits / _TEMPERATURES[:, None]
    return float(
        _TEMPERATURES[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


def _train(
    model: MLPClassifier,
    inputs: np.ndarray,
    labels: np.ndarray,
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Train ``model`` in place on L2-regularised log loss, decaying the learning rate linearly to zero."""
    params = (
        model.hidden_weights,
        model.hidden_bias,
        model.output_weights,
        model.output_bias,
    )
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        batch_idx = rng.integers(len(labels), size=_BATCH_SIZE)
        hidden = model.hidden(inputs[batch_idx])
        logit_grads = (
            sigmoid(hidden @ model.output_weights + model.output_bias)
            - labels[batch_idx]
        ) / _BATCH_SIZE
        hidden_grads = np.outer(logit_grads, model.output_weights) * (hidden > 0)
        grads = (
            inputs[batch_idx].T @ hidden_grads + _WEIGHT_DECAY * model.hidden_weights,
            hidden_grads.sum(axis=0),
            hidden.T @ logit_grads + _WEIGHT_DECAY * model.output_weights,
            logit_grads.sum(),
        )
        step_size = (
            _LEARNING_RATE
            * (1 - step / steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        for param, grad, first_moment, second_moment in zip(
            params, grads, first_moments, second_moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
