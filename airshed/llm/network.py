"""A two-layer neural network for binary classification, calibrated by temperature scaling.

Guo, Pleiss, Sun and Weinberger, "On calibration of modern neural networks", ICML 2017.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import sigmoid

_TEMPERATURE_GRID = np.geomspace(0.05, 20, 241)
_CALIBRATION_STRIDE = 5


class MultilayerPerceptron(NamedTuple):
    """A network with one ReLU hidden layer and a single output.

    All features share one scale factor to avoid amplifying noise in low-variance features.
    """

    centre: np.ndarray
    scale: float
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray
    temperature: float = 1.0

    def logits(self, features: np.ndarray) -> np.ndarray:
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ self.hidden_weights + self.hidden_bias, 0)
        return hidden @ self.output_weights + self.output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self.logits(features) / self.temperature)


@dataclass(frozen=True)
class MultilayerPerceptronTrainer:
    """Minimizes cross-entropy loss with mini-batch Adam for a fixed number of steps."""

    hidden_units: int = 32
    steps: int = 2000
    batch_size: int = 256
    learning_rate: float = 0.01
    weight_decay: float = 1e-3
    seed: int = 0

    def fit(self, features: np.ndarray, labels: np.ndarray) -> MultilayerPerceptron:
        """Fit the weights, holding out every fifth example per class to fit the temperature."""
        is_holdout = np.zeros(len(labels), bool)
        for label in (0, 1):
            class_indices = np.flatnonzero(labels == label)
            is_holdout[
                class_indices[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]
            ] = True
        network = self._fit_weights(features[~is_holdout], labels[~is_holdout])
        temperature = fit_temperature(
            network.logits(features[is_holdout]), labels[is_holdout]
        )
        return network._replace(temperature=temperature)

    def _fit_weights(
        self, features: np.ndarray, labels: np.ndarray
    ) -> MultilayerPerceptron:
        rng = np.random.RandomState(self.seed)
        centre = features.mean(axis=0, dtype=float)
        scale = float(np.sqrt(features.var(axis=0, dtype=float).mean())) or 1.0
        input_dim = features.shape[1]
        params = [
            rng.normal(0, input_dim**-0.5, (input_dim, self.hidden_units)),
            np.zeros(self.hidden_units),
            rng.normal(0, self.hidden_units**-0.5, self.hidden_units),
            np.zeros(1),
        ]
        moments = [np.zeros((2, *param.shape)) for param in params]
        for step in range(1, self.steps + 1):
            batch = rng.randint(len(labels), size=self.batch_size)
            grads = _compute_gradients(
                params, (features[batch] - centre) / scale, labels[batch]
            )
            lr = self.learning_rate * (1 - step / self.steps)
            for param, grad, (first_moment, second_moment) in zip(
                params, grads, moments
            ):
                grad = grad + self.weight_decay * param
                first_moment += 0.1 * (grad - first_moment)
                second_moment += 0.001 * (grad**2 - second_moment)
                denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
                param -= lr * first_moment / (1 - 0.9**step) / denominator
        return MultilayerPerceptron(centre, scale, *params)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid-search the temperature that minimizes cross-entropy; return 1 if a class is missing.

    Targets are smoothed with one pseudo-count per class to avoid overconfidence on a small,
    perfectly classified calibration set.
    """
    n_pos = np.sum(labels == 1)
    n_neg = np.sum(labels == 0)
    if not n_pos or not n_neg:
        return 1.0
    targets = np.where(labels == 1, (n_pos + 1) / (n_pos + 2), 1 / (n_neg + 2))

    def loss(temperature: float) -> float:
        return np.mean(
            np.logaddexp(0, logits / temperature) - targets * logits / temperature
        )

    return float(min(_TEMPERATURE_GRID, key=loss))


def _compute_gradients(
    params: list[np.ndarray], inputs: np.ndarray, labels: np.ndarray
) -> list[np.ndarray]:
    hidden_weights, hidden_bias, output_weights, output_bias = params
    hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
    errors = (sigmoid(hidden @ output_weights + output_bias) - labels) / len(labels)
    hidden_errors = np.outer(errors, output_weights) * (hidden > 0)
    return [
        inputs.T @ hidden_errors,
        hidden_errors.sum(axis=0),
        hidden.T @ errors,
        errors.sum(),
    ]
