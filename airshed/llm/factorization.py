"""A second-order factorization machine for binary classification on sparse binary features.

Rendle, "Factorization machines", ICDM 2010.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    sigmoid,
)


class FactorizationMachine(NamedTuple):
    """A bias, linear weights, and latent factors whose dot products weight feature interactions."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, features: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return one logit per example, where example i has the next ``sizes[i]`` ``features``.

        Features must be distinct within an example. The pairwise interaction term is computed in
        linear time and divided by the example's feature count, so it does not dominate the linear
        term for long texts.
        """
        factor_sums = segment_sums(self.factors[features], sizes)
        sum_of_squares = segment_sums((self.factors**2).sum(axis=1)[features], sizes)
        interactions = (
            ((factor_sums**2).sum(axis=1) - sum_of_squares) / 2 / np.maximum(sizes, 1)
        )
        return self.bias + segment_sums(self.weights[features], sizes) + interactions


@dataclass(frozen=True)
class FactorizationMachineTrainer:
    """Minimizes cross-entropy loss with mini-batch proximal AdaGrad.

    ``sparsity`` and ``factor_sparsity`` are L1 penalties in units of examples: a feature's weight
    or factors stay non-zero only if they explain roughly that many examples.
    """

    rank: int = 8
    steps: int = 1000
    batch_size: int = 128
    learning_rate: float = 1.0
    factor_learning_rate: float = 0.2
    sparsity: float = 0.05
    factor_sparsity: float = 0.3
    seed: int = 0

    def fit(
        self,
        features: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
        num_features: int,
    ) -> FactorizationMachine:
        rng = np.random.RandomState(self.seed)
        prior_odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        factors = rng.normal(0, 0.1, (num_features, self.rank))
        model = FactorizationMachine(
            np.log([prior_odds]), np.zeros(num_features), factors
        )
        # Frequent features correlate with the errors by chance more often, so penalize them more.
        penalty_scale = np.sqrt(np.bincount(features, minlength=num_features))
        rates = self.learning_rate, self.learning_rate, self.factor_learning_rate
        penalties = 0, self.sparsity * penalty_scale, self.factor_sparsity
        sq_grad_sums = [np.full(param.shape, self.batch_size**-2.0) for param in model]
        starts = offsets(sizes)
        for _ in range(self.steps):
            batch = rng.randint(len(labels), size=self.batch_size)
            batch_features = features[concat_ranges(starts[batch], sizes[batch])]
            grads = _compute_gradients(
                model, batch_features, sizes[batch], labels[batch]
            )
            for param, grad, sq_grad_sum, rate, penalty in zip(
                model, grads, sq_grad_sums, rates, penalties
            ):
                sq_grad_sum += grad**2
                step_size = rate / np.sqrt(sq_grad_sum)
                param -= step_size * grad
                threshold = step_size * penalty / len(labels)
                param -= np.clip(param, -threshold, threshold)
        return model


def _compute_gradients(
    model: FactorizationMachine,
    features: np.ndarray,
    sizes: np.ndarray,
    labels: np.ndarray,
) -> FactorizationMachine:
    num_features = len(model.weights)
    example_ids = segment_ids(sizes)
    errors = (sigmoid(model.logits(features, sizes)) - labels) / len(labels)
    scaled_errors = errors / np.maximum(sizes, 1)
    weighted_sums = (
        segment_sums(model.factors[features], sizes) * scaled_errors[:, None]
    )
    factor_grads = (
        -model.factors
        * np.bincount(features, scaled_errors[example_ids], num_features)[:, None]
    )
    for grad_column, sum_column in zip(factor_grads.T, weighted_sums.T):
        grad_column += np.bincount(features, sum_column[example_ids], num_features)
    weight_grads = np.bincount(features, errors[example_ids], num_features)
    return FactorizationMachine(errors.sum(keepdims=True), weight_grads, factor_grads)
