"""Logistic regression on a bounded sample, for small classifiers and score calibration."""

from functools import partial
from typing import NamedTuple

import numpy as np

_TOLERANCE = 1e-7
_CG_TOLERANCE = 0.05


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


class LogisticModel(NamedTuple):
    """A fitted logistic regression model. Calling it on a feature matrix returns one logit per row."""

    weights: np.ndarray
    intercept: float

    def __call__(self, features: np.ndarray) -> np.ndarray:
        return features @ self.weights + self.intercept


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, ridge: float = 0.1
) -> LogisticModel:
    """Minimise the L2-regularised log loss with damped Newton steps until it converges.

    ``features`` only needs a ``shape`` and matrix-vector products, so it may be sparse. The
    intercept is also regularised, so a minimum exists even for single-class or empty input.
    """

    def forward(weights):
        return features @ weights[:-1] + weights[-1]

    def backward(logit_grads):
        return np.append(logit_grads @ features, logit_grads.sum())

    def compute_loss(weights):
        logits = forward(weights)
        return (
            np.logaddexp(0, logits).sum()
            - logits @ labels
            + ridge * weights @ weights / 2
        )

    def hessian_vector_product(variances, direction):
        return backward(variances * forward(direction)) + ridge * direction

    weights = np.zeros(features.shape[1] + 1)
    while True:
        probs = sigmoid(forward(weights))
        prev_loss = compute_loss(weights)
        gradient = backward(probs - labels) + ridge * weights
        step = _solve_conjugate_gradient(
            partial(hessian_vector_product, probs * (1 - probs)), gradient
        )
        while (new_loss := compute_loss(weights - step)) > prev_loss:
            step /= 2
        weights -= step
        if not prev_loss - new_loss > _TOLERANCE * (1 + prev_loss):
            return LogisticModel(weights[:-1], float(weights[-1]))


def _solve_conjugate_gradient(matvec, rhs):
    """Approximately solve a positive definite system by conjugate gradients, for a Newton step."""
    solution = np.zeros_like(rhs)
    residual = rhs
    direction = rhs
    while (residual_norm_sq := residual @ residual) > _CG_TOLERANCE**2 * (rhs @ rhs):
        product = matvec(direction)
        step_size = residual_norm_sq / (direction @ product)
        solution = solution + step_size * direction
        residual = residual - step_size * product
        direction = residual + residual @ residual / residual_norm_sq * direction
    return solution
