"""Utilities for fitting small models on bounded samples."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


def minimize(
    objective: Objective, initial_params: np.ndarray, max_steps: int = 100
) -> np.ndarray:
    """Minimize a convex function with L-BFGS. ``objective`` must return its value and gradient."""
    params, (loss, gradient) = initial_params, objective(initial_params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=8)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_loss, new_gradient = objective(params + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step /= 2
        if not loss - new_loss > 1e-6 * max(abs(loss), 1):
            break
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        params = params + step
        loss = new_loss
        gradient = new_gradient
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    result, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ result / (step @ grad_diff))
        result -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    result *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        result += (alphas.pop() - grad_diff @ result / (step @ grad_diff)) * step
    return result


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls, features: np.ndarray, targets: np.ndarray, penalty: float
    ) -> LogisticModel:
        """Fit to ``targets`` in [0, 1] with an L2 ``penalty``. Empty input gives all-zero weights."""

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_odds = features @ params[1:].astype(features.dtype) + params[0]
            errors = sigmoid(log_odds) - targets
            loss = np.sum(np.logaddexp(0, log_odds) - targets * log_odds)
            gradient = np.append(errors.sum(), errors.astype(features.dtype) @ features)
            return loss + penalty * (params @ params) / 2, gradient + penalty * params

        best_params = minimize(objective, np.zeros(features.shape[1] + 1))
        return cls(best_params[1:], best_params[0])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict a probability for each row of ``features``, independently of the other rows."""
        return sigmoid((features * self.weights).sum(axis=1) + self.bias)
