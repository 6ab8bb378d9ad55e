"""Logistic regression on a bounded sample, with Platt scaling for score calibration."""

from collections import deque
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from clipgauge.llm.ngrams import SparseRows

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def _log_loss(margins: np.ndarray, targets: np.ndarray) -> float:
    return float(np.sum(np.logaddexp(0, margins) - targets * margins))


def _minimise_lbfgs(
    objective: Objective, point: np.ndarray, max_steps: int, tolerance: float
) -> np.ndarray:
    """Run L-BFGS with backtracking line search on a strictly convex objective that returns its value and gradient."""
    value, gradient = objective(point)
    history = deque(maxlen=6)
    for _ in range(max_steps):
        if np.linalg.norm(gradient) <= tolerance:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step

        while (trial := objective(point + direction))[0] > value + 1e-4 * (
            gradient @ direction
        ):
            direction /= 2
        if trial[0] >= value:
            break
        history.append((direction, trial[1] - gradient))
        point, (value, gradient) = point + direction, trial
    return point


def fit_logistic(
    batches: Sequence[SparseRows], labels: np.ndarray, width: int, l2: float
) -> np.ndarray:
    """Fit weights that minimise log loss plus ``l2 / 2`` times their squared L2 norm. Empty input returns zeros."""
    batch_labels = np.split(
        labels, np.cumsum([batch.count for batch in batches], dtype=int)
    )

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        loss = l2 / 2 * (weights @ weights)
        gradient = l2 * weights
        for batch, targets in zip(batches, batch_labels):
            margins = batch.dot(weights)
            loss += _log_loss(margins, targets)
            gradient += batch.weighted_sum(sigmoid(margins) - targets, width)
        return loss, gradient

    return _minimise_lbfgs(
        objective, np.zeros(width), max_steps=50, tolerance=2e-4 * len(labels)
    )


@dataclass(frozen=True)
class Calibration:
    """Linear calibration from a model's raw margin to the log-odds of label 1."""

    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit Platt scaling. Smoothed targets keep the coefficients finite even for perfectly separable classes.

        Returns the identity calibration if either class is missing.
        """
        num_positive = np.count_nonzero(labels)
        num_negative = np.count_nonzero(labels == 0)
        if not num_positive or not num_negative:
            return cls()
        targets = np.where(
            labels, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
        )
        mean = margins.mean()
        std = max(margins.std(), 1e-6)
        inputs = np.column_stack([(margins - mean) / std, np.ones(len(margins))])

        def objective(coefficients: np.ndarray) -> tuple[float, np.ndarray]:
            return (
                _log_loss(inputs @ coefficients, targets),
                (sigmoid(inputs @ coefficients) - targets) @ inputs,
            )

        slope, intercept = _minimise_lbfgs(
            objective, np.zeros(2), max_steps=100, tolerance=1e-6 * len(labels)
        )
        return cls(float(slope / std), float(intercept - slope * mean / std))

    def log_odds(self, margins):
        """Convert an array or column of margins to calibrated log-odds."""
        return margins * self.slope + self.intercept
