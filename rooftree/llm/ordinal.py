"""Cumulative-link (proportional odds) regression on sparse rows (McCullagh, 1980).

All grades share one score, and `P(grade > k) = sigmoid(score - thresholds[k])`.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_RELATIVE_TOLERANCE = 1e-5
# Second derivative of the loss for a well-predicted row. Only used to speed up convergence.
_TYPICAL_CURVATURE = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in COO format: non-zero `values` with their row and column indices."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a vector with one entry per column."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the transpose by a vector with one entry per row."""
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return `P(grade > k)` for each score (rows) and threshold (columns)."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_cumulative_link(
    features: SparseRows,
    ranks: np.ndarray,
    sample_weight: np.ndarray,
    ridge: float,
    max_steps: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and increasing thresholds that maximise the penalised likelihood.

    `ranks` encodes two or more grades as consecutive integers from 0. Each row's loss is weighted
    by `sample_weight`.
    """
    n_columns = features.shape[1]
    n_grades = ranks.max() + 1

    def unpack_thresholds(params: np.ndarray) -> np.ndarray:
        # Gaps are fitted in log space, so the thresholds cannot cross.
        return np.cumsum(np.append(params[n_columns], np.exp(params[n_columns + 1 :])))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_columns]
        bounds = np.concatenate([[-np.inf], unpack_thresholds(params), [np.inf]])
        scores = features.times(weights)
        gaps = np.diff(bounds)[ranks]
        above_upper = scores - bounds[ranks + 1]
        below_lower = bounds[ranks] - scores
        losses = (
            np.logaddexp(0, above_upper)
            + np.logaddexp(0, below_lower)
            - np.log(-np.expm1(-gaps))
        )

        upper_term = sample_weight * _sigmoid(above_upper)
        lower_term = sample_weight * _sigmoid(below_lower)
        gap_term = sample_weight * np.exp(-gaps) / -np.expm1(-gaps)
        grad_bounds = np.bincount(ranks, lower_term + gap_term, n_grades + 1)
        grad_bounds -= np.bincount(ranks + 1, upper_term + gap_term, n_grades + 1)
        grad_gaps = np.cumsum(grad_bounds[-2:0:-1])[::-1] * np.append(
            1, np.diff(bounds[1:-1])
        )
        grad_weights = (
            features.transposed_times(upper_term - lower_term) + ridge * weights
        )
        return sample_weight @ losses + ridge * weights @ weights / 2, np.append(
            grad_weights, grad_gaps
        )

    cumulative_probs = (
        np.cumsum(np.bincount(ranks, sample_weight))[:-1] / sample_weight.sum()
    )
    prior_logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(n_columns), prior_logits[:1], np.log(np.diff(prior_logits))]
    )
    sum_squares = replace(features, values=features.values**2).transposed_times(
        sample_weight
    )
    hessian_diag = (
        _TYPICAL_CURVATURE
        * np.append(sum_squares, [sample_weight.sum()] * len(prior_logits))
        + ridge
    )
    fitted_params = _minimise(objective, initial_params, hessian_diag, max_steps)
    return fitted_params[:n_columns], unpack_thresholds(fitted_params)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    hessian_diag: np.ndarray,
    max_steps: int,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search, starting from a diagonal Hessian estimate."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(params)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, hessian_diag, history)
        while (
            not (trial := objective(params + step))[0] <= loss + 1e-4 * gradient @ step
        ):
            step /= 2
        if step @ (grad_delta := trial[1] - gradient) > 0:
            history.append((step, grad_delta))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= _RELATIVE_TOLERANCE * loss:
            break
    return params


def _apply_inverse_hessian(
    gradient: np.ndarray, hessian_diag: np.ndarray, history: deque
) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / hessian_diag / max(np.linalg.norm(gradient / hessian_diag), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= (
        step @ grad_delta / (grad_delta @ (grad_delta / hessian_diag)) / hessian_diag
    )
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
