"""Numerical routines for the linear classifiers: sparse products, feature screening and L-BFGS."""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_MAX_FEATURES = 4096
_MIN_Z_SCORE = 3.0
_CHUNK_SIZE = 2**19


class SparseRows(NamedTuple):
    """A sparse matrix with ``height`` rows, in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    height: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def transposed_times(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ row_weights``."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], n_columns
        )


class FeatureSelection(NamedTuple):
    """The column indices of a model's selected features, in ascending order, and their scale factors."""

    columns: np.ndarray
    scales: np.ndarray

    def apply(self, features: SparseRows) -> SparseRows:
        """Return the selected features, scaled and reindexed from zero."""
        chunks = np.split(
            features.columns, range(_CHUNK_SIZE, len(features.columns), _CHUNK_SIZE)
        )
        mask = np.concatenate(
            [np.isin(chunk, self.columns, kind="table") for chunk in chunks]
        )
        columns = np.searchsorted(self.columns, features.columns[mask])
        return SparseRows(
            features.rows[mask],
            columns,
            features.values[mask] * self.scales[columns],
            features.height,
        )


def screen(
    features: SparseRows, targets: list[np.ndarray], row_mask: np.ndarray
) -> FeatureSelection:
    """Select the features that correlate with any of the binary ``targets`` over the rows in ``row_mask``.

    Each feature is scaled by its correlation, so a ridge penalty shrinks spurious features much more
    than informative ones. This lets a few hundred examples select a few words out of millions.
    """
    n_samples = max(int(row_mask.sum()), 1)
    is_present = np.zeros(features.columns.max(initial=0) + 1, bool)
    is_present[features.columns] = True
    columns = np.flatnonzero(is_present)
    dense_index = is_present.cumsum(dtype=np.int32) - 1

    def sum_columns(row_weights: np.ndarray, power: int) -> np.ndarray:
        sums = np.zeros(len(columns))
        for start in range(0, len(features.rows), _CHUNK_SIZE):
            row_ids, column_ids, values = (
                array[start : start + _CHUNK_SIZE] for array in features[:3]
            )
            sums += np.bincount(
                dense_index[column_ids],
                values**power * row_weights[row_ids],
                len(columns),
            )
        return sums

    doc_freq, sum_values, sum_squares = (
        sum_columns(row_mask, power) for power in range(3)
    )
    centered_norms = np.sqrt(np.maximum(sum_squares - sum_values**2 / n_samples, 1e-9))
    scores = np.zeros(len(columns))
    for target in targets:
        centered = row_mask * (target - (target & row_mask).sum() / n_samples)
        scores = np.maximum(
            scores,
            np.abs(sum_columns(centered, 1))
            / centered_norms
            / max(np.linalg.norm(centered), 1e-9),
        )
    # Discount features with low document frequency, since their correlations are mostly noise.
    scores *= np.maximum(doc_freq - 1, 0) / (doc_freq + 1)
    selected = np.argsort(-scores, kind="stable")[:_MAX_FEATURES]
    selected = np.sort(selected[scores[selected] * np.sqrt(n_samples) >= _MIN_Z_SCORE])
    return FeatureSelection(
        columns[selected],
        scores[selected] / np.sqrt(sum_squares[selected] / doc_freq[selected]),
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x0: np.ndarray
) -> np.ndarray:
    """Minimize a smooth function that returns its value and gradient, using L-BFGS with backtracking line search."""
    x, (loss, gradient) = x0, objective(x0)
    history = deque(maxlen=10)
    for _ in range(300):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction = direction * (step @ grad_diff) / (grad_diff @ grad_diff)
        else:
            direction = direction / max(np.linalg.norm(gradient), 1.0)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction = direction + step * (
                alpha - grad_diff @ direction / (step @ grad_diff)
            )

        for _ in range(30):
            new_loss, new_gradient = objective(x + direction)
            if new_loss <= loss + 1e-4 * (gradient @ direction):
                break
            direction = direction / 2
        if not loss - new_loss > 1e-8 * max(abs(loss), 1.0):
            break
        if direction @ (new_gradient - gradient) > 0:
            history.append((direction, new_gradient - gradient))
        x = x + direction
        loss = new_loss
        gradient = new_gradient
    return x
