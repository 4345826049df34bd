"""Logistic regression on sparse binary features with soft labels, fitted with full-batch L-BFGS."""

from collections import deque
from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from blendrank.llm.arrays import sigmoid
from blendrank.llm.task_sums import sum_in_tasks

_LBFGS_HISTORY_SIZE = 8

# Stop when a step is expected to reduce the loss by less than this fraction.
_TOLERANCE = 1e-3


def compute_logits(features: pa.ListArray, weights: np.ndarray) -> np.ndarray:
    """Sum the weights for each list of feature indices and add the intercept, which is the last weight."""
    row_indices = pc.list_parent_indices(features).to_numpy()
    return (
        np.bincount(row_indices, weights[features.flatten().to_numpy()], len(features))
        + weights[-1]
    )


def fit_logistic(
    examples: DataFrame, initial_weights: np.ndarray, penalty: float, max_passes: int
) -> np.ndarray:
    """Fit weights to minimise cross-entropy plus ``penalty / 2`` times their squared distance from ``initial_weights``.

    Each row aggregates ``n_texts`` examples with the same ``features``, whose soft labels sum to ``n_marked``.
    """

    def evaluate_objective(weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        sums = sum_in_tasks(
            examples,
            partial(_loss_gradient_and_curvature, weights),
            1 + 2 * len(weights),
        )
        gradient, curvatures = sums[1:].reshape(2, -1)
        delta = weights - initial_weights
        return (
            sums[0] + penalty / 2 * delta @ delta,
            gradient + penalty * delta,
            curvatures + penalty,
        )

    weights, step_size, history = (
        initial_weights,
        1.0,
        deque(maxlen=_LBFGS_HISTORY_SIZE),
    )
    loss, gradient, curvatures = evaluate_objective(weights)
    for _ in range(max_passes - 1):
        step = -_apply_inverse_hessian(
            gradient,
            _rescale_curvatures(curvatures, *history[-1]) if history else curvatures,
            history,
        )
        if -step @ gradient <= _TOLERANCE * loss:
            break
        step *= step_size
        new_loss, new_gradient, new_curvatures = evaluate_objective(weights + step)
        if new_loss < loss:
            history.append((step, new_gradient - gradient))
            weights, loss, gradient, curvatures, step_size = (
                weights + step,
                new_loss,
                new_gradient,
                new_curvatures,
                1.0,
            )
        else:
            step_size /= 3
    return weights


def _loss_gradient_and_curvature(
    weights: np.ndarray, examples: pa.RecordBatch
) -> np.ndarray:
    features = examples["features"]
    n_texts = examples["n_texts"].to_numpy()
    label_sums = examples["n_marked"].to_numpy()
    row_indices = pc.list_parent_indices(features).to_numpy()
    feature_indices = features.flatten().to_numpy()

    def sum_per_weight(values: np.ndarray) -> np.ndarray:
        return np.append(
            np.bincount(feature_indices, values[row_indices], len(weights) - 1),
            values.sum(),
        )

    logits = compute_logits(features, weights)
    loss = n_texts @ np.logaddexp(0, logits) - label_sums @ logits
    # This curvature bound (Jaakkola and Jordan, 2000) holds even if all of a text's feature weights change together.
    abs_logits = np.maximum(np.abs(logits), 1e-6)
    bounds = (
        n_texts
        * np.tanh(abs_logits / 2)
        / (2 * abs_logits)
        * (1 + np.bincount(row_indices, minlength=len(features)))
    )
    return np.concatenate(
        [
            [loss],
            sum_per_weight(n_texts * sigmoid(logits) - label_sums),
            sum_per_weight(bounds),
        ]
    )


def _rescale_curvatures(
    curvatures: np.ndarray, step: np.ndarray, gradient_delta: np.ndarray
) -> np.ndarray:
    """Rescale the diagonal Hessian approximation using a step and the resulting change in gradient."""
    return (
        curvatures
        * (gradient_delta @ (gradient_delta / curvatures))
        / (step @ gradient_delta)
    )


def _apply_inverse_hessian(
    gradient: np.ndarray,
    curvatures: np.ndarray,
    history: Sequence[tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    """Multiply the gradient by the inverse Hessian, approximated from a diagonal and the L-BFGS update history."""
    if not history:
        return gradient / curvatures
    *earlier, (step, gradient_delta) = history
    alpha = step @ gradient / (step @ gradient_delta)
    direction = _apply_inverse_hessian(
        gradient - alpha * gradient_delta, curvatures, earlier
    )
    return direction + step * (
        alpha - gradient_delta @ direction / (step @ gradient_delta)
    )
