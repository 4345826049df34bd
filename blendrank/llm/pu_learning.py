"""Positive-unlabelled (PU) learning: fit a linear model without any negative examples.

Examples are rows of standardised features, and the last weight is the intercept. Fitting needs only the sums of each
loss and its first two derivatives over the examples, so they can be distributed. Each step is one pass over the data.
"""

import math
from collections.abc import Callable

import numpy as np

from blendrank.llm.arrays import sigmoid

# An in-memory feature matrix, or a callable that takes a function and its result size and sums it over chunks of examples.
Examples = np.ndarray | Callable[[Callable[[np.ndarray], np.ndarray], int], np.ndarray]

# Maps logits to their losses and the first and second derivatives.
Loss = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]

MAX_PASSES = 30

_TOLERANCE = 5e-5
_WEIGHT_DECAY = 1e-3

# Much stronger, because a baseline that overfits its positives would underestimate the class prior.
_PU_BASELINE_WEIGHT_DECAY = 0.1

# The allowed probability that the true fraction of positives exceeds the confidence bound used to select the estimate.
_ERROR_PROBABILITY = 0.1


def fit_pu_baseline(positives: np.ndarray, unlabelled: Examples) -> np.ndarray:
    """Fit a positive-vs-unlabelled logistic regression. Its scores rank by quality but are not calibrated probabilities."""

    def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        risk = _empirical_risk(
            positives, weights, _positive_class_loss
        ) + _empirical_risk(unlabelled, weights, _negative_class_loss)
        return risk + _l2_penalty(weights, _PU_BASELINE_WEIGHT_DECAY), np.zeros_like(
            risk
        )

    return _minimise(compute_risks, positives.shape[1] + 1)


def estimate_prior(
    positives_by_bin: np.ndarray, unlabelled_by_bin: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled data from histograms of :func:`fit_pu_baseline` scores.

    Bins are in descending score order. Above a threshold that no negative reaches, the fraction of unlabelled examples
    is the prior times the fraction of positives. The threshold is chosen to minimise the upper confidence bound (Garg
    et al., "Mixture Proportion Estimation and PU Learning: A Modern Approach", 2021).
    """
    n_positives = positives_by_bin.sum()
    n_unlabelled = unlabelled_by_bin.sum()
    positive_tail = positives_by_bin.cumsum() / n_positives
    unlabelled_tail = unlabelled_by_bin.cumsum() / n_unlabelled
    positive_tail, unlabelled_tail = (
        positive_tail[positive_tail > 0],
        unlabelled_tail[positive_tail > 0],
    )
    error_margin = sum(
        math.sqrt(math.log(4 / _ERROR_PROBABILITY) / (2 * count))
        for count in (n_positives, n_unlabelled)
    )
    best_bin = np.argmin((unlabelled_tail + error_margin) / positive_tail)
    return min(1.0, float(unlabelled_tail[best_bin] / positive_tail[best_bin]))


def fit_non_negative_pu(
    positives: np.ndarray, unlabelled: Examples, prior: float
) -> np.ndarray:
    """Minimise the non-negative risk estimate of Kiryo et al. (2017).

    The risk on the unobserved negatives is the unlabelled risk minus the positives' contribution. A negative estimate
    can only come from overfitting, so it is clipped to zero. Negatives use the bounded sigmoid loss. Positives use the
    logistic loss, so that the model cannot ignore any kind of trusted text.
    """

    def compute_risks(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        negative_risk = _empirical_risk(
            unlabelled, weights, _sigmoid_with_derivatives
        ) - prior * _empirical_risk(positives, weights, _sigmoid_with_derivatives)
        return (
            prior * _empirical_risk(positives, weights, _positive_class_loss)
            + _l2_penalty(weights, _WEIGHT_DECAY),
            negative_risk,
        )

    return _minimise(compute_risks, positives.shape[1] + 1)


def _negative_class_loss(
    logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.logaddexp(0, logits), *_sigmoid_with_derivatives(logits)[:2]


def _positive_class_loss(
    logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    loss, grad, hess = _negative_class_loss(-logits)
    return loss, -grad, hess


def _sigmoid_with_derivatives(
    logits: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    scores = sigmoid(logits)
    return scores, scores * (1 - scores), scores * (1 - scores) * (1 - 2 * scores)


def _empirical_risk(
    examples: Examples, weights: np.ndarray, loss_fn: Loss
) -> np.ndarray:
    """Return the mean loss, its gradient and its flattened Hessian, concatenated into one risk vector."""

    def sum_chunk(chunk: np.ndarray) -> np.ndarray:
        rows = np.column_stack([chunk, np.ones(len(chunk))])
        losses, grad, hess = loss_fn(rows @ weights)
        return np.concatenate(
            [[len(rows), losses.sum()], grad @ rows, (rows.T * hess @ rows).ravel()]
        )

    sums = (
        examples(sum_chunk, 2 + len(weights) + len(weights) ** 2)
        if callable(examples)
        else sum_chunk(examples)
    )
    return sums[1:] / sums[0]


def _l2_penalty(weights: np.ndarray, strength: float) -> np.ndarray:
    """Return the L2 penalty on all weights except the intercept, as a risk vector."""
    strengths = np.append(np.full(len(weights) - 1, strength), 0)
    return np.concatenate(
        [[strengths @ weights**2 / 2], strengths * weights, np.diag(strengths).ravel()]
    )


def _minimise(
    compute_risks: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], n_weights: int
) -> np.ndarray:
    """Minimise the sum of two risks, the second clipped below at zero, with damped Newton steps from zero weights."""
    weights = np.zeros(n_weights)
    damping = 0.02
    multiplier = 1.0
    base_risk, clipped_risk = compute_risks(weights)
    for _ in range(MAX_PASSES - 1):
        eigenvalues, eigenvectors = np.linalg.eigh(
            (base_risk + multiplier * clipped_risk)[1 + n_weights :].reshape(
                n_weights, n_weights
            )
        )
        inverse_hessian = (
            eigenvectors / (np.abs(eigenvalues) + damping) @ eigenvectors.T
        )
        base_grad = base_risk[1 : 1 + n_weights]
        clipped_grad = clipped_risk[1 : 1 + n_weights]
        # Weight the second risk only as much as is needed to reduce it to zero.
        clipped_step = inverse_hessian @ clipped_grad
        multiplier = np.clip(
            (clipped_risk[0] - clipped_step @ base_grad)
            / (clipped_step @ clipped_grad + 1e-12),
            0,
            1,
        )
        new_weights = weights - inverse_hessian @ base_grad - multiplier * clipped_step
        new_base_risk, new_clipped_risk = compute_risks(new_weights)
        improvement = (
            base_risk[0]
            + max(clipped_risk[0], 0)
            - new_base_risk[0]
            - max(new_clipped_risk[0], 0)
        )
        if improvement > 0:
            weights = new_weights
            base_risk = new_base_risk
            clipped_risk = new_clipped_risk
        if abs(improvement) < _TOLERANCE:
            break
        damping = damping / 8 if improvement > 0 else max(8 * damping, _WEIGHT_DECAY)
    return weights
