"""A generative label model that estimates the accuracy of noisy voters (labelling functions) from their agreement.

Based on Ratner et al., "Data Programming" (2016). A text's class is latent. Given the class, each voter fires at some
rate, which may also depend on whether one other voter fired. These dependencies form the forest that maximises mutual
information given the class (Chow and Liu, 1968), so redundant voters are counted roughly once. Expectation
maximisation (EM) fits the rates and the forest jointly.

Fitting needs only the number of texts per vote pattern. The number of voters bounds the size of that table.
"""

from dataclasses import dataclass, field, replace
from typing import Self

import numpy as np

from blendrank.llm.arrays import sigmoid

MAX_VOTERS = 20

_MAX_STEPS = 300
_TOLERANCE = 1e-6

# The prior for each voter: its firing rates on texts of the opposite class and of its own class, and the weight of
# that prior as a number of texts.
_PRIOR_RATES = (0.02, 0.3)
_PRIOR_PSEUDOCOUNT = 2


@dataclass(frozen=True, eq=False)
class LabelModel:
    """A label model where voter j fires with probability ``rates[y, j, v]``, given class y and vote v of ``parents[j]``.

    ``parents`` is -1 for a voter without a parent. ``sides`` holds each voter's polarity (the class it votes for), and
    ``prior`` is the prior probability of class 1. ``accuracies`` is the probability that each voter is correct when it
    fires, and ``correlations`` holds the within-class correlations between voters. ``known`` maps each vote pattern
    seen in labelled texts to its probability of class 1, adjusted for those labels.
    """

    sides: np.ndarray
    prior: float
    parents: np.ndarray
    rates: np.ndarray
    accuracies: np.ndarray
    correlations: np.ndarray
    known: dict[int, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls,
        patterns: np.ndarray,
        unlabelled_counts: np.ndarray,
        label_counts: np.ndarray,
        polarities: np.ndarray,
    ) -> Self:
        """Fit the model to distinct vote ``patterns``, bitmasks in which bit j is set if voter j fired.

        ``unlabelled_counts`` is the number of unlabelled texts per pattern. The two rows of ``label_counts`` count the
        texts labelled 0 and 1, and may be all zeros.
        """
        votes = _unpack_votes(patterns, len(polarities))
        n_positive = votes @ polarities
        n_negative = votes @ (1 - polarities)
        # Initialise close to the raw vote share, otherwise the dependencies would explain away all agreement.
        probs = _apply_labels(
            n_positive / (n_positive + n_negative + 0.1), label_counts
        )
        for _ in range(_MAX_STEPS):
            model = cls._maximise(
                votes,
                label_counts + unlabelled_counts * np.array([1 - probs, probs]),
                polarities,
            )
            prev_probs = probs
            probs = _apply_labels(model.posterior(patterns), label_counts)
            if np.allclose(probs, prev_probs, rtol=0, atol=_TOLERANCE):
                break
        has_labels = label_counts.any(axis=0)
        return replace(
            model,
            known=dict(zip(patterns[has_labels].tolist(), probs[has_labels].tolist())),
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of class 1 for each vote pattern."""
        unique_patterns, inverse_indices = np.unique(patterns, return_inverse=True)
        votes = _unpack_votes(unique_patterns, len(self.sides))
        voters = np.arange(len(self.sides))
        rates = self.rates[:, voters, votes[:, self.parents]]
        log_likelihood_0, log_likelihood_1 = np.log(
            np.where(votes, rates, 1 - rates)
        ).sum(axis=2)
        probs = sigmoid(
            np.log(self.prior / (1 - self.prior)) + log_likelihood_1 - log_likelihood_0
        )
        return np.fromiter(
            map(self.known.get, unique_patterns.tolist(), probs), np.float64
        )[inverse_indices]

    @classmethod
    def _maximise(
        cls, votes: np.ndarray, weights: np.ndarray, polarities: np.ndarray
    ) -> Self:
        """Run the M-step: return the most likely model given ``weights[y]`` texts of class y per vote pattern."""
        voters = np.arange(len(polarities))
        class_counts = weights.sum(axis=1)
        outcomes = np.hstack([1 - votes, votes]).astype(np.float64)
        # joint_counts[y, a, i, b, j]: the number of texts of class y where voter i voted a and voter j voted b.
        joint_counts = np.array(
            [(outcomes.T * weight) @ outcomes for weight in weights]
        ).reshape(2, *[2, len(polarities)] * 2)
        marginal_counts = joint_counts[:, :, :, :, 0].sum(axis=3)
        expected_counts = np.einsum(
            "yai,ybj,y->yaibj",
            marginal_counts,
            marginal_counts,
            1 / np.maximum(class_counts, 1e-12),
        )
        gains = (
            joint_counts * np.log((joint_counts + 1e-12) / (expected_counts + 1e-12))
        ).sum(axis=(0, 1, 3))
        # Each dependency adds two rate parameters, so subtract their Bayesian information criterion (BIC) penalty.
        parents = _max_spanning_forest(gains - np.log(2 + class_counts.sum()))

        # vote_counts[j, y, a, b]: the number of texts of class y where voter j voted b and its parent, if any, voted a.
        vote_counts = joint_counts[:, :, parents, :, voters]
        vote_counts[parents < 0] = vote_counts[parents < 0].sum(axis=2, keepdims=True)
        prior_rates = np.take(_PRIOR_RATES, np.equal.outer(polarities, [0, 1]))[
            :, :, None
        ]
        rates = (vote_counts[..., 1] + _PRIOR_PSEUDOCOUNT * prior_rates) / (
            vote_counts.sum(axis=3) + _PRIOR_PSEUDOCOUNT
        )

        fire_counts = (
            marginal_counts[:, 1] + _PRIOR_PSEUDOCOUNT * prior_rates[:, :, 0].T
        )
        covariances = (joint_counts - expected_counts)[:, 1, :, 1].sum(axis=0)
        stddevs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
        return cls(
            polarities,
            prior=float((class_counts[1] + 1) / (class_counts.sum() + 2)),
            parents=parents,
            rates=rates.transpose(1, 0, 2),
            accuracies=fire_counts[polarities, voters] / fire_counts.sum(axis=0),
            correlations=covariances / np.outer(stddevs, stddevs),
        )


def _apply_labels(probs: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Blend each pattern's labels into the probability for all its texts, so a poorly fitting forest cannot override them."""
    return (label_counts[1] + _PRIOR_PSEUDOCOUNT * probs) / (
        label_counts.sum(axis=0) + _PRIOR_PSEUDOCOUNT
    )


def _unpack_votes(patterns: np.ndarray, n_voters: int) -> np.ndarray:
    return (patterns[:, None] >> np.arange(n_voters) & 1).astype(np.int8)


def _max_spanning_forest(gains: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest, or -1 for a root (Prim's algorithm)."""
    parents = np.full(len(gains), -1)
    best_gains = np.zeros(len(gains))
    unvisited = np.ones(len(gains), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gains, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gains[node] > best_gains)
        parents[improved], best_gains[improved] = node, gains[node, improved]
    return parents
