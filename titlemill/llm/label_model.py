"""Generative label model for noisy, correlated votes on a latent binary label (based on Ratner et al. 2016).

Given the label, each labelling function depends on at most one other. The dependencies are learned as a Chow-Liu
forest, so redundant labelling functions are not double-counted. The model is fitted by expectation-maximisation over
the distinct vote patterns, whose number does not depend on the size of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 50
_PSEUDO_COUNT = 0.05


@dataclass(frozen=True)
class LabelModel:
    """Joint distribution of a binary label and the votes of the labelling functions (LFs).

    ``joint[y, j, k, a, b]`` is the probability that LF ``j`` votes ``a`` and LF ``k`` votes ``b``, given label ``y``.
    An LF without a dependency is its own parent.
    """

    prior: np.ndarray
    joint: np.ndarray
    parents: np.ndarray

    @classmethod
    def fit(
        cls,
        votes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        row_priors: np.ndarray,
    ) -> LabelModel:
        """Fit the model to rows of boolean ``votes``, weighted by their ``counts``.

        The votes alone do not identify the intended classes. They are anchored by ``labels``, each row's known label
        or NaN, and by ``row_priors``, each row's prior probability of label 1, where 0.5 is neutral. If both classes
        have labelled rows, the total weight of the unlabelled rows is capped at that of the labelled rows.
        """
        is_labelled = ~np.isnan(labels)
        weights = counts.astype(float)
        prior_log_odds = np.log(row_priors / (1 - row_priors))
        if (labels == 0).any() and (labels == 1).any():
            weights[~is_labelled] *= min(
                1.0, weights[is_labelled].sum() / max(weights[~is_labelled].sum(), 1)
            )
        posteriors = row_priors
        for _ in range(_ITERATIONS):
            posteriors = np.where(is_labelled, labels, posteriors)
            model = cls._most_likely(
                votes, np.stack((1 - posteriors, posteriors)) * weights
            )
            posteriors = sigmoid(model._log_odds(votes) + prior_log_odds)
        return model

    @property
    def firing_rates(self) -> np.ndarray:
        """Probability that LF ``j`` votes positive given label ``y``, indexed ``[y, j]``."""
        return np.einsum("yjjb->yj", self.joint[:, :, :, 1])

    @property
    def accuracies(self) -> np.ndarray:
        """Probability that each LF agrees with the label."""
        return (
            self.prior[0] * (1 - self.firing_rates[0])
            + self.prior[1] * self.firing_rates[1]
        )

    @property
    def correlations(self) -> np.ndarray:
        """Pairwise correlations between LFs after controlling for the label."""
        rates = self.firing_rates
        covariance = np.tensordot(
            self.prior, self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None], 1
        )
        std = np.sqrt(self.prior @ (rates * (1 - rates)))
        return covariance / np.outer(std, std)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each row of votes."""
        return sigmoid(self._log_odds(votes))

    def _log_odds(self, votes: np.ndarray) -> np.ndarray:
        int_votes = votes.astype(int)
        log_odds = np.full(len(votes), np.log(self.prior[1] / self.prior[0]))
        for lf, parent in enumerate(self.parents):
            pair_joint = self.joint[:, lf, parent]
            conditional = (
                pair_joint.sum(2, keepdims=True).repeat(2, 2)
                if parent == lf
                else pair_joint / pair_joint.sum(1, keepdims=True)
            )
            log_odds += np.log(conditional[1] / conditional[0])[
                int_votes[:, lf], int_votes[:, parent]
            ]
        return log_odds

    @classmethod
    def _most_likely(cls, votes: np.ndarray, weights: np.ndarray) -> LabelModel:
        n_lfs = votes.shape[1]
        one_hot = (
            np.stack((~votes, votes), axis=2)
            .reshape(len(votes), 2 * n_lfs)
            .astype(float)
        )
        pair_counts = (
            np.stack([one_hot.T * weight @ one_hot for weight in weights])
            + _PSEUDO_COUNT
        )
        class_counts = weights.sum(axis=1) + 4 * _PSEUDO_COUNT
        joint = (
            (pair_counts / class_counts[:, None, None])
            .reshape(2, n_lfs, 2, n_lfs, 2)
            .swapaxes(2, 3)
        )
        marginal_product = joint.sum(3, keepdims=True) * joint.sum(4, keepdims=True)
        gain = np.tensordot(
            class_counts, (joint * np.log(joint / marginal_product)).sum((3, 4)), 1
        )
        # Subtract the Bayesian information criterion (BIC) penalty for the two parameters each dependency adds.
        return cls(
            class_counts / class_counts.sum(),
            joint,
            _maximum_spanning_forest(gain - np.log1p(class_counts.sum())),
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _maximum_spanning_forest(gain: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest of positive-gain edges, using Prim's algorithm."""
    parents = np.arange(len(gain))
    best_gain = np.zeros(len(gain))
    unvisited = np.ones(len(gain), bool)
    while unvisited.any():
        node = np.where(unvisited, best_gain, -1).argmax()
        unvisited[node] = False
        improved = unvisited & (gain[node] > best_gain)
        parents[improved], best_gain[improved] = node, gain[node][improved]
    return parents
