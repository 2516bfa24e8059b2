"""Generative label model that combines noisy labeling functions (LFs) into probabilities of a latent binary label.

Implements data programming (Ratner et al., 2016) with a dependency forest (Chow and Liu, 1968). Each LF's firing
probability depends on the label and on at most one other LF, so correlated LFs aren't counted as independent evidence.
The model is fitted by expectation maximization on the row count of each vote pattern. A pattern is an integer bitmask
with one bit per LF.
"""

from dataclasses import dataclass, replace

import numpy as np

from barloom.llm.optimize import sigmoid

_EM_ITERATIONS = 200
# LFs whose correlation given the label is below this are treated as independent. A tree linking all LFs could explain
# their agreement without the label, making the label unidentifiable.
_MIN_CORRELATION = 0.3
# Additive smoothing for each pairwise vote count, as a fraction of the class total.
_SMOOTHING = 1e-4


def _unpack_votes(patterns: np.ndarray, num_lfs: int) -> np.ndarray:
    return patterns[:, None] >> np.arange(num_lfs) & 1


@dataclass(frozen=True)
class LabelModel:
    """Parameters of a fitted label model.

    ``joint[y, i, j, a, b]`` is the probability that LFs i and j vote a and b given label y. ``prior`` is the prior
    probability of label 1. ``parents`` holds each LF's parent in the dependency forest, or its own index for a root.
    """

    prior: float
    joint: np.ndarray
    parents: np.ndarray

    def firing_rates(self) -> np.ndarray:
        """Return each LF's firing rate given label 0 and given label 1."""
        return self.joint[..., 1, 1].diagonal(axis1=1, axis2=2)

    def accuracies(self) -> np.ndarray:
        """Return each LF's precision: the probability of label 1 given that it fires."""
        false_positives, true_positives = self.firing_rates() * [
            [1 - self.prior],
            [self.prior],
        ]
        return true_positives / (true_positives + false_positives)

    def correlations(self) -> np.ndarray:
        """Return the pairwise correlations between LFs, conditional on the label."""
        rates = self.firing_rates()
        class_covariances = (
            self.joint[..., 1, 1] - rates[:, :, None] * rates[:, None, :]
        )
        covariance = (1 - self.prior) * class_covariances[
            0
        ] + self.prior * class_covariances[1]
        return covariance / np.sqrt(
            np.outer(covariance.diagonal(), covariance.diagonal())
        )

    def posterior(self, patterns: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each vote pattern."""
        lf_indices = np.arange(len(self.parents))
        votes = _unpack_votes(patterns, len(lf_indices))
        pair_probs = self.joint[:, self.parents, lf_indices]
        parent_probs = np.where(
            self.parents == lf_indices,
            1,
            pair_probs.sum(-1)[:, lf_indices, votes[:, self.parents]],
        )
        log_likelihood_0, log_likelihood_1 = np.log(
            pair_probs[:, lf_indices, votes[:, self.parents], votes] / parent_probs
        ).sum(-1)
        return sigmoid(
            log_likelihood_1 - log_likelihood_0 + np.log(self.prior / (1 - self.prior))
        )


def _maximum_spanning_forest(edge_weights: np.ndarray) -> np.ndarray:
    """Return each node's parent in the maximum spanning forest. A root is its own parent."""
    parents = np.arange(len(edge_weights))
    visited = parents == 0
    while not visited.all():
        cut_weights = np.where(visited[:, None] & ~visited, edge_weights, -np.inf)
        parent, child = np.unravel_index(cut_weights.argmax(), cut_weights.shape)
        parents[child], visited[child] = (
            parent if cut_weights[parent, child] > 0 else child
        ), True
    return parents


def _estimate_model(votes: np.ndarray, weights: np.ndarray) -> LabelModel:
    """Estimate the maximum likelihood model from each pattern's weights for labels 0 and 1 (the M-step)."""
    num_lfs = votes.shape[1]
    one_hot = np.stack([1 - votes, votes], -1).reshape(len(votes), 2 * num_lfs)
    counts = np.stack([(one_hot.T * weight) @ one_hot for weight in weights]).reshape(
        2, num_lfs, 2, num_lfs, 2
    )
    class_totals = weights.sum(1) + _SMOOTHING
    joint = (
        counts.transpose(0, 1, 3, 2, 4)
        + _SMOOTHING * class_totals[:, None, None, None, None]
    )
    joint /= joint.sum((-2, -1), keepdims=True)
    mutual_info = (
        joint
        * np.log(joint / joint.sum(-1, keepdims=True) / joint.sum(-2, keepdims=True))
    ).sum((-2, -1))
    class_priors = class_totals / class_totals.sum()
    model = LabelModel(float(class_priors[1]), joint, np.arange(num_lfs))
    is_dependent = np.abs(model.correlations()) >= _MIN_CORRELATION
    return replace(
        model,
        parents=_maximum_spanning_forest(
            np.tensordot(class_priors, mutual_info, 1) * is_dependent
        ),
    )


def fit_label_model(
    num_lfs: int, patterns: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> LabelModel:
    """Fit the model to row ``counts`` per vote pattern and label. Unknown labels are NaN.

    Labels are optional: initialization assumes that votes indicate label 1. Labelled rows anchor the classes, and get
    the same total weight as the unlabelled rows so that a large corpus doesn't outweigh them.
    """
    is_labelled = ~np.isnan(labels)
    votes = _unpack_votes(patterns, num_lfs)
    sample_weights = counts / np.where(
        is_labelled, counts[is_labelled].sum(), counts[~is_labelled].sum()
    )
    posterior = 1 - 0.5 ** votes.sum(1)
    for _ in range(_EM_ITERATIONS):
        posterior = np.where(is_labelled, labels, posterior)
        model = _estimate_model(
            votes, sample_weights * np.stack([1 - posterior, posterior])
        )
        posterior = model.posterior(patterns)
    return model
