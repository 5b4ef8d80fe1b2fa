"""Estimate the reliability of noisy labelers without ground truth, using expectation-maximization (EM).

Implements the model from Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979): votes are conditionally independent given an item's latent class, and each labeler has its own
confusion matrix. The counts of distinct vote patterns are sufficient statistics. Spark aggregates them in one pass,
and EM runs on the resulting table, which has at most 3 ** labelers rows regardless of corpus size.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

NO, ABSTAIN, YES = -1, 0, 1

# Limits the vote pattern table to about half a million rows.
MAX_LABELERS = 12

# The prior, weighted as `_PRIOR_ITEMS` pseudo-observations per class: labelers rarely dissent on items of the default
# class, while items of the other class receive a few dissenting votes, from at most half the labelers.
_PRIOR_ITEMS = 10
_DISSENT_FALSE_POSITIVE_SHARE = 0.02
_DISSENT_TRUE_POSITIVES = 3.5


def logistic(log_odds: np.ndarray | float) -> np.ndarray:
    """Convert log-odds to a probability."""
    return 0.5 + 0.5 * np.tanh(np.asarray(log_odds) / 2)


@dataclass(frozen=True)
class LabelModel:
    """A fitted Dawid-Skene label model.

    `bias` is the prior log-odds of YES, and `weights` holds the log-odds contribution of each labeler's NO, ABSTAIN
    and YES votes. `accuracies` is the estimated fraction of each labeler's votes that are correct.
    """

    bias: float
    weights: list[list[float]]
    accuracies: list[float]

    def probability(self, votes: Sequence[int]) -> float:
        """Return the posterior probability of YES for one item."""
        return float(
            logistic(
                self.bias
                + sum(weights[vote + 1] for weights, vote in zip(self.weights, votes))
            )
        )

    def probability_column(self, votes: Column) -> Column:
        """Return the posterior probability of YES for a column of vote arrays."""
        terms = (
            F.lit(weights)[votes[labeler] + 1]
            for labeler, weights in enumerate(self.weights)
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.bias))))


def fit_label_model(
    counts: Mapping[tuple[int, ...], int],
    n_labelers: int,
    usual: int,
    is_contested: Callable[[Sequence[int]], bool],
    max_iterations: int = 500,
    tolerance: float = 1e-7,
    known_misses: Mapping[int, float] | None = None,
) -> LabelModel:
    """Fit the label model to item counts per vote pattern.

    `usual` is the default class (YES or NO), assigned to items with uncontested votes. A vote for the other class is a
    dissent. Clamping uncontested items to the default class anchors the meaning of both classes; unconstrained EM
    would split even a clean corpus in two. Returns the prior if there are no items.

    `known_misses` maps a labeler's index to its false negative rate: the fraction of items in the other class for
    which it votes for the default class. These rates are held fixed while all other parameters are estimated.
    """
    patterns = sorted(counts)
    pattern_counts = np.array([counts[pattern] for pattern in patterns], float)
    relative_votes = usual * np.array(patterns, int).reshape(-1, n_labelers)
    one_hot_votes = (
        (relative_votes[:, :, None] == (NO, ABSTAIN, YES))
        .reshape(-1, 3 * n_labelers)
        .astype(float)
    )
    contested = np.array([is_contested(pattern) for pattern in patterns], bool)

    # The prior assumes that a labeler's abstention rate, given that it does not dissent, is the same in both classes.
    non_dissent_probs = (
        (pattern_counts @ one_hot_votes).reshape(n_labelers, 3) + 1
    ) * (0, 1, 1)
    non_dissent_probs /= non_dissent_probs.sum(axis=1, keepdims=True)
    dissent_rates = _DISSENT_FALSE_POSITIVE_SHARE, min(
        _DISSENT_TRUE_POSITIVES / n_labelers, 0.5
    )
    prior = _PRIOR_ITEMS * np.array(
        [(1 - rate) * non_dissent_probs + (rate, 0, 0) for rate in dissent_rates]
    )

    posterior = np.where(contested, 0.5 ** (relative_votes == NO).sum(axis=1), 1.0)
    for _ in range(max_iterations):
        expected_counts = np.stack([posterior, 1 - posterior]) * pattern_counts
        vote_counts = (expected_counts @ one_hot_votes).reshape(
            2, n_labelers, 3
        ) + prior
        class_counts = expected_counts.sum(axis=1) + _PRIOR_ITEMS
        for labeler, rate in (known_misses or {}).items():
            non_miss_counts = vote_counts[1, labeler, :2]
            vote_counts[1, labeler] = class_counts[1] * np.append(
                (1 - rate) * non_miss_counts / non_miss_counts.sum(), rate
            )
        bias = np.log(class_counts[0] / class_counts[1])
        weights = np.log(vote_counts[0] / vote_counts[1]) - bias
        # Assume no labeler is worse than chance: a vote may have zero weight, but never favors the opposite class.
        weights = weights.clip([-np.inf, -np.inf, 0], [0, np.inf, np.inf])

        prev_posterior = posterior
        posterior = np.where(
            contested, logistic(bias + one_hot_votes @ weights.ravel()), 1.0
        )
        if np.abs(posterior - prev_posterior).max(initial=0) < tolerance:
            break

    accuracies = (vote_counts[0, :, 2] + vote_counts[1, :, 0]) / vote_counts[
        :, :, [0, 2]
    ].sum(axis=(0, 2))
    return LabelModel(
        float(usual * bias), (usual * weights[:, ::usual]).tolist(), accuracies.tolist()
    )
