"""A linear support vector machine over sparse vectors."""

from collections.abc import Sequence

import numpy as np

# The (indices, values) of a vector's non-zero entries. Indices must be unique.
SparseVector = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    examples: Sequence[SparseVector],
    is_positive: Sequence[bool],
    n_features: int,
    cost: float = 1.0,
    epochs: int = 12,
    tolerance: float = 0.1,
) -> np.ndarray:
    """Fit weights that minimise half their squared L2 norm plus `cost` times the hinge loss, with no intercept.

    Class weights are balanced, and no example may be a zero vector. Uses the algorithm of Hsieh et al., "A Dual
    Coordinate Descent Method for Large-scale Linear SVM" (2008), shuffling the examples with a fixed seed.
    """
    labels = [1.0 if positive else -1.0 for positive in is_positive]
    upper_bounds = {
        label: cost * len(labels) / (2 * labels.count(label)) for label in set(labels)
    }
    squared_norms = [float(values @ values) for _, values in examples]
    weights = np.zeros(n_features, np.float32)
    alphas = [0.0] * len(labels)

    rng = np.random.default_rng(0)
    for _ in range(epochs):
        max_step = 0.0
        for i in rng.permutation(len(labels)).tolist():
            (indices, values), label, old_alpha = examples[i], labels[i], alphas[i]
            slack = 1 - label * float(weights.take(indices) @ values)
            new_alpha = min(
                max(old_alpha + slack / squared_norms[i], 0.0), upper_bounds[label]
            )
            if new_alpha != old_alpha:
                weights[indices] += label * (new_alpha - old_alpha) * values
                alphas[i], max_step = new_alpha, max(
                    max_step, abs(new_alpha - old_alpha)
                )
        if max_step < tolerance:
            break
    return weights
