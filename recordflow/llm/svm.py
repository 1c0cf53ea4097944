"""A linear support vector machine, trained by dual coordinate descent (Hsieh et al., 2008)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

SparseVector = tuple[np.ndarray, np.ndarray]


def fit_linear_svm(
    examples: Sequence[SparseVector],
    labels: Sequence[int],
    num_features: int,
    cost: float = 1.0,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Fit weights that minimize ``|w|^2 / 2 + cost * sum(max(0, 1 - label * dot(w, x))^2)``.

    Each example is an ``(indices, values)`` pair with unique indices. No intercept is fitted, so a
    vector that shares no features with any example lies on the decision boundary.
    """
    weights = np.zeros(num_features)
    duals = [0.0] * len(examples)
    ridge = 0.5 / cost
    hessian_diag = [float(values @ values) + ridge for _, values in examples]
    rng = np.random.default_rng(0)
    for _ in range(max_epochs):
        max_gradient = 0.0
        for i in rng.permutation(len(examples)).tolist():
            indices, values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ values) - 1 + ridge * duals[i]
            )
            if step := max(-duals[i], -gradient / hessian_diag[i]):
                duals[i] += step
                weights[indices] += step * labels[i] * values
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < tolerance:
            break
    return weights
