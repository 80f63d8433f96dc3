"""Train a sparse linear classifier from positive and unlabelled examples (Kiryo et al., 2017).

The negative-class risk is estimated as the risk on unlabelled examples minus the prior-weighted
contribution of positives. A flexible model can drive this estimate below zero by overfitting the
positives, so whenever it is negative, training takes a gradient ascent step to increase it.
"""

from __future__ import annotations

import numpy as np

from alertlake.llm import arrays

# Sparse examples in CSR layout: concatenated feature indices and per-example bounds.
Examples = tuple[np.ndarray, np.ndarray]

_STEPS = 200
_MOMENTUM = 0.9
_BIAS_RATE = 0.3

# Sigmoid loss always rewards larger margins; these limits prevent scores from saturating.
_MIN_BIAS = -5
_MAX_WEIGHT = 16


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Apply the logistic function."""
    return (1 + np.tanh(margins / 2)) / 2


def compute_risk_gradients(
    positive_scores: np.ndarray, unlabelled_scores: np.ndarray, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradient of the non-negative risk (sigmoid loss) with respect to each example's margin."""
    positive_grad = (
        prior * positive_scores * (1 - positive_scores) / len(positive_scores)
    )
    unlabelled_grad = (
        unlabelled_scores * (1 - unlabelled_scores) / len(unlabelled_scores)
    )
    if unlabelled_scores.mean() - prior * positive_scores.mean() < 0:
        return positive_grad, -unlabelled_grad
    return -2 * positive_grad, unlabelled_grad


def train(
    positive: Examples,
    unlabelled: Examples,
    prior: float,
    feature_count: int,
    penalty: float,
) -> np.ndarray:
    """Train the classifier and return the feature weights followed by the bias.

    Weights are non-negative, so a long benign text cannot outweigh a short offensive
    passage. The L1 `penalty` concentrates weight on the few features that explain many positives.
    """
    datasets = (positive, unlabelled)
    weights, velocity, bias = (
        np.zeros(feature_count),
        np.zeros(feature_count),
        np.log(prior / (1 - prior)),
    )
    for _ in range(_STEPS):
        scores = (
            sigmoid(bias + arrays.sum_by_group(weights.take(features), bounds))
            for features, bounds in datasets
        )
        gradients = compute_risk_gradients(*scores, prior)
        # Gradients vanish as scores saturate, so divide each step by their L1 norm.
        grad_norm = sum(np.abs(grad).sum() for grad in gradients) + 1e-12
        velocity = _MOMENTUM * velocity + penalty
        for (features, bounds), grad in zip(datasets, gradients):
            velocity += np.bincount(
                features, np.repeat(grad / grad_norm, np.diff(bounds)), feature_count
            )
        weights = np.clip(weights - velocity, 0, _MAX_WEIGHT)
        bias = max(
            bias - _BIAS_RATE * sum(grad.sum() for grad in gradients) / grad_norm,
            _MIN_BIAS,
        )
    return np.append(weights, bias)
