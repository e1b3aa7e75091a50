"""Logistic regression solvers for samples of bounded size."""

import numpy as np

TOLERANCE = 1e-3
MAX_ITERATIONS = 200
L1_PENALTY = 1.0
L2_PENALTY = 0.01


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, l2_penalty: float = 0.1
) -> tuple[np.ndarray, float]:
    """Fit weights and bias by damped Newton steps. The L2 penalty keeps them finite on any sample."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(MAX_ITERATIONS):
        probs = sigmoid(design @ weights)
        gradient = design.T @ (probs - labels) + l2_penalty * weights
        hessian = (design.T * (probs * (1 - probs))) @ design + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        weights -= step / max(1, np.abs(step).max())
        if np.abs(step).max() < TOLERANCE:
            break
    return weights[:-1], float(weights[-1])


def fit_paired_logistic(
    feature_bits: np.ndarray,
    labels: np.ndarray,
    pairs: tuple[np.ndarray, np.ndarray],
    pairing_weight: float,
) -> tuple[np.ndarray, float]:
    """Fit sparse non-negative weights and a bias for binary features by coordinate descent.

    Args:
        feature_bits: One row per example, with feature `i` in bit `i % 8` of byte `i // 8`.
        pairs: Two matrices in the same format, whose corresponding rows should get equal logits.
            Each squared logit difference is penalized by `pairing_weight`.
    """

    def unpack_feature(matrix: np.ndarray, feature: int) -> np.ndarray:
        return (matrix[:, feature // 8] >> feature % 8 & 1).view(np.int8)

    feature_bits, left, right = map(np.asfortranarray, (feature_bits, *pairs))
    weights = np.zeros(8 * feature_bits.shape[1])
    bias = 0.0
    logits = np.zeros(len(feature_bits))
    logit_diffs = np.zeros(len(left))
    all_features = active_set = range(len(weights))
    for _ in range(MAX_ITERATIONS):
        max_step = step = _newton_step(logits, labels, L2_PENALTY * bias, L2_PENALTY)
        bias, logits = bias + step, logits + step
        for feature in active_set:
            rows = np.flatnonzero(unpack_feature(feature_bits, feature).view(bool))
            feature_diffs = unpack_feature(left, feature) - unpack_feature(
                right, feature
            )
            # Scale the L1 penalty by the feature's smoothed ratio of negative to positive examples.
            num_positives = labels[rows].sum()
            l1_penalty = (
                L1_PENALTY * (len(rows) - num_positives + 1) / (num_positives + 1)
            )
            gradient = (
                l1_penalty
                + L2_PENALTY * weights[feature]
                + 2 * pairing_weight * (feature_diffs @ logit_diffs)
            )
            hessian = L2_PENALTY + 2 * pairing_weight * np.count_nonzero(feature_diffs)
            step = max(
                _newton_step(logits[rows], labels[rows], gradient, hessian),
                -weights[feature],
            )
            weights[feature] += step
            logits[rows] += step
            logit_diffs += step * feature_diffs
            max_step = max(abs(max_step), abs(step))
        if abs(max_step) < TOLERANCE and active_set is all_features:
            break
        active_set = (
            all_features
            if abs(max_step) < TOLERANCE
            else np.flatnonzero(weights).tolist()
        )
    return weights, float(bias)


def _newton_step(
    logits: np.ndarray, labels: np.ndarray, gradient: float, hessian: float
) -> float:
    """Return one weight's Newton step, clipped to [-1, 1], given its penalty gradient and Hessian."""
    probs = sigmoid(logits)
    step = -((probs - labels).sum() + gradient) / (probs @ (1 - probs) + hessian)
    return min(max(step, -1.0), 1.0)
