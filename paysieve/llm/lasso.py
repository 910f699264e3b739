"""Lasso logistic regression on a bounded sample with binary features.

Uses proximal Newton steps on a small working set of features, solving each step by coordinate
descent (Friedman, Hastie and Tibshirani, 2010). At convergence most weights are exactly zero,
which a solver that runs one Spark job per iteration rarely achieves.
"""

from __future__ import annotations

import math

import numpy as np

_TOLERANCE = 1e-5
_MOST_STEPS, _MOST_SWEEPS = 100, 200
_NEW_FEATURES_PER_STEP = 32


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    """Fit to boolean `labels` and return the intercept and one weight per column of `features`.

    Minimizes the mean log-loss plus `penalty` times the L1 norm of the weights, each scaled by its
    column's standard deviation. Constant columns get zero weight.
    """
    penalties = penalty * np.sqrt(features.mean(0) * (1 - features.mean(0)))
    non_constant = features.any(0) & ~features.all(0)
    features, labels, sample_weights = _deduplicate_examples(features, labels)
    intercept, weights, log_odds = 0.0, np.zeros(len(penalties)), np.zeros(len(labels))

    def loss(log_odds: np.ndarray, weights: np.ndarray) -> float:
        return sample_weights @ (
            np.logaddexp(0, log_odds) - labels * log_odds
        ) + penalties @ abs(weights)

    for _ in range(_MOST_STEPS):
        prob = (1 + np.tanh(log_odds / 2)) / 2
        residuals = sample_weights * (prob - labels)
        curvature = sample_weights * (prob * (1 - prob) + 1e-9)
        gradient = np.einsum("i,ij->j", residuals, features) * non_constant
        kkt_violations = np.where(
            weights,
            abs(gradient + penalties * np.sign(weights)),
            abs(gradient) - penalties,
        )
        if kkt_violations.max(initial=abs(residuals.sum())) < _TOLERANCE:
            break
        candidates = np.argsort(-kkt_violations, kind="stable")[:_NEW_FEATURES_PER_STEP]
        active = np.union1d(
            np.flatnonzero(weights), candidates[kkt_violations[candidates] > 0]
        )

        # Centring the columns decouples their weights from the intercept.
        means = curvature @ features[:, active] / curvature.sum()
        columns = features[:, active] - means
        intercept_delta = -residuals.sum() / curvature.sum()
        hessian = columns.T * curvature @ columns
        delta = np.zeros(len(weights))
        delta[active] = _coordinate_descent(
            hessian, residuals @ columns, weights[active], penalties[active]
        )
        direction = columns @ delta[active] + intercept_delta
        step_size = 1.0
        prev_loss = loss(log_odds, weights)
        while (
            loss(log_odds + step_size * direction, weights + step_size * delta)
            > prev_loss
        ):
            step_size /= 2
        intercept += step_size * (intercept_delta - means @ delta[active])
        weights, log_odds = (
            weights + step_size * delta,
            log_odds + step_size * direction,
        )
    return float(intercept), np.where(abs(weights) > _TOLERANCE, weights, 0)


def _deduplicate_examples(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the features, label and relative frequency of each distinct example."""
    packed = np.ascontiguousarray(
        np.packbits(np.column_stack([features, labels]), axis=1)
    )
    rows = packed.view(f"V{packed.shape[1]}").ravel()
    _, first_idx, counts = np.unique(rows, return_index=True, return_counts=True)
    return features[first_idx], labels[first_idx], counts / len(labels)


def _coordinate_descent(
    hessian: np.ndarray,
    gradient: np.ndarray,
    initial_weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Return the update to `initial_weights` that minimizes an L1-penalized quadratic loss."""
    weights = initial_weights.tolist()
    gradient = gradient.copy()
    coordinates = list(enumerate(zip(hessian.diagonal().tolist(), penalties.tolist())))
    for _ in range(_MOST_SWEEPS):
        total_change = 0.0
        for j, (curvature, penalty) in coordinates:
            rho = curvature * weights[j] - gradient.item(j)
            new_weight = math.copysign(max(abs(rho) - penalty, 0), rho) / curvature
            if step := new_weight - weights[j]:
                gradient += step * hessian[j]
                weights[j], total_change = (
                    new_weight,
                    total_change + abs(step) * curvature,
                )
        if total_change < _TOLERANCE:
            break
    return np.array(weights) - initial_weights
