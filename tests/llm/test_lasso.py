"""Tests for the lasso solver against the KKT optimality conditions."""

from __future__ import annotations

import numpy as np
import pytest

from paysieve.llm.lasso import fit_lasso


@pytest.mark.parametrize("noise", [0.0, 0.1])
@pytest.mark.parametrize("penalty", [0.002, 0.03])
def test_solution_satisfies_kkt_conditions(noise, penalty):
    rng = np.random.default_rng(1)
    values = rng.random((3_000, 6))
    features = np.hstack([values > threshold for threshold in np.linspace(0, 1, 21)])
    labels = ((values[:, 0] > 0.3) & (values[:, 1] <= 0.8)) ^ (
        rng.random(3_000) < noise
    )
    intercept, weights = fit_lasso(features, labels, penalty)

    residuals = 1 / (1 + np.exp(-intercept - features @ weights)) - labels
    gradient = residuals @ features / len(labels)
    l1_penalties = penalty * features.std(0)
    active = weights != 0
    assert residuals.mean() == pytest.approx(0, abs=2e-5)
    assert gradient[active] == pytest.approx(
        -l1_penalties[active] * np.sign(weights[active]), abs=2e-5
    )
    assert (abs(gradient) <= l1_penalties + 2e-5).all()
    assert 2 <= active.sum() < len(weights) / 2


def test_selects_one_collinear_feature_and_ignores_constant_features():
    labels = np.arange(40) % 4 == 0
    features = np.column_stack(
        [np.ones(40, bool), labels, labels, ~labels, np.zeros(40, bool)]
    )
    assert np.flatnonzero(fit_lasso(features, labels, 0.01)[1]).tolist() == [1]


def test_large_penalty_yields_intercept_only_model():
    labels = np.arange(40) % 4 == 0
    intercept, weights = fit_lasso(labels[:, None], labels, 10.0)
    assert intercept == pytest.approx(np.log(1 / 3), abs=1e-4) and not weights.any()
