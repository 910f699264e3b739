"""Tests for payment anomaly scores, computed as the sum of per-feature surprisal."""

from __future__ import annotations

import math

import pytest

from paysieve.models import anomalies
from paysieve.plans.inputs import read_payments_with_parties
from tests.support import column, physical_plan, make_raw_records, write_tables


def test_selects_top_feature_without_sort_aggregate(spark, tmp_path):
    rows = [{"device_type": "kiosk", "attempt_number": 2}, {"attempt_number": 3}]
    rows += [{"device_type": "tablet"}, {}, {}]
    data_dir = write_tables(tmp_path, raw_transactions=make_raw_records(rows))
    payments = anomalies.with_amount_baselines(
        read_payments_with_parties(spark, data_dir)
    )
    scored = anomalies.score(payments, anomalies.fit(payments))
    top_features = column(scored, "main_trait", "transaction_id")
    assert top_features == ["device", "attempts", "device", None, None]
    expected_scores = [multiplier * math.log(5 / 3) for multiplier in (2, 1, 1, 0, 0)]
    assert column(scored, "anomaly_score", "transaction_id") == pytest.approx(
        expected_scores
    )
    assert "SortAggregate" not in physical_plan(scored)
