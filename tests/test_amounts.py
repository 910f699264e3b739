"""Tests for amount threshold boundaries and half-cent rounding."""

from __future__ import annotations

from decimal import Decimal

from paysieve.finance.fees import with_expected_charges
from paysieve.fraud import amounts
from paysieve.screening.cleaning import payments
from paysieve.session import MAX_GROUP_ROWS, temporary_settings
from tests.support import make_raw_df, collect_sorted


def test_half_cent_fee_rounds_up(spark):
    payments_df = payments(
        make_raw_df(spark, {"amount": "5.00", "fee_percentage": "2.50"})
    )
    charges = collect_sorted(
        with_expected_charges(payments_df), "expected_fee", "expected_net"
    )
    assert charges == [(Decimal("0.13"), Decimal("4.87"))]


def test_amount_exactly_three_stddevs_above_mean_is_not_clipped(spark):
    # With nine equal values, a different tenth is exactly three standard deviations from the mean.
    groups = {
        "ON": ["0.10"] * 9 + ["0.70"],
        "ON BIG": ["9999999999.01"] * 9 + ["9999999999.08"],
        "OVER": ["0.10"] * 10 + ["0.70"],
    }
    rows = [
        {"currency": currency, "amount": amount}
        for currency in groups
        for amount in groups[currency]
    ]
    clipped = amounts.compute_clipped_thresholds(payments(make_raw_df(spark, *rows)))
    assert set(
        collect_sorted(clipped, "currency", "removed", "rounds", "threshold")
    ) == {
        ("ON", 0, 0, 0.7),
        ("ON BIG", 0, 0, 9999999999.08),
        ("OVER", 1, 1, 0.1),
    }


def test_clipping_runs_one_iteration_per_round_regardless_of_outlier_count(
    spark, monkeypatch
):
    rows = [*[{"amount": 10}] * 2_000, *[{"amount": 9_000 + n} for n in range(60)]]
    checkpointed_dfs = []
    original_checkpoint = amounts.checkpoint
    monkeypatch.setattr(
        amounts,
        "checkpoint",
        lambda df: checkpointed_dfs.append(df) or original_checkpoint(df),
    )
    with temporary_settings(spark, {MAX_GROUP_ROWS: 5}):
        clipped = amounts.compute_clipped_thresholds(
            payments(make_raw_df(spark, *rows))
        )
    assert collect_sorted(clipped, "removed", "rounds") == [(60, 1)]
    assert sum("stretch" in df.columns for df in checkpointed_dfs) == 1


def test_user_anomalies_use_strictly_earlier_history_and_exclusive_threshold(spark):
    # These five amounts have a mean of 0.20 and a sample standard deviation of 0.10.
    history = [
        {"amount": amount} for amount in ("0.10", "0.10", "0.20", "0.30", "0.30")
    ]
    later_rows = [
        {"amount": amount, "timestamp": "2025-12-02 00:00:00"}
        for amount in ("0.60", "0.61")
    ]
    payments_df = payments(
        make_raw_df(spark, *[{**row, "user_id": 1} for row in history + later_rows])
    )
    anomalies = amounts.find_user_anomalies(payments_df)
    assert collect_sorted(anomalies, "amount", "history_payments") == [
        (Decimal("0.61"), 5)
    ]
