"""Queries with approximate or non-deterministic results: sketches, sampling and models."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from paysieve.models import anomalies
from paysieve.models import queries as models
from paysieve.quality.queries import inject_nulls
from paysieve.schemas import INPUT_TABLES
from paysieve.traffic import queries as traffic
from tests.support import (
    column,
    run_reference_sql,
    make_raw_df,
    make_raw_records,
    run_sql,
    sample_dir,
    write_tables,
)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, awkward_dir, empty_dir) -> str:
    data_dirs = {
        "sample": sample_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }
    return data_dirs[request.param]


def area_under_roc(scores: pd.DataFrame, score_col: str, data_dir: str) -> float:
    reviewed = scores.merge(run_reference_sql("verdicts", data_dir).to_pandas())
    ranks = reviewed[score_col].rank()[reviewed.is_fraud]
    fraud_count = reviewed.is_fraud.sum()
    return (ranks.mean() - (fraud_count + 1) / 2) / (len(reviewed) - fraud_count)


def test_approx_active_users_are_within_tolerance(spark, data_dir):
    estimates = {
        row[:2]: row[2:]
        for row in traffic.approx_active_users(spark, data_dir).collect()
    }
    expected = run_reference_sql("exact_active_users", data_dir).to_pylist()
    assert len(estimates) == len(expected)
    for country, day, *counts in (row.values() for row in expected):
        assert estimates[country, day] == pytest.approx(counts, rel=0.04, abs=1)


def test_approx_latency_percentiles_are_within_rank_tolerance(spark, data_dir):
    rows = traffic.approx_latency_percentiles(spark, data_dir).collect()
    estimates = {row[:2]: row[2:] for row in rows}
    groups = run_reference_sql("sorted_latencies", data_dir).to_pylist()
    assert len(estimates) == len(groups)
    for provider, day, latencies in (group.values() for group in groups):
        count, *percentiles = estimates[provider, day]
        assert count == len(latencies)
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles):
            rank = math.ceil(quantile * count)
            assert value in latencies[max(rank - 2, 0) : rank + 1]


def test_inject_nulls_samples_exact_fractions_evenly_across_batches(spark, data_dir):
    raw_rows = run_sql(
        "FROM raw_transactions ORDER BY batch_id, row_seq", data_dir
    ).to_pylist()
    rows = inject_nulls(spark, data_dir).orderBy("batch_id", "row_seq").collect()
    batch_sizes = Counter(row["batch_id"] for row in raw_rows)
    cases = [("currency", "currency_picked", 200), ("ip_address", "ip_picked", 100)]
    for name, flag, divisor in cases:
        for row, original in zip(rows, raw_rows, strict=True):
            assert row[name] == (None if row[flag] else original[name])
        sampled_counts = Counter(row.batch_id for row in rows if row[flag])
        assert sampled_counts.total() == len(raw_rows) // divisor
        for batch, size in batch_sizes.items():
            assert abs(sampled_counts[batch] - size / divisor) <= 4 + 4 * math.sqrt(
                size / divisor
            )


def test_classifier_detects_holdout_fraud_without_label_leakage(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    scores = (
        models.fraud_classifier(spark, data_dir).orderBy("transaction_id").toPandas()
    )
    assert area_under_roc(scores, "fraud_score", data_dir) > 0.85

    tables = {
        name: run_sql(f"FROM {name}", data_dir).to_pylist() for name in INPUT_TABLES
    }
    scored_ids = set(scores.transaction_id)
    for review in tables["fraud_reviews"]:
        if review["transaction_id"] in scored_ids:
            review["is_fraud"] = not review["is_fraud"]
    rescored_df = models.fraud_classifier(spark, write_tables(tmp_path, **tables))
    pd.testing.assert_frame_equal(
        rescored_df.orderBy("transaction_id").toPandas(), scores
    )


def test_every_holdout_payment_gets_a_probability(spark, awkward_dir, empty_dir):
    for data_dir in (awkward_dir, empty_dir):
        scores = dict(models.fraud_classifier(spark, data_dir).collect())
        payments = run_reference_sql("dedup_payments", data_dir).to_pylist()
        assert set(scores) == {
            p["transaction_id"] for p in payments if p["timestamp"].year > 2025
        }
        assert all(0 <= score <= 1 for score in scores.values())


def test_score_is_constant_with_single_class_training_data(spark, tmp_path):
    holdout_rows = [
        {"timestamp": "2026-01-01 00:00:00", "amount": amount} for amount in (1, 5000)
    ]
    review = {"review_id": 1, "transaction_id": "TXN00000001", "is_fraud": False}
    records = make_raw_records([{}, *holdout_rows])
    input_dir = write_tables(tmp_path, raw_transactions=records, fraud_reviews=[review])
    scores = [
        row.fraud_score for row in models.fraud_classifier(spark, input_dir).collect()
    ]
    assert scores == pytest.approx([1 / 3, 1 / 3])


def test_merchant_segments_are_compact_and_converged(spark, data_dir):
    merchants = (
        models.merchant_segments(spark, data_dir).toPandas().set_index("merchant_id")
    )
    txns = run_reference_sql("dedup_payments", data_dir).to_pandas()
    txns = txns.assign(
        amount=txns.amount.astype(float), declined=txns.status == "declined"
    )
    expected_stats = txns.groupby("merchant_id").agg(
        payments=("amount", "size"),
        amount=("amount", "mean"),
        declined=("declined", "mean"),
    )
    expected_stats = expected_stats[expected_stats.payments >= 10]
    assert sorted(merchants.index) == list(expected_stats.index)
    if expected_stats.empty:
        return
    np.testing.assert_allclose(
        merchants.sort_index().drop(columns="segment"), expected_stats
    )

    features = np.column_stack(
        [
            np.log(merchants.payments),
            np.log1p(merchants.mean_amount),
            merchants.decline_share,
        ]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    centroids = pd.DataFrame(features).groupby(merchants.segment.to_numpy()).mean()
    sq_dists = ((features[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    sq_errors = sq_dists[
        np.arange(len(features)), centroids.index.get_indexer(merchants.segment)
    ]
    assert set(centroids.index) <= set(range(5))
    assert sq_errors.sum() <= 0.5 * (features**2).sum()
    assert np.mean(sq_errors <= sq_dists.min(axis=1)) >= 0.97


def test_identical_merchants_form_one_segment(spark, tmp_path):
    records = make_raw_records(
        {"merchant_id": n % 3, "amount": "0.10"} for n in range(30)
    )
    segments_df = models.merchant_segments(
        spark, write_tables(tmp_path, raw_transactions=records)
    )
    assert [row.segment for row in segments_df.collect()] == [0, 0, 0]


def test_all_unflagged_payments_are_ranked_by_anomaly_score(spark, data_dir):
    ranked = (
        models.payment_anomaly_model(spark, data_dir).orderBy("position").toPandas()
    )
    labelled = run_reference_sql("detect_suspicious", data_dir).to_pandas()
    unflagged_keys = labelled[labelled.suspicion_reason.isna()][["batch_id", "row_seq"]]
    unflagged = (
        run_reference_sql("dedup_payments", data_dir).to_pandas().merge(unflagged_keys)
    )
    assert sorted(ranked.transaction_id) == sorted(unflagged.transaction_id)
    assert list(ranked.position) == list(range(1, len(ranked) + 1))
    assert ranked.anomaly_score.is_monotonic_decreasing


def test_anomaly_scores_predict_confirmed_fraud(spark):
    data_dir = sample_dir("sf0.1")
    ranked = models.payment_anomaly_model(spark, data_dir).toArrow().to_pandas()
    assert area_under_roc(ranked, "anomaly_score", data_dir) > 0.65


@pytest.mark.parametrize(
    ("usual", "odd", "trait"),
    [
        ([{}] * 200, {"timestamp": "2025-12-01 03:00:00"}, "hour_of_day"),
        (
            [{"country": "PE", "currency": "PEN"}] * 200,
            {"country": "PE", "currency": "USD"},
            "currency_for_country",
        ),
        (
            [{"category": f"trade {n % 100}"} for n in range(500)],
            {"category": "rare"},
            "category",
        ),
    ],
)
def test_injected_outlier_ranks_first_with_expected_main_trait(
    spark, tmp_path, usual, odd, trait
):
    rows = make_raw_records([*usual, {"transaction_id": "odd", **odd}])
    ranked_df = models.payment_anomaly_model(
        spark, write_tables(tmp_path, raw_transactions=rows)
    )
    first, second = ranked_df.orderBy("position").take(2)
    assert (first.transaction_id, first.main_trait) == ("odd", trait)
    assert (second.anomaly_score, second.main_trait) == (0, None)


def test_user_amount_baseline_excludes_current_payment(spark):
    df = make_raw_df(
        spark, {"user_id": 1, "amount": 1}, {"user_id": 1, "amount": 1023}, {}
    )
    assert column(anomalies.with_amount_baselines(df), "user_usual_amount") == [
        10,
        1,
        None,
    ]
