"""Screening queries over a directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.fraud.reviews import verdicts
from paysieve.schemas import ARRIVAL_ORDER, TRANSACTION_COLUMNS
from paysieve.screening import cleaning, reports, tuning
from paysieve.screening.rules import assess, screen, with_reason
from paysieve.sources.tables import read_raw, read_table


def _load_assessed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.accepted(assess(read_raw(spark, data_dir)))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input to the fraud rules: clean, typed rows deduplicated by ID per batch."""
    clean_df = cleaning.clean(read_raw(spark, data_dir))
    return clean_df.selectExpr(*ARRIVAL_ORDER, *TRANSACTION_COLUMNS)


def quarantined_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined rows with their unparseable timestamps so they can be repaired."""
    return cleaning.get_quarantined_rows(
        cleaning.triage(read_raw(spark, data_dir))
    ).select(
        *ARRIVAL_ORDER, "transaction_id", "amount", "timestamp", "quarantine_reason"
    )


def dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payments across batches so that resent records are not double-counted."""
    return cleaning.get_payments_with_duplicate_counts(read_raw(spark, data_dir))


def detect_suspicious(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every clean row with its `suspicion_reason`, which is null for normal rows."""
    return screen(read_raw(spark, data_dir)).select(
        *ARRIVAL_ORDER,
        "transaction_id",
        "user_id",
        "merchant_id",
        "amount",
        "status",
        "attempt_number",
        "is_international",
        "suspicion_reason",
    )


def suspicious_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main screening metric: the count and percentage of clean rows flagged."""
    return reports.suspicious_rate(screen(read_raw(spark, data_dir)))


def reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged rows per reason to show which rule generates the most alerts."""
    return reports.reason_breakdown(screen(read_raw(spark, data_dir)))


def batch_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each batch's rows at every stage from ingestion to labelling to spot bad batches."""
    raw = read_raw(spark, data_dir)
    return reports.batch_funnel(raw, with_reason(assess(raw)))


def frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user who triggered the frequency rule, per batch."""
    return reports.frequent_users(_load_assessed_rows(spark, data_dir))


def rows_of_frequent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row that matches the frequency rule, for analyst review."""
    return reports.rows_of_frequent_users(_load_assessed_rows(spark, data_dir)).select(
        *ARRIVAL_ORDER,
        "user_id",
        "user_frequency",
        "transaction_id",
        "timestamp",
        "merchant_id",
        "amount",
        "status",
    )


def suspicious_by_hour_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense weekday-by-hour grid of flagged traffic per country to plan analyst shifts."""
    return reports.suspicious_by_hour_of_week(screen(read_raw(spark, data_dir)))


def high_risk_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare merchant and country flag rates with the overall rate and mark high-risk segments."""
    return reports.high_risk_segments(screen(read_raw(spark, data_dir)))


def user_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each account's flags, payment methods and risk score for case investigation."""
    return reports.user_risk_profile(
        screen(read_raw(spark, data_dir)),
        read_table(spark, data_dir, "user_accounts"),
        read_table(spark, data_dir, "payment_methods"),
    )


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic per combination of matching rules to identify redundant rules."""
    return tuning.rule_overlap(_load_assessed_rows(spark, data_dir))


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute alert volume for 36 threshold combinations to backtest a change before rollout."""
    return tuning.threshold_sweep(_load_assessed_rows(spark, data_dir))


def rule_precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall against analyst verdicts."""
    verdicts_df = verdicts(read_table(spark, data_dir, "fraud_reviews"))
    return tuning.rule_precision_recall(
        _load_assessed_rows(spark, data_dir), verdicts_df
    )
