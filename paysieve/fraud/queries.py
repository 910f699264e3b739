"""Fraud queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paysieve.fraud import amounts, network, parties, sequences
from paysieve.plans.inputs import read_parties, read_payments
from paysieve.sources.tables import read_raw, read_table


def rolling_user_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments where the user exceeds five payments in a rolling minute, across batches."""
    return sequences.find_payment_bursts(read_payments(spark, data_dir))


def decline_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of four or more declines per user, flagging those followed by an approval."""
    return sequences.decline_streaks(read_payments(spark, data_dir))


def country_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect impossible travel between the countries of a user's consecutive payments."""
    return sequences.country_hops(read_payments(spark, data_dir))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely double billing: approved charges repeated within a minute under a new id."""
    return sequences.double_charges(read_payments(spark, data_dir))


def user_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's countries and devices over time, where the warehouse keeps only the first."""
    return sequences.build_attribute_history(read_payments(spark, data_dir))


def amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amount outliers per currency and category using the interquartile range (IQR)."""
    return amounts.find_iqr_outliers(read_payments(spark, data_dir))


def user_amount_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payments that deviate from the user's history, a possible sign of account takeover."""
    return amounts.find_user_anomalies(read_payments(spark, data_dir))


def clipped_amount_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an amount threshold per currency that is robust to outliers."""
    return amounts.compute_clipped_thresholds(read_payments(spark, data_dir))


def merchant_volume_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with over three times a merchant's recent daily volume, a sign of an attack."""
    return amounts.find_volume_spikes(read_payments(spark, data_dir))


def restricted_party_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approved payments whose user or merchant was suspended, unverified or unregistered."""
    payments = read_payments(spark, data_dir)
    return parties.find_restricted_party_payments(
        payments, *read_parties(spark, data_dir)
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of accounts that share IP addresses and may have a single operator."""
    return network.find_fraud_rings(read_raw(spark, data_dir))


def hops_to_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the shared-IP hops from each account to the nearest user with confirmed fraud."""
    reviews = read_table(spark, data_dir, "fraud_reviews")
    return network.compute_hops_to_fraud(read_raw(spark, data_dir), reviews)


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users and merchants by propagating fraud risk across the payment graph."""
    reviews = read_table(spark, data_dir, "fraud_reviews")
    return network.propagate_risk(read_raw(spark, data_dir), reviews)
